"""Which charge each refund pays back.

A refund takes the latest charge before it of its amount that no earlier refund has
taken, so charges and refunds of one card, merchant, currency and amount nest like
brackets.  Counting a charge as one step up and a refund as one step down, a refund
belongs to the step up that last reached the level it leaves.  That makes the match a
running sum and a look at the row before on the same step, without going through rows
one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import parse_duration_micros


def match_refunds(clean: DataFrame, block: str = "1 day") -> DataFrame:
    """One row per refund, with the charge it pays back or nulls.

    ``clean`` has ``history_id``, ``card_last4``, ``merchant``, ``currency``, ``amount`` and
    ``ts``, tidied.  Rows without card, merchant or currency and zero amounts take no part,
    and merchants are compared without regard to case.  Only rows whose card, merchant,
    currency and amount have a refund are sorted.  They are cut into blocks of time, so that one
    busy card and merchant never has all its rows in one task; ``block`` doesn't change the result.
    """
    keys = ["card_last4", "merchant_key", "currency", "_size"]
    rows = (clean.where("amount <> 0").withColumn("merchant_key", F.lower("merchant")).withColumn("_size", F.abs("amount"))
            .dropna(subset=keys[:3]).select("history_id", *keys, "amount", "ts"))
    rows = rows.join(rows.where("amount < 0").select(*keys).distinct(), keys, "left_semi").select(
        "*", F.when(F.col("amount") > 0, 1).otherwise(-1).alias("_step"),
        F.floor(F.unix_micros("ts") / parse_duration_micros(block)).alias("_block"))

    earlier_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys, "_block").agg(F.sum("_step").alias("_sum"))
              .select(*keys, "_block", F.coalesce(F.sum("_sum").over(earlier_blocks), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*keys, "_block").orderBy("ts", "history_id").rowsBetween(Window.unboundedPreceding, 0)
    height = F.col("_start") + F.sum("_step").over(inside)
    levels = rows.join(starts, [*keys, "_block"]).withColumn(
        "_level", F.when(F.col("_step") > 0, height).otherwise(height + 1))

    # Rows of one level go up and down in turn, so the row before a refund is its charge.
    this = F.struct("ts", "history_id")
    before = F.lag(this).over(Window.partitionBy(*keys, "_block", "_level").orderBy("ts", "history_id"))
    last = (levels.groupBy(*keys, "_level", "_block").agg(F.max(F.struct("ts", "history_id", "_step")).alias("_last")))
    carried = last.select(*keys, "_level", "_block", F.lag("_last").over(
        Window.partitionBy(*keys, "_level").orderBy("_block")).alias("_carried"))
    refunds = levels.withColumn("_before", before).where("_step < 0").join(carried, [*keys, "_level", "_block"])
    charge = F.coalesce("_before", F.when(F.col("_carried._step") > 0, F.struct("_carried.ts", "_carried.history_id")))
    return refunds.withColumn("_charge", charge).select(
        "history_id", "card_last4", "merchant_key", "currency", "amount", "ts",
        F.col("_charge.history_id").alias("charge_id"), F.col("_charge.ts").alias("charge_ts"))
