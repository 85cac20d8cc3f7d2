"""What a card did before each of its transactions, in the order in which they became known.

A habit is a running count and amount for one card and one value: a country, a currency, an
hour, or any.  These add up, so what is known of older transactions is a few totals for each
card, and a busy card's rows are counted in blocks that different tasks take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import MICROS_PER_HOUR

KEYS = ["card_last4", "kind", "value"]
TOTALS = "card_last4 string, kind string, value string, transactions long, total_amount decimal(38,2)"
KINDS = ("any", "country", "currency", "hour")


def _values() -> dict[str, Column]:
    """The value that a transaction has of each kind of habit; never null."""
    return {"any": F.lit(""), "country": F.coalesce("location_country", F.lit("")), "currency": F.coalesce("currency", F.lit("")),
            "hour": F.floor(F.unix_micros("ts") / MICROS_PER_HOUR).cast("string")}


def _facts(clean: DataFrame, *columns: str | Column) -> DataFrame:
    """One row for each transaction of a card and kind of habit."""
    kinds = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in _values().items()]))
    return clean.where("card_last4 is not null").select("card_last4", F.abs("amount").alias("size"), *columns, kinds)


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*KEYS).agg(F.sum("transactions").alias("transactions"),
                                     F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"))


def habit_totals(clean: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The totals of all ``clean`` transactions, added to those of ``before``."""
    totals = _facts(clean).groupBy(*KEYS).agg(F.count("*").alias("transactions"), F.sum("size").cast("decimal(38,2)").alias("total_amount"))
    return totals if before is None else _summed(totals.unionByName(before))


def habits_before(clean: DataFrame, position: Column, block: int, before: DataFrame | None = None) -> DataFrame:
    """(id, ``<kind>_count``, ``<kind>_amount``): the card's earlier transactions that share each value.

    Rows go by ``position``, then id; ``before`` holds the totals of older ones.  ``block`` is the
    span of positions that a task counts on its own.  Transactions without a card are left out.
    """
    span = F.floor(position / block).alias("block")
    totals = _facts(clean, span).groupBy(*KEYS, "block").agg(
        F.count("*").alias("transactions"), F.sum("size").cast("decimal(38,2)").alias("total_amount"))
    if before is not None:
        cards = clean.select("card_last4").distinct()
        # Older totals have no block, which comes first in order.
        totals = totals.unionByName(before.join(cards, "card_last4", "left_semi").withColumn("block", F.lit(None).cast("long")))
    earlier = Window.partitionBy(*KEYS).orderBy(F.asc_nulls_first("block")).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*KEYS, "block", F.sum("transactions").over(earlier).alias("count"),
                            F.sum("total_amount").over(earlier).alias("amount")).where("block is not null and count is not null")
    # What is carried into a block stands before its transactions, as a row that has a value of one kind only.
    rows = clean.where("card_last4 is not null").select(
        "id", "card_last4", span, position.alias("at"), F.lit(1).cast("long").alias("count"),
        F.abs("amount").cast("decimal(38,2)").alias("amount"), F.lit(False).alias("older"), *[v.alias(k) for k, v in _values().items()])
    older = carried.select(
        F.lit(None).cast("string").alias("id"), "card_last4", "block", F.lit(None).cast("long").alias("at"), "count", "amount",
        F.lit(True).alias("older"), *[F.when(F.col("kind") == kind, F.col("value")).alias(kind) for kind in KINDS])
    # Dealt out once for all kinds.
    together = rows.unionByName(older).repartition("card_last4", "block")
    same = {kind: Window.partitionBy("card_last4", "block", kind).orderBy(F.desc("older"), "at", "id")
            .rowsBetween(Window.unboundedPreceding, -1) for kind in KINDS}
    zero = F.lit(0)
    counted = together.select(
        "id", "older", *[F.coalesce(F.sum("count").over(same[kind]), zero).alias(f"{kind}_count") for kind in KINDS],
        *[F.coalesce(F.sum("amount").over(same[kind]), zero).cast("double").alias(f"{kind}_amount") for kind in KINDS])
    return counted.where("not older").groupBy("id").agg(
        *[F.max(f"{kind}_{what}").alias(f"{kind}_{what}") for what in ("count", "amount") for kind in KINDS])
