"""Findings for people to follow up: double charges and unreliable category hints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.functions.text import tidy
from pennyflow.functions.timeutil import parse_duration_micros


def duplicate_charges(clean: DataFrame, within: str = "5 minutes") -> DataFrame:
    """Charges that repeat the one just before them.

    ``clean`` has ``history_id``, ``card_last4``, ``merchant``, ``currency``, ``amount``
    and ``ts``, tidied.  Charges of one card, merchant (ignoring case), currency and
    amount are compared in order of time; one at most ``within`` after the one before
    is flagged.  Rows without one of these, refunds and zero amounts take no part.
    """
    keys = ["card_last4", "merchant_key", "currency", "amount"]
    rows = (clean.withColumn("merchant_key", F.lower("merchant")).where("amount > 0").dropna(subset=keys[:3])
            .select("history_id", *keys, "ts"))
    order = Window.partitionBy(*keys).orderBy("ts", "history_id")
    before = F.lag(F.struct("history_id", "ts")).over(order)
    return (rows.withColumn("before", before)
            .where(F.unix_micros("ts") - F.unix_micros("before.ts") <= parse_duration_micros(within))
            .select("history_id", "card_last4", "merchant_key", "currency", "amount", "ts",
                    F.col("before.history_id").alias("previous_id"), F.col("before.ts").alias("previous_ts")))


def hint_disagreement(categorized: DataFrame) -> DataFrame:
    """Merchants of the directory whose producers' hints differ from its category.

    Counts hints first, so a popular merchant's rows never meet in one task.
    ``top_hint`` is the most frequent hint, the first in order on a tie.
    """
    rows = categorized.where("category_source = 'merchant' AND category_hint IS NOT NULL")
    hints = rows.groupBy("merchant_key", F.lower(tidy(F.col("category"))).alias("category"), "category_hint").count()
    other = F.when(F.col("category_hint") != F.col("category"), F.col("count")).otherwise(0)
    top = F.min(F.struct((-F.col("count")).alias("fewer"), "category_hint"))
    return (hints.groupBy("merchant_key", "category")
            .agg(F.sum("count").alias("hinted"), F.sum(other).alias("disagreeing"), top.alias("top"))
            .where("disagreeing > 0")
            .select("merchant_key", "category", "hinted", "disagreeing",
                    (F.col("disagreeing") / F.col("hinted")).alias("disagree_share"),
                    F.col("top.category_hint").alias("top_hint"), (-F.col("top.fewer")).alias("top_hint_rows")))
