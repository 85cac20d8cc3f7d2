"""What a card holder or an investigator learns from many cards or months at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import utc_month

SERIES = ["card_last4", "category", "currency"]


def spend_forecast(categorized: DataFrame, past: int = 3, memory: float = 0.8) -> DataFrame:
    """Expected spending of each card, category and currency in the month after the latest ``ts``.

    The ``past`` months before it are forecast too, each from earlier months alone, beside
    what was really spent.  A forecast is the average of all months since the series began,
    those without spending included; a month counts ``memory`` times as much as the next.
    Rows without a card or currency take no part.
    """
    coming = F.add_months(utc_month(categorized.select(F.max("ts")).scalar()), 1)
    monthly = (categorized.dropna(subset=["card_last4", "currency"])
               .groupBy(*SERIES, utc_month(F.col("ts")).alias("month")).agg(F.sum("amount").alias("total"))
               .withColumn("ago", F.months_between(coming, "month").cast("int")))

    def forecast(back: int):
        """Sums for the month that lies ``back`` months before the coming one."""
        age = F.col("ago") - back
        weighted = F.sum(F.when(age > 0, F.col("total") * F.pow(F.lit(memory), age - 1)))
        spent = F.coalesce(F.sum(F.when(age == 0, F.col("total"))), F.lit(0)) if back else F.lit(None)
        return F.struct(F.lit(back).alias("back"), weighted.alias("weighted"), spent.cast("decimal(28,2)").alias("actual_amount"))

    series = monthly.groupBy(*SERIES).agg(F.max("ago").alias("began"), F.array(*map(forecast, range(past + 1))).alias("months"))
    months = F.col("began") - F.col("back")
    weights = (1 - F.pow(F.lit(memory), months)) / (1 - memory)
    return (series.select(*SERIES, "began", F.inline("months")).where(months > 0)
            .select(*SERIES, F.add_months(coming, -F.col("back")).alias("month"),
                    (F.col("weighted") / weights).cast("decimal(28,2)").alias("expected_amount"), "actual_amount"))


def spend_versus_peers(categorized: DataFrame) -> DataFrame:
    """Each card's total per month, category and currency against all cards with spending there.

    ``share_below`` is the share of those cards that spent less.  A comparison gathers one
    row for each card, and four digits make ten thousand cards at most.
    """
    group = [utc_month(F.col("ts")).alias("month"), "category", "currency"]
    totals = categorized.dropna(subset=["card_last4"]).groupBy("card_last4", *group).agg(F.sum("amount").alias("total_amount"))
    peers = Window.partitionBy("month", "category", "currency")
    cards = F.count("*").over(peers)
    return totals.select("card_last4", "month", "category", "currency", "total_amount", cards.alias("cards"),
                         F.median("total_amount").over(peers).cast("double").alias("median_amount"),
                         ((F.rank().over(peers.orderBy("total_amount")) - 1) / cards).alias("share_below"))


def common_purchase_points(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Merchants where cards had been used before their first fraud.

    ``labels`` has the ``id`` and ``label`` of reported transactions.  ``lift`` tells how
    much more frequent such cards are among a merchant's cards than among all.  Each card
    counts once for a merchant, however often it was used there.
    """
    rows = clean.dropna(subset=["card_last4"]).select("id", "card_last4", "ts", F.lower("merchant").alias("merchant_key"))
    stolen = rows.join(labels.where("label = 'fraud'"), "id").groupBy("card_last4").agg(F.min("ts").alias("fraud_ts"))
    visits = (rows.dropna(subset=["merchant_key"]).groupBy("merchant_key", "card_last4").agg(F.min("ts").alias("first_ts"))
              .join(stolen, "card_last4", "left"))
    usual = stolen.select(F.count("*")).scalar() / rows.select(F.countDistinct("card_last4")).scalar()
    share = F.col("exposed_cards") / F.col("cards")
    return (visits.groupBy("merchant_key")
            .agg(F.count("*").alias("cards"), F.count(F.when(F.col("first_ts") < F.col("fraud_ts"), 1)).alias("exposed_cards"))
            .where("exposed_cards > 0")
            .select("merchant_key", "cards", "exposed_cards", share.alias("exposed_share"), (share / usual).alias("lift")))
