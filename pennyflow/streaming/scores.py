"""Fraud scores for transactions as they arrive, by a model trained once on earlier reports.

A score draws on the transaction itself and on what its card did before it in the log, so it
doesn't depend on how the log is cut into batches, and later records never change it.  The model
and the cards' totals are stored beside the scores.  A batch that runs again writes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import MICROS_PER_DAY
from pennyflow.operators import enrich, models
from pennyflow.sinks.ledger import read_parquet_or_empty, write_batch_partition
from pennyflow.streaming import card_habits

HABIT_FEATURES = ["above_usual", "unusual_country", "same_hour", "new_card"]
SCORES = "id string, card_last4 string, ts timestamp, fraud_score double"
# Every so many batches the cards' totals are added up anew, so a batch reads at most that many parts.
BATCHES_PER_SUM = 64
# Positions of the log that one task counts for a busy card.
RECORDS_PER_BLOCK = 1 << 20


def _habit_features() -> list[Column]:
    """How far a transaction departs from its card's habits; zero where there are none yet."""
    zero = F.lit(0.0)
    usual = F.col("currency_amount") / F.col("currency_count")
    return [
        F.when(F.col("currency_count") > 0, F.log1p(F.abs(F.col("amount").cast("double"))) - F.log1p(usual)).otherwise(zero)
        .alias("above_usual"),
        F.when(F.col("any_count") > 0, 1 - F.col("country_count") / F.col("any_count")).otherwise(zero).alias("unusual_country"),
        F.log1p(F.coalesce(F.col("hour_count"), F.lit(0)).cast("double")).alias("same_hour"),
        (F.coalesce(F.col("any_count"), F.lit(0)) == 0).cast("double").alias("new_card")]


class FraudScores:
    """Scores each batch's new transactions; :meth:`learn` comes first.

    Refuses a directory in which two entries share a merchant key.
    """

    def __init__(self, spark: SparkSession, root: str, directory: DataFrame):
        self.spark = spark
        self.model, self.totals, self.scores = f"{root}/model", f"{root}/card-totals", f"{root}/scores"
        self.directory = enrich.directory_entries(directory)
        self.weights: dict[str, float] = {}

    def _features(self, clean: DataFrame, position: Column, block: int, before: DataFrame | None, *keep: str) -> DataFrame:
        habits = card_habits.habits_before(clean, position, block, before)
        return (enrich.categorize(clean, self.directory).join(habits, "id", "left")
                .select("id", *keep, *models.own_features(), *_habit_features()))

    def learn(self, stored: DataFrame, labels: DataFrame) -> None:
        """Train on ``stored`` transactions and their ``labels``, or take up the model that is there."""
        weights = read_parquet_or_empty(self.spark, self.model, "feature string, weight double")
        self.stored = enrich.clean_transactions(stored)
        self.weights = {r["feature"]: r["weight"] for r in weights.collect()}
        if self.weights:
            return
        # Habits are a card's own, so only cards with a labelled transaction can teach.
        cards = self.stored.join(labels, "id", "left_semi").select(F.col("card_last4").alias("_card")).distinct()
        taught = self.stored.join(cards, F.col("card_last4").eqNullSafe(F.col("_card")), "left_semi")
        features = self._features(taught, F.unix_micros("ts"), MICROS_PER_DAY, None)
        names = models.OWN_FEATURES + HABIT_FEATURES
        # Without labels every transaction is as likely fraud as not.
        self.weights = models.fraud_weights(features, labels, names) or {"intercept": 0.0}
        self.spark.createDataFrame(list(self.weights.items()), weights.schema).coalesce(1).write.mode("overwrite").parquet(self.model)

    def _totals_before(self, run: str, batch_id: int) -> DataFrame:
        """The cards' totals of all transactions that came before the batch."""
        if batch_id == 0:
            return card_habits.habit_totals(self.stored)
        first = (batch_id - 1) // BATCHES_PER_SUM * BATCHES_PER_SUM
        parts = read_parquet_or_empty(self.spark, self.totals, f"{card_habits.TOTALS}, run string, batch_id long")
        return parts.where((F.col("run") == run) & F.col("batch_id").between(first, batch_id - 1)).drop("run", "batch_id")

    def __call__(self, new_rows: DataFrame, earlier: Callable[..., DataFrame], run: str, batch_id: int) -> None:
        # Cards are matched by their tidied number; the score keeps the one in the record.
        clean = enrich.clean_transactions(new_rows.withColumn("card", F.col("card_last4"))).persist()
        before = self._totals_before(run, batch_id).persist()
        rows = self._features(clean, F.col("seq"), RECORDS_PER_BLOCK, before, "card", "ts")
        evidence = sum((F.col(name) * weight for name, weight in self.weights.items() if name != "intercept"),
                       F.lit(self.weights["intercept"]))
        write_batch_partition(rows.select("id", F.col("card").alias("card_last4"), "ts", (1 / (1 + F.exp(-evidence))).alias("fraud_score")),
                              self.scores, run, batch_id)
        write_batch_partition(card_habits.habit_totals(clean, before if batch_id % BATCHES_PER_SUM == 0 else None),
                              self.totals, run, batch_id)
        before.unpersist()
        clean.unpersist()

    def read(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.scores, f"{SCORES}, run string, batch_id long").drop("run", "batch_id")
