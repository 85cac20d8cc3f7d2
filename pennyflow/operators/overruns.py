"""How likely a monthly budget is to be exceeded, told in the middle of the month."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import utc_day, utc_month
from pennyflow.operators.budgets import BUDGET_KEYS, distinct_budgets
from pennyflow.session import checkpoint_root

FEATURES = ["used", "pace", "log_spent", "log_budget", "log_payments", "log_card_payments", "log_card_spent", "exceeded"]
FOLDS = 3


def _amounts(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("double")


def budget_features(categorized: DataFrame, budget_rows: DataFrame, day: int) -> DataFrame:
    """Each budget with what was spent before ``day`` of its month, and features from that alone.

    ``_label`` is 1 if the whole month went over, 0 if not, and null for months
    that have no transactions from ``day`` on yet.
    """
    early = F.dayofmonth(utc_day(F.col("ts"))) < day
    rows = categorized.where("card_last4 is not null").withColumn("month", utc_month(F.col("ts")))
    spent = rows.groupBy(*BUDGET_KEYS).agg(F.sum("amount").alias("total"), F.sum(F.when(early, F.col("amount"))).alias("early"),
                                           F.count(F.when(early, 1)).alias("payments"))
    cards = spent.groupBy("card_last4", "currency", "month").agg(F.sum("early").alias("card_spent"), F.sum("payments").alias("card_payments"))
    done = rows.where(~early).select("month").distinct().withColumn("done", F.lit(True))
    joined = (distinct_budgets(budget_rows).join(spent, BUDGET_KEYS, "left").join(cards, ["card_last4", "currency", "month"], "left")
              .join(F.broadcast(done), "month", "left"))
    so_far, budget = F.greatest(_amounts("early"), F.lit(0.0)), F.greatest(_amounts("budget"), F.lit(0.0))
    over = F.coalesce(F.col("total"), F.lit(0)) > F.col("budget")
    return joined.select(
        *BUDGET_KEYS, "budget", F.coalesce("early", F.lit(0)).cast("decimal(28,2)").alias("spent_so_far"),
        F.least(so_far / (budget + 1), F.lit(2.0)).alias("used"), F.log((so_far + 10) / (budget + 10)).alias("pace"),
        F.log1p(so_far).alias("log_spent"), F.log1p(budget).alias("log_budget"), F.log1p(_amounts("payments")).alias("log_payments"),
        F.log1p(_amounts("card_payments")).alias("log_card_payments"),
        F.log1p(F.greatest(_amounts("card_spent"), F.lit(0.0))).alias("log_card_spent"),
        F.coalesce(F.col("early") > F.col("budget"), F.lit(False)).cast("double").alias("exceeded"),
        F.when(F.col("done"), over.cast("double")).alias("_label"))


def overrun_forecast(categorized: DataFrame, budget_rows: DataFrame, day: int = 16) -> DataFrame:
    """Every distinct budget with ``spent_so_far`` (before ``day`` of its month) and ``overrun_probability``.

    Cards are split into groups, and the budgets of each group are scored by a logistic
    regression trained on the other groups' finished months, so a card's own later spending
    never takes part.  Where those months all ended alike, the probability is their share
    that went over, and a half without any.
    """
    checkpoint_root(budget_rows.sparkSession)
    rows = budget_features(categorized, budget_rows, day).withColumn(
        "_fold", F.pmod(F.xxhash64("card_last4"), F.lit(FOLDS))).checkpoint()
    ends = {(r["_fold"], r["_label"]): r["count"] for r in rows.where("_label is not null").groupBy("_fold", "_label").count().collect()}
    parts = []
    for fold in range(FOLDS):
        mine = rows.where(F.col("_fold") == fold)
        over, kept = (sum(n for (f, label), n in ends.items() if f != fold and label == end) for end in (1.0, 0.0))
        if over and kept:
            model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="_features"),
                                     LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.001, maxIter=50)]
                             ).fit(rows.where((F.col("_fold") != fold) & F.col("_label").isNotNull()))
            scored = model.transform(mine).withColumn("_p", vector_to_array("probability")[1])
        else:
            scored = mine.withColumn("_p", F.lit(over / (over + kept) if over + kept else 0.5))
        parts.append(scored.select(*BUDGET_KEYS, "budget", "spent_so_far", F.col("_p").alias("overrun_probability")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
