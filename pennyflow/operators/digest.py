"""The monthly message to a card holder, put together from spending, budgets and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import utc_month
from pennyflow.operators import budgets, fraud, spending

MONTH = ["card_last4", "month", "currency"]


def monthly_digest(categorized: DataFrame, budget_rows: DataFrame) -> DataFrame:
    """One row per card, month and currency with transactions.

    ``total_amount`` and its ``change`` on the month before (null if that has no rows), the
    ``top_category`` by amount, the categories that are over budget, how much went to
    recurring payments, and the number of fraud ``alerts``.  Every part is added up to card
    and month before the parts are joined.
    """
    rows = categorized.dropna(subset=["card_last4", "currency"]).withColumn("month", utc_month(F.col("ts")))
    totals = (rows.groupBy(*MONTH, "category").agg(F.sum("amount").alias("amount"))
              .groupBy(*MONTH).agg(F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
                                   F.min(F.struct((-F.col("amount")).alias("less"), "category")).alias("top")))
    before = F.lag(F.struct("month", "total_amount")).over(Window.partitionBy("card_last4", "currency").orderBy("month"))
    totals = totals.withColumn("before", before).select(
        *MONTH, "total_amount",
        F.when(F.add_months("before.month", 1) == F.col("month"), F.col("total_amount") - F.col("before.total_amount"))
        .cast("decimal(28,2)").alias("change"), F.col("top.category").alias("top_category"))

    over = (budgets.budget_status(categorized, budget_rows).where("status = 'over'")
            .groupBy(*MONTH).agg(F.array_sort(F.collect_set("category")).alias("over_budgets")))
    payment = ["card_last4", "merchant_key", "currency", "amount"]
    recurring = (rows.groupBy(*payment, "month").count()
                 .join(spending.recurring_payments(categorized).select(*payment), payment, "left_semi")
                 .groupBy(*MONTH).agg(F.sum(F.col("amount") * F.col("count")).alias("recurring_amount")))
    alerts = (rows.select("id", *MONTH).join(fraud.fraud_alerts(categorized).select("id"), "id", "left_semi")
              .groupBy(*MONTH).agg(F.count(F.lit(1)).alias("alerts")))
    return (totals.join(over, MONTH, "left").join(recurring, MONTH, "left").join(alerts, MONTH, "left")
            .select(*MONTH, "total_amount", "change", "top_category",
                    F.coalesce("over_budgets", F.array().cast("array<string>")).alias("over_budgets"),
                    F.coalesce("recurring_amount", F.lit(0)).cast("decimal(28,2)").alias("recurring_amount"),
                    F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts")))
