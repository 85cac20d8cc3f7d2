"""Monthly category budgets per card: status and the transactions that cross them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import utc_day, utc_month

BUDGET_KEYS = ["card_last4", "category", "currency", "month"]
WARNING_SHARE = "0.8"


def _counted(categorized: DataFrame) -> DataFrame:
    """Transactions with the budget key they count for."""
    return categorized.filter(F.col("card_last4").isNotNull()).select(
        "id", "card_last4", "category", "currency", utc_month(F.col("ts")).alias("month"), "ts", "amount")


def distinct_budgets(budgets: DataFrame) -> DataFrame:
    """One row per budget key; rows equal in the key are copies of one budget.

    Grouping on the key leaves the rows hash-partitioned by it, so the join
    with spending on the same key needs no further shuffle.  They are merged, never
    broadcast: there are many per card, and in memory they take ten times their size on disk.
    """
    return budgets.groupBy(*BUDGET_KEYS).agg(F.max("budget").alias("budget")).hint("merge")


def _status(spent: F.Column, budget: F.Column) -> F.Column:
    return (F.when(spent > budget, "over")
            .when(spent >= budget * F.lit(WARNING_SHARE).cast("decimal(2,1)"), "warning").otherwise("ok"))


def budget_status(categorized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Spent, remaining and status for every distinct budget row.

    Spending is aggregated to one row per budget key before it meets the
    budgets, so the join moves one row per key, not per transaction.
    """
    spent = _counted(categorized).groupBy(*BUDGET_KEYS).agg(F.sum("amount").alias("_spent"))
    joined = distinct_budgets(budgets).join(spent, BUDGET_KEYS, "left")
    amount = F.coalesce(F.col("_spent"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    return joined.select(*BUDGET_KEYS, "budget", amount.alias("spent"),
                         (F.col("budget") - amount).cast("decimal(28,2)").alias("remaining"),
                         _status(amount, F.col("budget")).alias("status"))


def _reaches(spent: F.Column) -> F.Column:
    """Whether ``spent`` is at the row's ``threshold`` of its ``budget``."""
    warning = spent >= F.col("budget") * F.lit(WARNING_SHARE).cast("decimal(2,1)")
    return F.when(F.col("threshold") == "over", spent > F.col("budget")).otherwise(warning)


def threshold_crossings(categorized: DataFrame, budgets: DataFrame) -> DataFrame:
    """The first transaction after which each budget reaches warning, and over.

    Day totals, not transactions, meet the budgets.  They tell on which days a level can
    have been reached first: refunds aside, the day's spending is enough for it, and no
    earlier day ended at the level.  Only the transactions of those days are added up one
    by one.
    """
    rows = _counted(categorized).withColumn("_day", utc_day(F.col("ts")))
    days = (rows.groupBy(*BUDGET_KEYS, "_day").agg(F.sum("amount").alias("_total"),
                                                   F.sum(F.greatest("amount", F.lit(0))).alias("_most"))
            .join(distinct_budgets(budgets), BUDGET_KEYS)
            .withColumn("threshold", F.explode(F.array(F.lit("warning"), F.lit("over")))))
    earlier = (Window.partitionBy(*BUDGET_KEYS, "threshold").orderBy("_day")
               .rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    days = days.withColumn("_done", F.coalesce(F.max(_reaches(F.col("_before") + F.col("_total"))).over(earlier), F.lit(False)))
    open_days = (days.filter(~F.col("_done") & _reaches(F.col("_before") + F.col("_most")))
                 .select(*BUDGET_KEYS, "_day", "threshold", "budget", "_before"))
    inside = (Window.partitionBy(*BUDGET_KEYS, "_day", "threshold").orderBy("ts", "id")
              .rowsBetween(Window.unboundedPreceding, 0))
    spent = (F.col("_before") + F.sum("amount").over(inside)).cast("decimal(28,2)")
    reached = (rows.join(open_days, [*BUDGET_KEYS, "_day"]).withColumn("spent_after", spent)
               .filter(_reaches(F.col("spent_after"))))
    first = reached.groupBy(*BUDGET_KEYS, "threshold").agg(F.min(F.struct("ts", "id", "spent_after")).alias("_first"))
    return first.select(*BUDGET_KEYS, "threshold", "_first.id", "_first.ts", "_first.spent_after")
