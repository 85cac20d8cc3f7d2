"""Spending summaries, time series and per-card insights over ledger rows.

Every money aggregate groups by currency.  Aggregations run as hash aggregates
with map-side combining; the windows that follow (shares, running totals,
ranks) run over the already-aggregated rows, which are small per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import utc_day, utc_month


def _ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is zero."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def spend_summary(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count, total, min, max, mean and share of the currency total per group."""
    grouped = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))
    # One row per currency; a window over a currency would hold most groups in one task.
    totals = grouped.groupBy(F.col("currency").alias("_of")).agg(F.sum("total_amount").alias("_all"))
    currency_total = F.col("_all")
    return grouped.join(totals, F.col("currency").eqNullSafe(F.col("_of"))).select(
        *by, "transactions", "total_amount", "min_amount", "max_amount",
        (F.col("total_amount").cast("double") / F.col("transactions").cast("double")).alias("mean_amount"),
        _ratio(F.col("total_amount"), currency_total).alias("share"))


def spend_over_time(df: DataFrame, bucket: Column, bucket_name: str, by: Sequence[str]) -> DataFrame:
    """Count and total per time bucket and group, with running total and change.

    ``change`` is against the group's previous bucket that has rows.
    """
    grouped = df.groupBy(bucket.alias(bucket_name), *by).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"))
    series = Window.partitionBy(*by).orderBy(bucket_name)
    running = F.sum("total_amount").over(series.rowsBetween(Window.unboundedPreceding, 0))
    change = (F.col("total_amount") - F.lag("total_amount").over(series)).cast("decimal(28,2)")
    return grouped.select(bucket_name, *by, "transactions", "total_amount",
                          running.cast("decimal(38,2)").alias("running_total"), change.alias("change"))


def top_merchants(df: DataFrame, key: str = "card_last4", k: int = 3) -> DataFrame:
    """Each spender's ``k`` merchants with the highest total per currency."""
    rows = df.filter(F.col(key).isNotNull() & F.col("merchant").isNotNull() & F.col("currency").isNotNull())
    totals = rows.groupBy(key, "currency", F.lower("merchant").alias("merchant_key")).agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transactions"))
    order = Window.partitionBy(key, "currency").orderBy(F.desc("total_amount"), F.asc("merchant_key"))
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        key, "currency", "rank", "merchant_key", "total_amount", "transactions")


def unknown_merchants(categorized: DataFrame) -> DataFrame:
    """Merchant keys with no directory match, with counts and first/last use."""
    rows = categorized.filter(F.col("merchant").isNotNull() & ~F.col("in_directory"))
    return rows.groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("card_last4").alias("cards"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def card_monthly_statement(categorized: DataFrame) -> DataFrame:
    """Per card, month and currency: spending per category and its share."""
    rows = categorized.filter(F.col("card_last4").isNotNull())
    grouped = rows.groupBy("card_last4", utc_month(F.col("ts")).alias("month"), "currency", "category").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"))
    month_total = F.sum("total_amount").over(Window.partitionBy("card_last4", "month", "currency"))
    return grouped.select("card_last4", "month", "currency", "category", "transactions", "total_amount",
                          _ratio(F.col("total_amount"), month_total).alias("share"))


def month_over_month_change(categorized: DataFrame) -> DataFrame:
    """Each card's category spending against the calendar month just before."""
    rows = categorized.filter(F.col("card_last4").isNotNull())
    keys = ["card_last4", "category", "currency"]
    grouped = rows.groupBy(*keys, utc_month(F.col("ts")).alias("month")).agg(
        F.sum("amount").alias("total_amount"))
    series = Window.partitionBy(*keys).orderBy("month")
    adjacent = F.lag("month").over(series) == F.add_months(F.col("month"), -1)
    previous = F.when(adjacent, F.lag("total_amount").over(series))
    out = grouped.withColumn("previous_total", previous)
    change = (F.col("total_amount") - F.col("previous_total")).cast("decimal(28,2)")
    return out.select(*keys, "month", "total_amount", "previous_total", change.alias("change"),
                      _ratio(change, F.col("previous_total")).alias("change_ratio"))


def channel_mix(clean: DataFrame, key: str = "card_last4") -> DataFrame:
    """Online against in-person use per spender."""
    rows = clean.filter(F.col(key).isNotNull())
    online = F.col("channel") == "online"
    present = F.col("channel") == "card_present"
    grouped = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(online, 1)).alias("online"),
        F.count(F.when(present, 1)).alias("card_present"))
    return grouped.select(key, "transactions", "online", "card_present",
                          (F.col("transactions") - F.col("online") - F.col("card_present")).alias("other"),
                          _ratio(F.col("online"), F.col("transactions")).alias("online_share"))


def foreign_spend(clean: DataFrame, home_country: str = "GB", key: str = "card_last4") -> DataFrame:
    """Spending outside ``home_country`` per spender, month and currency."""
    rows = clean.filter(F.col(key).isNotNull() & F.col("location_country").isNotNull()
                        & (F.col("location_country") != home_country))
    return rows.groupBy(key, utc_month(F.col("ts")).alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"),
        F.array_sort(F.collect_set("location_country")).alias("countries"))


def recurring_payments(clean: DataFrame, min_months: int = 2, key: str = "card_last4") -> DataFrame:
    """Same spender, merchant and exact amount charged in several calendar months."""
    rows = clean.filter(F.col(key).isNotNull() & F.col("merchant").isNotNull()
                        & F.col("currency").isNotNull() & (F.col("amount") > 0))
    grouped = rows.groupBy(key, F.lower("merchant").alias("merchant_key"), "currency", "amount").agg(
        F.countDistinct(utc_month(F.col("ts"))).cast("int").alias("months"),
        F.count(F.lit(1)).alias("charges"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return grouped.filter(F.col("months") >= min_months)


def daily_active_cards(clean: DataFrame) -> DataFrame:
    """Transactions and distinct cards per UTC day."""
    return clean.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.countDistinct("card_last4").alias("active_cards"))


def refund_summary(clean: DataFrame) -> DataFrame:
    """Refund count, refunded sum and refund share per merchant and currency."""
    refund = F.col("amount") < 0
    grouped = clean.groupBy(F.lower("merchant").alias("merchant_key"), "currency").agg(
        F.count(F.when(refund, 1)).alias("refunds"),
        (-F.sum(F.when(refund, F.col("amount")))).cast("decimal(28,2)").alias("refunded"),
        F.count(F.lit(1)).alias("transactions"))
    return grouped.filter(F.col("refunds") > 0).select(
        "merchant_key", "currency", "refunds", "refunded", "transactions",
        _ratio(F.col("refunds"), F.col("transactions")).alias("refund_share"))


def category_source_coverage(categorized: DataFrame) -> DataFrame:
    """Rows and spending per currency and category source, with row share."""
    grouped = categorized.groupBy("currency", "category_source").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"))
    currency_rows = F.sum("transactions").over(Window.partitionBy("currency"))
    return grouped.select("currency", "category_source", "transactions", "total_amount",
                          _ratio(F.col("transactions"), currency_rows).alias("share_of_rows"))


def spend_rollup(categorized: DataFrame) -> DataFrame:
    """Totals per (currency, category, merchant_key), (currency, category), currency.

    ``level`` tells a subtotal from a null value in the data.
    """
    rolled = categorized.rollup("currency", "category", "merchant_key").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2)
    return rolled.filter(F.col("_gid") != 7).select(
        level.cast("int").alias("level"), "currency", "category", "merchant_key",
        "transactions", "total_amount")


def approx_distinct_cards(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per merchant key."""
    return clean.groupBy(F.lower("merchant").alias("merchant_key")).agg(
        F.approx_count_distinct("card_last4", rsd).cast("bigint").alias("cards_estimate"))


def approx_amount_quantiles(categorized: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of amounts per category and currency."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    grouped = categorized.groupBy("category", "currency").agg(
        F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
    return grouped.select("category", "currency", "transactions",
                          *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                            for i, n in enumerate(["p50", "p90", "p99"])])
