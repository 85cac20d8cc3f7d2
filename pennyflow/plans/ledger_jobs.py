"""Spending analytics over the stored ledger (``txn_ledger``).

Every job cleans the ledger first, so grouping and matching are not split by
spacing or case, and most categorize it against the merchant directory.  Each
job takes a Spark session and the folder holding the tables.  The ``*_SQL``
constants restate a job's result in DuckDB SQL over the same tables, as an
independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import utc_day, utc_hour, utc_month, utc_week
from pennyflow.operators import enrich, profile, reads, spending
from pennyflow.sources.tables import read_ledger_table, read_table

# Parameters of the registered backend reads: two cards over February 2024,
# and the twenty newest transactions.
RANGE_START = "2024-02-01T00:00:00Z"
RANGE_END = "2024-03-01T00:00:00Z"
RANGE_CARDS = ("7310", "4205")
NEWEST_N = 20


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.clean_transactions(read_ledger_table(spark, folder))


def cleaned_history(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.clean_transactions(read_table(spark, folder, "card_history"))


def categorized(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.categorize(cleaned(spark, folder), read_table(spark, folder, "merchant_directory"))


def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with tidy text columns, every row kept."""
    return cleaned(spark, folder)


def categorize_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's category, from the merchant directory first."""
    return categorized(spark, folder).select(
        "id", "merchant_key", "category", "category_source", "mcc", "online_only")


def category_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Spending categorized by the directory, by the hint, and not at all."""
    return spending.category_source_coverage(categorized(spark, folder))


def spend_summary_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, extremes, mean and share per category and currency."""
    return spending.spend_summary(categorized(spark, folder), ["category", "currency"])


def spend_summary_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, extremes, mean and share per merchant and currency."""
    rows = cleaned(spark, folder).withColumn("merchant_key", F.lower("merchant"))
    return spending.spend_summary(rows, ["merchant_key", "currency"])


def spend_rollup_category_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Totals for merchant within category, category, and currency."""
    return spending.spend_rollup(categorized(spark, folder))


def spend_over_time_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spending per currency with running total and change."""
    return spending.spend_over_time(cleaned(spark, folder), utc_day(F.col("ts")), "day", ["currency"])


def spend_over_time_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly spending per category and currency with running total and change."""
    return spending.spend_over_time(categorized(spark, folder), utc_hour(F.col("ts")), "hour",
                                    ["category", "currency"])


def weekly_spend_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly (Monday-start) spending per category and currency."""
    return spending.spend_over_time(categorized(spark, folder), utc_week(F.col("ts")), "week",
                                    ["category", "currency"])


def monthly_spend_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spending per card and currency with running total and change."""
    rows = cleaned(spark, folder).filter(F.col("card_last4").isNotNull())
    series = spending.spend_over_time(rows, utc_month(F.col("ts")), "month", ["card_last4", "currency"])
    return series.select("card_last4", "month", "currency", "transactions", "total_amount",
                         "running_total", "change")


def top_merchants_per_card(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's three merchants with the most spending, per currency."""
    return spending.top_merchants(cleaned(spark, folder), "card_last4", 3)


def unknown_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants in transactions that the directory lacks."""
    return spending.unknown_merchants(categorized(spark, folder))


def card_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Per card and month: spending per category and its share."""
    return spending.card_monthly_statement(categorized(spark, folder))


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Category spending per card against the previous calendar month."""
    return spending.month_over_month_change(categorized(spark, folder))


def channel_mix_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """Online against in-person use per card."""
    return spending.channel_mix(cleaned(spark, folder))


def foreign_spend_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """Spending outside GB per card, month and currency."""
    return spending.foreign_spend(cleaned(spark, folder))


def recurring_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Likely subscriptions: same card, merchant and amount in several months."""
    return spending.recurring_payments(cleaned(spark, folder))


def daily_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cards and transactions per UTC day."""
    return spending.daily_active_cards(cleaned(spark, folder))


def refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds per merchant and currency."""
    return spending.refund_summary(cleaned(spark, folder))


def approx_distinct_cards_per_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cards per merchant."""
    return spending.approx_distinct_cards(cleaned(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount percentiles per category and currency."""
    return spending.approx_amount_quantiles(categorized(spark, folder))


def ledger_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, distinct values and untidy text per ledger column."""
    return profile.column_profile(read_ledger_table(spark, folder))


def ledger_range_for_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions of the given cards in a time range."""
    return reads.in_range(read_ledger_table(spark, folder), RANGE_START, RANGE_END, RANGE_CARDS)


def newest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest stored transactions, ranked."""
    return reads.newest(read_ledger_table(spark, folder), NEWEST_N)


def _tidy_sql(column: str) -> str:
    return f"nullif(trim(regexp_replace({column}, '[ \\t\\n\\r\\f\\v]+', ' ', 'g')), '')"


# The cleaned ledger in DuckDB SQL: white space runs collapsed, ends trimmed,
# empty text null, codes upper-cased, hint and channel lower-cased.
CLEAN_LEDGER_SQL = f"""
SELECT id, {_tidy_sql('merchant')} AS merchant, lower({_tidy_sql('category_hint')}) AS category_hint,
       amount, upper({_tidy_sql('currency')}) AS currency, ts,
       upper({_tidy_sql('location_country')}) AS location_country,
       lower({_tidy_sql('channel')}) AS channel, {_tidy_sql('card_last4')} AS card_last4, raw
FROM txn_ledger
"""

# Cleaned ledger rows with the directory's category, else the hint, else none.
CATEGORIZED_LEDGER_SQL = f"""
SELECT c.*, lower(c.merchant) AS merchant_key,
       coalesce(d.category, c.category_hint, 'uncategorized') AS category,
       CASE WHEN d.category IS NOT NULL THEN 'merchant'
            WHEN c.category_hint IS NOT NULL THEN 'hint' ELSE 'none' END AS category_source,
       d.mcc, d.online_only, d.merchant_key IS NOT NULL AS in_directory
FROM ({CLEAN_LEDGER_SQL}) c
LEFT JOIN (SELECT lower({_tidy_sql('merchant')}) AS merchant_key, category, CAST(mcc AS VARCHAR) AS mcc,
                  online_only FROM merchant_directory) d
  ON lower(c.merchant) = d.merchant_key
"""

_UTC = "timezone('UTC', ts)"

CATEGORIZE_SPENDING_SQL = f"""
SELECT id, merchant_key, category, category_source, mcc, online_only FROM ({CATEGORIZED_LEDGER_SQL})
"""

CATEGORY_SOURCE_COVERAGE_SQL = f"""
SELECT currency, category_source, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY currency) AS DOUBLE) AS share_of_rows
FROM ({CATEGORIZED_LEDGER_SQL}) GROUP BY currency, category_source
"""


def _summary_sql(keys: str, source: str) -> str:
    return f"""
SELECT {keys}, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       CAST(sum(amount) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS mean_amount,
       CASE WHEN sum(sum(amount)) OVER (PARTITION BY currency) <> 0
            THEN CAST(sum(amount) AS DOUBLE) / CAST(sum(sum(amount)) OVER (PARTITION BY currency) AS DOUBLE)
       END AS share
FROM ({source}) GROUP BY {keys}
"""


SPEND_SUMMARY_BY_CATEGORY_SQL = _summary_sql("category, currency", CATEGORIZED_LEDGER_SQL)
SPEND_SUMMARY_BY_MERCHANT_SQL = _summary_sql(
    "merchant_key, currency", f"SELECT *, lower(merchant) AS merchant_key FROM ({CLEAN_LEDGER_SQL})")

SPEND_ROLLUP_CATEGORY_MERCHANT_SQL = f"""
SELECT CAST(CASE grouping(currency, category, merchant_key) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       currency, category, merchant_key, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM ({CATEGORIZED_LEDGER_SQL})
GROUP BY GROUPING SETS ((currency, category, merchant_key), (currency, category), (currency))
"""


def _series_sql(bucket: str, name: str, keys: str, source: str, where: str = "TRUE") -> str:
    return f"""
SELECT {name}, {keys}, transactions, total_amount,
       CAST(sum(total_amount) OVER (PARTITION BY {keys} ORDER BY {name}
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total,
       CAST(total_amount - lag(total_amount) OVER (PARTITION BY {keys} ORDER BY {name}) AS DECIMAL(28,2)) AS change
FROM (SELECT {bucket} AS {name}, {keys}, count(*) AS transactions,
             CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
      FROM ({source}) WHERE {where} GROUP BY ALL)
"""


SPEND_OVER_TIME_DAILY_SQL = _series_sql(f"CAST({_UTC} AS DATE)", "day", "currency", CLEAN_LEDGER_SQL)
SPEND_OVER_TIME_HOURLY_SQL = _series_sql(f"timezone('UTC', date_trunc('hour', {_UTC}))", "hour",
                                         "category, currency", CATEGORIZED_LEDGER_SQL)
WEEKLY_SPEND_BY_CATEGORY_SQL = _series_sql(f"CAST(date_trunc('week', {_UTC}) AS DATE)", "week",
                                           "category, currency", CATEGORIZED_LEDGER_SQL)
MONTHLY_SPEND_BY_CARD_SQL = f"""
SELECT card_last4, month, currency, transactions, total_amount, running_total, change FROM (
{_series_sql(f"CAST(date_trunc('month', {_UTC}) AS DATE)", "month", "card_last4, currency",
             CLEAN_LEDGER_SQL, "card_last4 IS NOT NULL")})
"""

TOP_MERCHANTS_PER_CARD_SQL = f"""
SELECT card_last4, currency, CAST(rank AS INTEGER) AS rank, merchant_key, total_amount, transactions FROM (
  SELECT *, row_number() OVER (PARTITION BY card_last4, currency
                               ORDER BY total_amount DESC, merchant_key ASC) AS rank
  FROM (SELECT card_last4, currency, lower(merchant) AS merchant_key,
               CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(*) AS transactions
        FROM ({CLEAN_LEDGER_SQL})
        WHERE card_last4 IS NOT NULL AND merchant IS NOT NULL AND currency IS NOT NULL
        GROUP BY ALL))
WHERE rank <= 3
"""

UNKNOWN_MERCHANTS_SQL = f"""
SELECT merchant_key, count(*) AS transactions, count(DISTINCT card_last4) AS cards,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({CATEGORIZED_LEDGER_SQL}) WHERE merchant IS NOT NULL AND NOT in_directory GROUP BY merchant_key
"""

CARD_MONTHLY_STATEMENT_SQL = f"""
SELECT card_last4, month, currency, category, transactions, total_amount,
       CASE WHEN sum(total_amount) OVER w <> 0
            THEN CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER w AS DOUBLE) END AS share
FROM (SELECT card_last4, CAST(date_trunc('month', {_UTC}) AS DATE) AS month, currency, category,
             count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
      FROM ({CATEGORIZED_LEDGER_SQL}) WHERE card_last4 IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY card_last4, month, currency)
"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH m AS (
  SELECT card_last4, category, currency, CAST(date_trunc('month', {_UTC}) AS DATE) AS month,
         CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
  FROM ({CATEGORIZED_LEDGER_SQL}) WHERE card_last4 IS NOT NULL GROUP BY ALL)
SELECT a.card_last4, a.category, a.currency, a.month, a.total_amount, b.total_amount AS previous_total,
       CAST(a.total_amount - b.total_amount AS DECIMAL(28,2)) AS change,
       CASE WHEN b.total_amount <> 0
            THEN CAST(CAST(a.total_amount - b.total_amount AS DECIMAL(28,2)) AS DOUBLE)
                 / CAST(b.total_amount AS DOUBLE) END AS change_ratio
FROM m a LEFT JOIN m b
  ON a.card_last4 = b.card_last4 AND a.category = b.category
 AND a.currency IS NOT DISTINCT FROM b.currency AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

CHANNEL_MIX_BY_CARD_SQL = f"""
SELECT card_last4, count(*) AS transactions,
       count(*) FILTER (WHERE channel = 'online') AS online,
       count(*) FILTER (WHERE channel = 'card_present') AS card_present,
       count(*) - count(*) FILTER (WHERE channel = 'online') - count(*) FILTER (WHERE channel = 'card_present') AS other,
       CAST(count(*) FILTER (WHERE channel = 'online') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS online_share
FROM ({CLEAN_LEDGER_SQL}) WHERE card_last4 IS NOT NULL GROUP BY card_last4
"""

FOREIGN_SPEND_BY_CARD_SQL = f"""
SELECT card_last4, CAST(date_trunc('month', {_UTC}) AS DATE) AS month, currency, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       list_sort(list(DISTINCT location_country)) AS countries
FROM ({CLEAN_LEDGER_SQL})
WHERE card_last4 IS NOT NULL AND location_country IS NOT NULL AND location_country <> 'GB'
GROUP BY ALL
"""

RECURRING_PAYMENTS_SQL = f"""
SELECT card_last4, lower(merchant) AS merchant_key, currency, amount,
       CAST(count(DISTINCT date_trunc('month', {_UTC})) AS INTEGER) AS months, count(*) AS charges,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ({CLEAN_LEDGER_SQL})
WHERE card_last4 IS NOT NULL AND merchant IS NOT NULL AND currency IS NOT NULL AND amount > 0
GROUP BY ALL HAVING count(DISTINCT date_trunc('month', {_UTC})) >= 2
"""

DAILY_ACTIVE_CARDS_SQL = f"""
SELECT CAST({_UTC} AS DATE) AS day, count(*) AS transactions, count(DISTINCT card_last4) AS active_cards
FROM ({CLEAN_LEDGER_SQL}) GROUP BY ALL
"""

REFUND_SUMMARY_SQL = f"""
SELECT lower(merchant) AS merchant_key, currency, count(*) FILTER (WHERE amount < 0) AS refunds,
       CAST(-sum(amount) FILTER (WHERE amount < 0) AS DECIMAL(28,2)) AS refunded, count(*) AS transactions,
       CAST(count(*) FILTER (WHERE amount < 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS refund_share
FROM ({CLEAN_LEDGER_SQL}) GROUP BY ALL HAVING count(*) FILTER (WHERE amount < 0) > 0
"""


def _profile_sql(column: str, cleaned_expr: str | None) -> str:
    untidy = (f"count(*) FILTER (WHERE {column} IS NOT NULL AND {cleaned_expr} IS DISTINCT FROM {column})"
              if cleaned_expr else "0")
    return (f"SELECT '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS nulls, "
            f"count(DISTINCT {column}) AS distinct_values, CAST({untidy} AS BIGINT) AS untidy FROM txn_ledger")


LEDGER_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile_sql("id", None),
    _profile_sql("merchant", _tidy_sql("merchant")),
    _profile_sql("category_hint", f"lower({_tidy_sql('category_hint')})"),
    _profile_sql("amount", None),
    _profile_sql("currency", f"upper({_tidy_sql('currency')})"),
    _profile_sql("ts", None),
    _profile_sql("location_country", f"upper({_tidy_sql('location_country')})"),
    _profile_sql("channel", f"lower({_tidy_sql('channel')})"),
    _profile_sql("card_last4", _tidy_sql("card_last4")),
    _profile_sql("raw", None),
])

LEDGER_RANGE_FOR_CARDS_SQL = f"""
SELECT * FROM txn_ledger
WHERE ts >= TIMESTAMPTZ '{RANGE_START.replace('T', ' ').replace('Z', '+00')}'
  AND ts < TIMESTAMPTZ '{RANGE_END.replace('T', ' ').replace('Z', '+00')}'
  AND card_last4 IN ({', '.join(f"'{c}'" for c in RANGE_CARDS)})
"""

NEWEST_TRANSACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ts DESC, id DESC) AS INTEGER) AS rank, *
FROM txn_ledger ORDER BY ts DESC, id DESC LIMIT {NEWEST_N}
"""
