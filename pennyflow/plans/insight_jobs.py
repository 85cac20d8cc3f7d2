"""Jobs that compare cards, look ahead, trace fraud and complete the merchant directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pennyflow.operators import digest, enrich, fraud, insight, merchant_match
from pennyflow.plans import fraud_jobs, ledger_jobs
from pennyflow.sources.tables import read_table


def spend_forecast_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """Expected spending per card and category for the next month, and for three past ones."""
    history = enrich.clean_transactions(read_table(spark, folder, "card_history"))
    return insight.spend_forecast(enrich.categorize(history, read_table(spark, folder, "merchant_directory")))


def spend_versus_peers(spark: SparkSession, folder: str) -> DataFrame:
    """How each card's monthly spending in a category compares with all other cards."""
    return insight.spend_versus_peers(ledger_jobs.categorized(spark, folder))


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants where defrauded cards had been used before the fraud."""
    return insight.common_purchase_points(ledger_jobs.cleaned(spark, folder),
                                          fraud.report_labels(read_table(spark, folder, "fraud_reports")))


def match_unknown_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Directory entries that merchants missing from the directory are variants of."""
    unknown = ledger_jobs.unknown_merchants(spark, folder).select("merchant_key")
    return merchant_match.match_merchants(unknown, read_table(spark, folder, "merchant_directory"))


def misspelt_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Directory entries that merchants which are no variant of any probably misspell."""
    unmatched = match_unknown_merchants(spark, folder).where("directory_merchant is null")
    return merchant_match.misspelt_merchants(unmatched, read_table(spark, folder, "merchant_directory"))


def predict_merchant_categories(spark: SparkSession, folder: str) -> DataFrame:
    """A likely category for every merchant, learned from the directory and from how cards use merchants."""
    from pennyflow.operators import merchant_categories
    history = enrich.clean_transactions(read_table(spark, folder, "card_history"))
    return merchant_categories.predict_categories({"ledger": ledger_jobs.cleaned(spark, folder), "history": history},
                                                  read_table(spark, folder, "merchant_directory"))


def card_monthly_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's month: spending, change, largest category, exceeded budgets, recurring payments and alerts."""
    return digest.monthly_digest(ledger_jobs.categorized(spark, folder), read_table(spark, folder, "card_budgets"))


def budget_overrun_forecast(spark: SparkSession, folder: str, day: int = 16) -> DataFrame:
    """How likely each monthly budget is to be exceeded, as known before ``day`` of its month."""
    from pennyflow.operators import overruns
    return overruns.overrun_forecast(ledger_jobs.categorized(spark, folder), read_table(spark, folder, "card_budgets"), day)


CARD_MONTHLY_DIGEST_SQL = f"""
WITH spent AS MATERIALIZED (
  SELECT *, CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month
  FROM ({ledger_jobs.CATEGORIZED_LEDGER_SQL}) WHERE card_last4 IS NOT NULL AND currency IS NOT NULL),
recurring AS MATERIALIZED ({ledger_jobs.RECURRING_PAYMENTS_SQL}),
alerts AS MATERIALIZED ({fraud_jobs.FRAUD_ALERTS_SQL}),
status AS MATERIALIZED ({fraud_jobs.BUDGET_STATUS_SQL}),
by_category AS (SELECT card_last4, month, currency, category, sum(amount) AS amount FROM spent GROUP BY ALL),
months AS (
  SELECT card_last4, month, currency, sum(amount) AS total_amount,
         count(*) FILTER (WHERE id IN (SELECT id FROM alerts)) AS alerts,
         coalesce(sum(amount) FILTER (WHERE (card_last4, lower(merchant), currency, amount) IN (
           SELECT (card_last4, merchant_key, currency, amount) FROM recurring)), 0) AS recurring_amount
  FROM spent GROUP BY ALL)
SELECT m.card_last4, m.month, m.currency, CAST(m.total_amount AS DECIMAL(28,2)) AS total_amount,
       CAST(m.total_amount - p.total_amount AS DECIMAL(28,2)) AS change,
       (SELECT c.category FROM by_category c
        WHERE c.card_last4 = m.card_last4 AND c.month = m.month AND c.currency = m.currency
        ORDER BY c.amount DESC, c.category LIMIT 1) AS top_category,
       coalesce((SELECT list(DISTINCT s.category ORDER BY s.category) FROM status s
                 WHERE s.status = 'over' AND s.card_last4 = m.card_last4 AND s.month = m.month
                   AND s.currency = m.currency), []) AS over_budgets,
       CAST(m.recurring_amount AS DECIMAL(28,2)) AS recurring_amount, m.alerts
FROM months m LEFT JOIN months p
  ON p.card_last4 = m.card_last4 AND p.currency = m.currency AND p.month = m.month - INTERVAL 1 MONTH
"""
