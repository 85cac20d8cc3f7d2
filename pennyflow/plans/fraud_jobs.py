"""Fraud rules, alerts, sessions, label quality and budgets over the ledger.

Each job takes a Spark session and the folder holding the tables.  The
``*_SQL`` constants restate a job's result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pennyflow.operators import budgets, fraud
from pennyflow.plans.ledger_jobs import CATEGORIZED_LEDGER_SQL, CLEAN_LEDGER_SQL, categorized, cleaned
from pennyflow.sources.tables import read_ledger_table, read_table


def amount_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions far above the card's last twenty amounts in that currency."""
    return fraud.amount_outliers(cleaned(spark, folder))


def velocity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of a card already used twice in the previous hour."""
    return fraud.velocity(cleaned(spark, folder))


def country_change_flags(spark: SparkSession, folder: str) -> DataFrame:
    """In-person transactions in a new country within two hours."""
    return fraud.country_change(cleaned(spark, folder))


def fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per flagged transaction with the rules that fired."""
    return fraud.fraud_alerts(cleaned(spark, folder))


def spending_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's bursts of activity, split by thirty quiet minutes."""
    return fraud.sessions(cleaned(spark, folder))


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.latest_labels(read_table(spark, folder, "fraud_reports"), read_ledger_table(spark, folder))


def fraud_rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of each fraud rule against cardholder reports."""
    return fraud.rule_quality(fraud_alerts(spark, folder), _labels(spark, folder))


def dispute_rate_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """How often each merchant's transactions are reported as fraud."""
    return fraud.dispute_rate(cleaned(spark, folder), _labels(spark, folder))


def daily_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud alerts per UTC day and rule."""
    return fraud.daily_alert_counts(fraud_alerts(spark, folder))


def budget_status(spark: SparkSession, folder: str) -> DataFrame:
    """Spent, remaining and status of every monthly category budget."""
    return budgets.budget_status(categorized(spark, folder), read_table(spark, folder, "card_budgets"))


def budget_threshold_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions that first take each budget to warning and over."""
    return budgets.threshold_crossings(categorized(spark, folder), read_table(spark, folder, "card_budgets"))


AMOUNT_OUTLIER_FLAGS_SQL = f"""
WITH r AS (SELECT id, card_last4, currency, ts, amount, CAST(amount * 100 AS HUGEINT) AS c
           FROM ({CLEAN_LEDGER_SQL}) WHERE card_last4 IS NOT NULL AND currency IS NOT NULL),
w AS (SELECT *, count(*) OVER h AS n, sum(c) OVER h AS s, sum(c * c) OVER h AS q FROM r
      WINDOW h AS (PARTITION BY card_last4, currency ORDER BY ts, id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT id, card_last4, currency, ts, amount, CAST(n AS INTEGER) AS history_count FROM w
WHERE n >= 5 AND n * c > s AND (n * c - s) * (n * c - s) > 9 * (n * q - s * s)
"""

VELOCITY_FLAGS_SQL = f"""
SELECT id, card_last4, ts, prior_count FROM (
  SELECT id, card_last4, ts, count(*) OVER (PARTITION BY card_last4 ORDER BY epoch_us(ts)
         RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS prior_count
  FROM ({CLEAN_LEDGER_SQL}) WHERE card_last4 IS NOT NULL)
WHERE prior_count >= 2
"""

COUNTRY_CHANGE_FLAGS_SQL = f"""
SELECT id, card_last4, ts, country, previous_country, previous_id FROM (
  SELECT id, card_last4, ts, location_country AS country,
         lag(location_country) OVER w AS previous_country, lag(id) OVER w AS previous_id, lag(ts) OVER w AS prev_ts
  FROM ({CLEAN_LEDGER_SQL})
  WHERE card_last4 IS NOT NULL AND channel = 'card_present' AND location_country IS NOT NULL
  WINDOW w AS (PARTITION BY card_last4 ORDER BY ts, id))
WHERE previous_country <> country AND epoch_us(ts) - epoch_us(prev_ts) <= 7200000000
"""

FRAUD_ALERTS_SQL = f"""
SELECT id, any_value(card_last4) AS card_last4, any_value(ts) AS ts,
       string_agg(rule, ',' ORDER BY rule) AS rules, CAST(count(*) AS INTEGER) AS rule_count
FROM (SELECT id, card_last4, ts, 'amount_outlier' AS rule FROM ({AMOUNT_OUTLIER_FLAGS_SQL})
      UNION ALL SELECT id, card_last4, ts, 'velocity' FROM ({VELOCITY_FLAGS_SQL})
      UNION ALL SELECT id, card_last4, ts, 'country_change' FROM ({COUNTRY_CHANGE_FLAGS_SQL}))
GROUP BY id
"""

SPENDING_SESSIONS_SQL = f"""
WITH r AS (SELECT card_last4, ts, id, lower(merchant) AS mk,
                  lag(ts) OVER (PARTITION BY card_last4 ORDER BY ts, id) AS pts
           FROM ({CLEAN_LEDGER_SQL}) WHERE card_last4 IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN pts IS NULL OR epoch_us(ts) - epoch_us(pts) > 1800000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY card_last4 ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT card_last4, min(ts) AS session_start, max(ts) AS session_end, count(*) AS transactions,
       count(DISTINCT mk) AS merchants
FROM s GROUP BY card_last4, sid
"""

# Latest report per stored transaction: its trimmed, lower-cased verdict.
LATEST_LABELS_SQL = """
SELECT txn_id AS id, lower(trim(arg_max(verdict, (reported_at, report_id)))) AS label
FROM fraud_reports WHERE txn_id IN (SELECT id FROM txn_ledger) GROUP BY txn_id
"""

FRAUD_RULE_QUALITY_SQL = f"""
WITH l AS ({LATEST_LABELS_SQL}), a AS ({FRAUD_ALERTS_SQL}),
j AS (SELECT l.label, a.rules FROM l LEFT JOIN a USING (id)),
rules(rule) AS (VALUES ('amount_outlier'), ('country_change'), ('velocity'), ('any')),
c AS (SELECT r.rule,
             count(*) FILTER (WHERE j.rules IS NOT NULL AND (r.rule = 'any' OR list_contains(string_split(j.rules, ','), r.rule))) AS flagged,
             count(*) FILTER (WHERE j.label = 'fraud' AND j.rules IS NOT NULL AND (r.rule = 'any' OR list_contains(string_split(j.rules, ','), r.rule))) AS true_positives,
             count(*) FILTER (WHERE j.label = 'fraud') AS fraud
      FROM rules r CROSS JOIN j GROUP BY r.rule)
SELECT r.rule, coalesce(flagged, 0) AS flagged, coalesce(true_positives, 0) AS true_positives,
       coalesce(fraud, 0) - coalesce(true_positives, 0) AS false_negatives,
       CASE WHEN flagged > 0 THEN CAST(true_positives AS DOUBLE) / flagged END AS precision,
       CASE WHEN fraud > 0 THEN CAST(true_positives AS DOUBLE) / fraud END AS recall
FROM rules r LEFT JOIN c USING (rule)
"""

DISPUTE_RATE_BY_MERCHANT_SQL = f"""
SELECT lower(c.merchant) AS merchant_key, count(*) AS transactions, count(l.label) AS reported,
       count(*) FILTER (WHERE l.label = 'fraud') AS fraud,
       CAST(count(*) FILTER (WHERE l.label = 'fraud') AS DOUBLE) / count(*) AS fraud_rate
FROM ({CLEAN_LEDGER_SQL}) c LEFT JOIN ({LATEST_LABELS_SQL}) l USING (id) GROUP BY ALL
"""

DAILY_ALERT_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, rule, count(*) AS alerts, count(DISTINCT card_last4) AS cards
FROM (SELECT ts, card_last4, unnest(list_append(string_split(rules, ','), 'any')) AS rule FROM ({FRAUD_ALERTS_SQL}))
GROUP BY ALL
"""

_BUDGETS_SQL = "SELECT DISTINCT card_last4, category, currency, month, budget FROM card_budgets"
_COUNTED_SQL = f"""
SELECT id, ts, amount, card_last4, category, currency, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month
FROM ({CATEGORIZED_LEDGER_SQL}) WHERE card_last4 IS NOT NULL
"""

BUDGET_STATUS_SQL = f"""
WITH b AS ({_BUDGETS_SQL}),
s AS (SELECT card_last4, category, currency, month, sum(amount) AS spent FROM ({_COUNTED_SQL}) GROUP BY ALL)
SELECT b.card_last4, b.category, b.currency, b.month, b.budget,
       CAST(coalesce(s.spent, 0) AS DECIMAL(28,2)) AS spent,
       CAST(b.budget - coalesce(s.spent, 0) AS DECIMAL(28,2)) AS remaining,
       CASE WHEN coalesce(s.spent, 0) > b.budget THEN 'over'
            WHEN coalesce(s.spent, 0) >= b.budget * 0.8 THEN 'warning' ELSE 'ok' END AS status
FROM b LEFT JOIN s ON b.card_last4 = s.card_last4 AND b.category = s.category
                  AND b.currency = s.currency AND b.month = s.month
"""

BUDGET_THRESHOLD_CROSSINGS_SQL = f"""
WITH b AS ({_BUDGETS_SQL}),
r AS (SELECT t.id, t.ts, b.*, CAST(sum(t.amount) OVER (PARTITION BY b.card_last4, b.category, b.currency, b.month
                               ORDER BY t.ts, t.id ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS spent_after
      FROM ({_COUNTED_SQL}) t JOIN b ON t.card_last4 = b.card_last4 AND t.category = b.category
                                    AND t.currency = b.currency AND t.month = b.month),
x AS (SELECT *, 'warning' AS threshold FROM r WHERE spent_after >= budget * 0.8
      UNION ALL SELECT *, 'over' AS threshold FROM r WHERE spent_after > budget),
f AS (SELECT *, row_number() OVER (PARTITION BY card_last4, category, currency, month, threshold
                                   ORDER BY ts, id) AS k FROM x)
SELECT card_last4, category, currency, month, threshold, id, ts, spent_after FROM f WHERE k = 1
"""


def fraud_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A fraud probability for every stored transaction, from a model trained on reports."""
    from pennyflow.operators import models
    features = models.fraud_features(categorized(spark, folder))
    return models.fraud_scores(features, _labels(spark, folder))


def card_spending_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cards grouped into four spending profiles by k-means on category shares."""
    from pennyflow.operators import models
    return models.kmeans_fixed_point(models.spending_vectors(categorized(spark, folder)))
