"""Retiring the old append-only flat table (``legacy_appends``).

Each job takes a Spark session and the folder holding the tables.  The
``*_SQL`` constants restate a job's result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pennyflow.operators import legacy
from pennyflow.session import job_folder
from pennyflow.sinks.ledger import ParquetLedger
from pennyflow.sources.tables import read_ledger_table, read_table


def dedupe_legacy_appends(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct legacy rows with their number of copies."""
    return legacy.dedupe_appends(read_table(spark, folder, "legacy_appends"))


def reconcile_legacy_with_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Each legacy id against the ledger: missing, differs or match."""
    return legacy.reconcile(read_table(spark, folder, "legacy_appends"), read_ledger_table(spark, folder))


def migrate_legacy_into_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Insert-if-absent merge of legacy-only transactions; returns the rows added.

    The ledger target is layered over the stored ledger, so the stored table is
    read, never rewritten; running the merge again adds nothing.
    """
    ledger = ParquetLedger(spark, f"{job_folder(spark, 'migrate')}/ledger",
                           snapshot=read_ledger_table(spark, folder))
    ledger.append(legacy.migrate(read_table(spark, folder, "legacy_appends"), ledger.read()), "migration", 0)
    return ledger.appended()


DEDUPE_LEGACY_APPENDS_SQL = """
SELECT id, merchant, category_hint, amount, currency, timestamp, channel, card_last4, count(*) AS copies
FROM legacy_appends WHERE id IS NOT NULL GROUP BY ALL
"""

RECONCILE_LEGACY_WITH_LEDGER_SQL = r"""
WITH v AS (SELECT id, merchant, category_hint, amount, currency, timestamp, channel, card_last4,
                  count(*) AS copies,
                  CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}')
                       THEN try_cast(timestamp AS TIMESTAMPTZ) END AS at
           FROM legacy_appends WHERE id IS NOT NULL GROUP BY ALL),
j AS (SELECT v.*, l.id IS NOT NULL AS stored,
             v.merchant IS DISTINCT FROM l.merchant AS d_merchant,
             v.category_hint IS DISTINCT FROM l.category_hint AS d_category_hint,
             v.amount IS NOT NULL AND NOT coalesce(v.amount = l.amount, false) AS d_amount,
             v.currency IS DISTINCT FROM l.currency AS d_currency,
             NOT coalesce(v.at = l.ts, false) AS d_timestamp,
             v.channel IS DISTINCT FROM l.channel AS d_channel,
             v.card_last4 IS DISTINCT FROM l.card_last4 AS d_card_last4
      FROM v LEFT JOIN txn_ledger l USING (id)),
g AS (SELECT id, sum(copies) AS legacy_rows, bool_or(stored) AS stored,
             list_sort(list_filter([CASE WHEN bool_or(stored AND d_amount) THEN 'amount' END,
                                    CASE WHEN bool_or(stored AND d_card_last4) THEN 'card_last4' END,
                                    CASE WHEN bool_or(stored AND d_category_hint) THEN 'category_hint' END,
                                    CASE WHEN bool_or(stored AND d_channel) THEN 'channel' END,
                                    CASE WHEN bool_or(stored AND d_currency) THEN 'currency' END,
                                    CASE WHEN bool_or(stored AND d_merchant) THEN 'merchant' END,
                                    CASE WHEN bool_or(stored AND d_timestamp) THEN 'timestamp' END],
                                   lambda x: x IS NOT NULL)) AS names
      FROM j GROUP BY id)
SELECT id, CASE WHEN NOT stored THEN 'missing' WHEN len(names) > 0 THEN 'differs' ELSE 'match' END AS status,
       CAST(legacy_rows AS BIGINT) AS legacy_rows,
       CASE WHEN stored AND len(names) > 0 THEN names ELSE CAST([] AS VARCHAR[]) END AS differing_columns
FROM g
"""
