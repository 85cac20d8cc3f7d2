"""Batch jobs over the retained transaction log (``log_records``).

Each job takes a Spark session and the folder holding the tables, and returns
the job's result as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyflow import schemas
from pennyflow.operators import ingest, repair
from pennyflow.operators.spending import spend_summary
from pennyflow.session import job_folder
from pennyflow.sinks.compaction import current_folder
from pennyflow.sinks.ledger import ParquetLedger, batch_path, write_batch_partition
from pennyflow.sources.tables import read_ledger_table, read_log


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.check_payloads(read_log(spark, folder))


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload text of every log record, base64 layer undone."""
    return ingest.decode_payloads(read_log(spark, folder)).select("seq", "payload")


def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """First reason each log record must be refused, or null when accepted."""
    return ingest.validate_payloads(read_log(spark, folder))


def parse_flat_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-column flat row of every log record, parsed leniently."""
    return ingest.parse_flat(ingest.decode_payloads(read_log(spark, folder)))


def project_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger columns of every accepted record, with its seq."""
    return ingest.to_ledger(_checked(spark, folder))


def first_arrival_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction id's first accepted record."""
    return ingest.first_arrival(project_ledger_rows(spark, folder))


def unseen_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records whose id the ledger does not hold, every copy kept."""
    rows = project_ledger_rows(spark, folder).select("seq", "id", "ts")
    return ingest.new_transactions(rows, read_ledger_table(spark, folder)).select("seq", "id", "ts")


def ingest_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt per accepted record: inserted or duplicate, with its audit line."""
    return ingest.receipts(project_ledger_rows(spark, folder), read_ledger_table(spark, folder))


def ingest_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Log records per ingest outcome, all nine outcomes listed."""
    return ingest.outcome_counts_one_pass(_checked(spark, folder), read_ledger_table(spark, folder))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected log records, unchanged, with the reason."""
    return ingest.quarantine_rows(_checked(spark, folder))


def spend_by_category_once(spark: SparkSession, folder: str) -> DataFrame:
    """Spending per category hint and currency, each transaction counted once."""
    firsts = first_arrival_per_id(spark, folder)
    return spend_summary(firsts, ["category_hint", "currency"])


def redelivery_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once with differing values."""
    return ingest.redelivery_conflicts(project_ledger_rows(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records more than ten minutes behind the log's event time."""
    return ingest.late_arrivals(project_ledger_rows(spark, folder))


def reject_rate_by_shard_day(spark: SparkSession, folder: str) -> DataFrame:
    """Records and rejects per shard and arrival day."""
    return ingest.reject_rate_by_shard_day(_checked(spark, folder))


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-lag percentiles per arrival day."""
    return ingest.arrival_lag_quantiles(_checked(spark, folder))


def replay_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Transactions that only rejected log records hold, repaired and added to the ledger.

    An id that the ledger or an accepted record has is never added.  Run again with the same
    ``root``, the job adds nothing.  ``root`` holds the added rows (``ledger``), and the records
    that no reading repairs (``quarantine``).
    """
    root = root or job_folder(spark, "repair")
    run = uuid.uuid4().hex
    ledger = ParquetLedger(spark, current_folder(spark, root), snapshot=read_ledger_table(spark, folder))
    checked = _checked(spark, folder)
    write_batch_partition(ingest.quarantine_rows(checked), f"{root}/rejected", run, 0)
    rejected = spark.read.parquet(batch_path(f"{root}/rejected", run, 0))
    write_batch_partition(repair.repaired_records(rejected), f"{root}/readable", run, 0)
    readable = spark.read.parquet(batch_path(f"{root}/readable", run, 0))
    write_batch_partition(rejected.join(readable, "seq", "left_anti"), f"{root}/quarantine", run, 0)

    firsts = ingest.first_arrival(readable)
    taken = ingest.accepted(checked).select("id").unionByName(ledger.read().select("id")).join(firsts, "id", "left_semi")
    write_batch_partition(firsts.join(taken, "id", "left_anti"), f"{root}/added", run, 0)
    added = spark.read.parquet(batch_path(f"{root}/added", run, 0))
    ledger.append(added, run, 0)
    return added.select("seq", *schemas.LEDGER_COLUMNS)
