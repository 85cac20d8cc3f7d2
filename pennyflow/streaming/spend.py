"""Live spending per event-time window over the deduplicated log stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pennyflow.operators import ingest
from pennyflow.sinks.ledger import read_parquet_or_empty, write_batch_partition
from pennyflow.streaming.dedupe import first_arrivals


def windowed_spend(ledger_rows: DataFrame, by: Sequence[str], duration: str, slide: str | None = None,
                   delay: str = "10 minutes") -> DataFrame:
    """Count and total per tumbling (or sliding) event-time window and group.

    Redeliveries are removed first (first arrival wins); records later than
    ``delay`` behind the stream's event time are left out by the watermark.
    """
    firsts = first_arrivals(ledger_rows.select("seq", "id", "ts", "amount", *by), delay=delay)
    window = F.window("ts", duration, slide) if slide else F.window("ts", duration)
    grouped = firsts.withWatermark("ts", delay).groupBy(window.alias("w"), *by).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"))
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *by, "transactions", F.col("total_amount").cast("decimal(28,2)").alias("total_amount"))


def upsert_windows(updates: DataFrame, root: str, checkpoint: str, run: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep each micro-batch's updated windows; readers take each window's latest."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, root, run, batch_id)
    return (updates.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def latest_windows(spark: SparkSession, root: str, keys: Sequence[str], schema) -> DataFrame:
    """The newest version of every window row written by ``upsert_windows``."""
    versions = read_parquet_or_empty(spark, root, schema)
    values = [c for c in versions.columns if c not in ("run", "batch_id")]
    newest = versions.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return newest.select(*[F.col(f"_v.{c}").alias(c) for c in values])


def log_ledger_rows(envelopes: DataFrame) -> DataFrame:
    """Accepted records of a log stream as ledger rows with their seq."""
    return ingest.to_ledger(ingest.check_payloads(envelopes))
