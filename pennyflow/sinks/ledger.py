"""The insert-only Parquet ledger and the per-batch audit tables of the ingest.

Every write of a micro-batch replaces that batch's own partition
(``run=R/batch_id=N``), so a retried or re-run batch leaves the tables as one
clean run would: writes are idempotent, and together with the stream
checkpoint the ingest is exactly-once.  ``run`` names the streaming query (its
checkpoint), so two runs over the same tables, such as a replay with a fresh
checkpoint, never overwrite each other's batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pennyflow import schemas
from pennyflow.functions.timeutil import utc_day


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet dataset at ``path``, or an empty frame when nothing is written yet.

    The schema is given, not inferred: a run named by digits stays text.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_batch_partition(df: DataFrame, root: str, run: str, batch_id: int,
                          partition_by: list[str] | None = None) -> None:
    """Replace partition ``run=R/batch_id=N`` of the dataset at ``root`` with ``df``.

    The rebalance hint lets adaptive execution merge small output partitions
    and split large ones (by ``partition_by`` when given), so a batch writes
    few, evenly sized files.
    """
    df = df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, run, batch_id))


def batch_path(root: str, run: str, batch_id: int) -> str:
    return f"{root}/run={run}/batch_id={batch_id}"


def earlier_than(df: DataFrame, run: str, batch_id: int) -> DataFrame:
    """Rows not written by batch ``batch_id`` or later of run ``run``."""
    return df.filter((F.col("run") != run) | (F.col("batch_id") < batch_id))


class ParquetLedger:
    """Insert-only ledger: an optional read-only snapshot plus appended batches.

    Appended rows live under ``path/run=R/batch_id=N/event_date=D``; readers can
    prune on ``event_date`` for time-range reads.  ``ids``, a
    :class:`~pennyflow.sinks.stored_ids.StoredIds`, spares batches the scan of all stored ids.
    """

    def __init__(self, spark: SparkSession, path: str, snapshot: DataFrame | None = None, ids=None):
        self.spark = spark
        self.path = path
        self.snapshot = snapshot
        self.ids = ids

    def _batches(self, before: tuple[str, int] | None) -> DataFrame:
        schema = T.StructType(list(schemas.LEDGER.fields) + [T.StructField("run", T.StringType()),
                                                             T.StructField("batch_id", T.LongType()),
                                                             T.StructField("event_date", T.DateType())])
        rows = read_parquet_or_empty(self.spark, self.path, schema)
        return rows if before is None else earlier_than(rows, *before)

    def appended(self, before: tuple[str, int] | None = None) -> DataFrame:
        return self._batches(before).select(*schemas.LEDGER_COLUMNS)

    def read(self, before: tuple[str, int] | None = None) -> DataFrame:
        """All stored rows; with ``before=(run, batch)``, those stored before that batch."""
        rows = self.appended(before)
        if self.snapshot is not None:
            rows = self.snapshot.select(*schemas.LEDGER_COLUMNS).unionByName(rows)
        return rows

    def read_range(self, start=None, end=None, cards=None, before: tuple[str, int] | None = None) -> DataFrame:
        """Stored rows with start <= ts < end of the given cards; see :meth:`read` for ``before``.

        Appended rows are pruned by their ``event_date`` folders before the
        ``ts`` and card filters reach the Parquet scan.
        """
        from pennyflow.operators.reads import in_range
        appended = in_range(self._batches(before), start, end, cards, date_column="event_date").select(*schemas.LEDGER_COLUMNS)
        if self.snapshot is None:
            return appended
        return in_range(self.snapshot.select(*schemas.LEDGER_COLUMNS), start, end, cards).unionByName(appended)

    def on_days(self, days: Sequence[dt.date], before: tuple[str, int] | None = None) -> DataFrame:
        """Stored rows whose events fall on ``days`` (UTC); no other folder is read."""
        rows = self._batches(before).filter(F.col("event_date").isin(list(days))).select(*schemas.LEDGER_COLUMNS)
        if self.snapshot is None or not days:
            return rows
        from pennyflow.operators.reads import in_range
        first, last = (dt.datetime.combine(d, dt.time()) for d in (min(days), max(days)))
        span = in_range(self.snapshot.select(*schemas.LEDGER_COLUMNS), first, last + dt.timedelta(days=1))
        return span.filter(utc_day(F.col("ts")).isin(list(days))).unionByName(rows)

    def known_ids(self, ids: DataFrame, before: tuple[str, int] | None = None,
                  broadcast: bool = False) -> DataFrame:
        """Ids of ``ids`` the ledger holds.

        The ledger's id column is semi-joined against ``ids``, which are broadcast when
        the caller has measured them and found them small.  Then the ledger is scanned,
        one column, but not shuffled.
        """
        side = F.broadcast(ids.select("id")) if broadcast else ids.select("id")
        return self.read(before).select("id").join(side, "id", "left_semi")

    def newest(self, n: int, start=None, end=None) -> DataFrame:
        """The newest ``n`` stored rows with start <= ts < end, ranked; ties go by id, descending.

        Rows are counted per day first, which reads no column, so that only the latest
        days that hold ``n`` rows are opened.
        """
        from pennyflow.operators.reads import in_range, instant, newest
        rows = self._batches(None)
        # The bounds may cut their own days short, so those don't count as filled.
        inner = rows
        if start is not None:
            inner = inner.filter(F.col("event_date") > utc_day(instant(start)))
        if end is not None:
            inner = inner.filter(F.col("event_date") < utc_day(instant(end)))
        left = n
        for day, count in inner.groupBy("event_date").count().orderBy(F.desc("event_date")).toLocalIterator():
            left -= count
            if left <= 0:
                rows = rows.filter(F.col("event_date") >= F.lit(day))
                break
        rows = in_range(rows, start, end, date_column="event_date").select(*schemas.LEDGER_COLUMNS)
        if self.snapshot is not None:
            rows = rows.unionByName(self.snapshot.select(*schemas.LEDGER_COLUMNS))
        return newest(rows, n, start, end)

    def append(self, rows: DataFrame, run: str, batch_id: int, clustered: bool = False) -> None:
        """Store ``rows`` as batch ``batch_id`` of ``run``, in folders by day.

        ``clustered`` also sorts them by card across a day's files, so that reads of a few
        cards skip most files and pages.  That takes a full sort, which pays for a large rewrite.
        """
        if self.ids is not None:
            self.ids.add(rows, run, batch_id)
        out = rows.select(*schemas.LEDGER_COLUMNS).withColumn("event_date", utc_day(F.col("ts")))
        if not clustered:
            write_batch_partition(out, self.path, run, batch_id, ["event_date"])
            return
        # The time splits a busy card's rows over several files.
        order = ["event_date", "card_last4", "ts"]
        (out.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite")
         .partitionBy("event_date").parquet(batch_path(self.path, run, batch_id)))
