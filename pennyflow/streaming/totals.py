"""Daily spending totals that the ingest keeps current for the dashboard.

Totals of different transactions add up, so each batch stores only those of the rows it
brought, on the days these belong to, however old.  A batch that runs again replaces its own
part.  A read adds up the parts, a few rows each, and never touches the ledger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import utc_day
from pennyflow.operators import enrich
from pennyflow.sinks.ledger import batch_path, read_parquet_or_empty

KEYS = ["day", "category", "currency"]
PARTS = "day date, category string, currency string, transactions long, total_amount decimal(28,2), run string, batch_id long"


class DailyTotals:
    """Transactions and amounts per UTC day, category and currency, stored at ``path``.

    Refuses a directory in which two entries share a merchant key.
    """

    def __init__(self, spark: SparkSession, path: str, directory: DataFrame):
        self.spark = spark
        self.path = path
        self.directory = enrich.directory_entries(directory)

    def _store(self, rows: DataFrame, run: str, batch_id: int) -> None:
        """One small file, so a part is there in full or not at all."""
        spent = enrich.categorize(enrich.clean_transactions(rows), self.directory)
        (spent.groupBy(utc_day(F.col("ts")).alias("day"), "category", "currency")
         .agg(F.count("*").alias("transactions"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
         .coalesce(1).write.mode("overwrite").parquet(batch_path(self.path, run, batch_id)))

    def start(self, stored: DataFrame) -> None:
        """Begin with the totals of the rows that were ``stored`` before the ingest; later calls do nothing."""
        if read_parquet_or_empty(self.spark, self.path, PARTS).where("run = 'start'").isEmpty():
            self._store(stored, "start", 0)

    def __call__(self, new_rows: DataFrame, earlier: Callable[..., DataFrame], run: str, batch_id: int) -> None:
        self._store(new_rows, run, batch_id)

    def read(self) -> DataFrame:
        """The current totals: one row for each key that has transactions."""
        parts = read_parquet_or_empty(self.spark, self.path, PARTS)
        return parts.groupBy(*KEYS).agg(F.sum("transactions").alias("transactions"),
                                        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"))
