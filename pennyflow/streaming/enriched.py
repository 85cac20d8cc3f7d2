"""The dashboard's store: every new transaction, cleaned and categorized as it arrives."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pennyflow.operators import enrich
from pennyflow.sinks.ledger import read_parquet_or_empty, write_batch_partition

COLUMNS = ("id string, merchant string, merchant_key string, category_hint string, category string, "
           "category_source string, mcc string, online_only boolean, amount decimal(18,2), currency string, "
           "ts timestamp, location_country string, channel string, card_last4 string")


class EnrichedStore:
    """Adds each batch's new transactions; a batch that runs again replaces its own rows.

    Refuses a directory in which two entries share a merchant key.
    """

    def __init__(self, spark: SparkSession, path: str, directory: DataFrame):
        self.spark = spark
        self.path = path
        self.directory = enrich.directory_entries(directory)

    def __call__(self, new_rows: DataFrame, earlier: Callable[..., DataFrame], run: str, batch_id: int) -> None:
        rows = enrich.categorize(enrich.clean_transactions(new_rows), self.directory)
        write_batch_partition(rows.select(*self.read().columns), self.path, run, batch_id)

    def read(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.path, f"{COLUMNS}, run string, batch_id long").drop("run", "batch_id")
