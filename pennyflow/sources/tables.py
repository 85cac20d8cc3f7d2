"""Batch reads of the Parquet tables a deployment keeps in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennyflow import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet dataset per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread rows over the session's cores when the scan gives fewer splits.

    Decoding and validating JSON costs far more CPU than reading it, so a log
    held in a few large files is worth one round-robin shuffle.  A log spread
    over many files already has enough splits and is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stored_log(spark: SparkSession, folder: str) -> DataFrame:
    """The retained transaction log as envelopes, in the splits of its files."""
    return conform(read_table(spark, folder, "log_records"), schemas.ENVELOPE)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The retained transaction log as envelopes, spread for parsing."""
    return spread_if_narrow(stored_log(spark, folder))


def read_ledger_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger with its ten columns."""
    return conform(read_table(spark, folder, "txn_ledger"), schemas.LEDGER)
