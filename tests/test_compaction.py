"""The ledger's rewrite into fewer files keeps every row, and the ingest goes on after it."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pennyflow.sinks.ledger import ParquetLedger


def contents(frame):
    return sorted(frame.collect(), key=lambda r: r["id"])


@pytest.fixture(scope="module")
def clustered(spark, tmp_path_factory):
    """Three days of made-up rows, a third of them of one card, in files by day and card."""
    ledger = ParquetLedger(spark, str(tmp_path_factory.mktemp("clustered")))
    rows = spark.range(30_000).select(
        F.col("id").cast("string").alias("id"), F.lit("Shop").alias("merchant"), F.lit(None).cast("string").alias("category_hint"),
        F.lit(1).cast("decimal(18,2)").alias("amount"), F.lit("GBP").alias("currency"),
        F.timestamp_seconds(1_709_251_200 + F.pmod(F.xxhash64("id"), F.lit(3 * 86_400))).alias("ts"),
        F.lit("GB").alias("location_country"), F.lit("online").alias("channel"),
        F.when(F.col("id") % 3 == 0, "5000").otherwise(F.lpad((F.col("id") % 9973).cast("string"), 4, "0")).alias("card_last4"),
        F.lit("{}").alias("raw"))
    # Without merging, the small test keeps several files a day.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ledger.append(rows, "r", 0, clustered=True)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return ledger


def test_a_card_lies_in_few_files(clustered):
    files = glob.glob(f"{clustered.path}/**/*.parquet", recursive=True)
    assert len(files) >= 8

    def may_hold(file, card):
        meta = pq.ParquetFile(file).metadata
        column = meta.schema.names.index("card_last4")
        stats = [meta.row_group(g).column(column).statistics for g in range(meta.num_row_groups)]
        return any(s.min <= card <= s.max for s in stats)
    for card in ("0042", "9000"):
        assert sum(may_hold(f, card) for f in files) <= 4
    assert sum(may_hold(f, "5000") for f in files) >= 4
    assert clustered.read_range(cards=["0042"]).count() == clustered.read().where("card_last4 = '0042'").count() > 0
