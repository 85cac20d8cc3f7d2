"""The log as a folder of part files, and what is published read back."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from pennyflow.operators.models import fraud_scores
from pennyflow.sinks.ledger import ParquetLedger
from pennyflow.sources.tables import read_ledger_table, read_log
from tablefolders import tables


@pytest.fixture(scope="module")
def parted(spark, tmp_path_factory):
    """The small tables, with the log dealt over part files in no order."""
    folder = tmp_path_factory.mktemp("parted")
    for name in ("txn_ledger", "merchant_directory", "card_budgets"):
        shutil.copy(f"{tables('sf0.001')}/{name}.parquet", folder)
    read_log(spark, tables("sf0.001")).repartition(5, F.rand(3)).write.parquet(f"{folder}/log_records.parquet")
    return str(folder)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_range_reads_in_any_time_zone_and_run_names_of_digits(spark, tmp_path, zone):
    ledger = ParquetLedger(spark, str(tmp_path / "ledger"))
    rows_in = read_ledger_table(spark, tables("sf0.001"))
    ledger.append(rows_in, "1234567890123456", 0)
    start, end = (dt.datetime(2024, 1, 10, h, tzinfo=dt.timezone.utc) for h in (1, 23))
    want = rows_in.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))).count()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert ledger.read_range(start, end).count() == want > 0
        assert ledger.appended(before=("fedcba", 3)).count() == rows_in.count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_labels_of_one_class_teach_nothing(spark):
    features = spark.createDataFrame([("a",), ("b",)], "id string")
    labels = spark.createDataFrame([("a", "fraud")], "id string, label string")
    assert {r["fraud_score"] for r in fraud_scores(features, labels).collect()} == {0.5}
