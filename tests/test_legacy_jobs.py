"""The legacy flat table: dedupe and reconcile against SQL, migrate by its laws."""

import os

import pytest
from pyspark.sql import functions as F

from tablefolders import tables
from pennyflow.operators import legacy
from pennyflow.plans import legacy_jobs as J
from pennyflow.sources.tables import read_ledger_table, read_table
import sqlcheck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = tables(request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", ["dedupe_legacy_appends", "reconcile_legacy_with_ledger"])
def test_job_matches_sql(spark, folder, name):
    job = getattr(J, name)
    sql = getattr(J, name.upper() + "_SQL")
    sqlcheck.assert_same(job(spark, folder), sqlcheck.duck(folder), sql)


def test_migration_adds_only_absent_ids_once(spark, folder):
    added = J.migrate_legacy_into_ledger(spark, folder)
    ledger_ids = read_ledger_table(spark, folder).select("id")
    assert added.join(ledger_ids, "id", "left_semi").count() == 0
    assert added.groupBy("id").count().filter(F.col("count") > 1).count() == 0
    legacy_rows = read_table(spark, folder, "legacy_appends")
    missing = J.reconcile_legacy_with_ledger(spark, folder).filter(F.col("status") == "missing")
    assert added.join(missing, "id", "left_anti").count() == 0
    assert added.filter(F.col("amount").isNull() | F.col("ts").isNull()).count() == 0
    again = legacy.migrate(legacy_rows, read_ledger_table(spark, folder).unionByName(added))
    assert again.count() == 0
