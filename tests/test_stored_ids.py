"""The side table of id hashes: same ledger, fewer bytes read."""

import datetime as dt
import glob
import re
import uuid

import pyarrow.parquet as pq
import pytest

from tablefolders import tables
from pennyflow.sinks.ledger import ParquetLedger
from pennyflow.sources.tables import read_ledger_table


def column_bytes(files, column):
    """Compressed bytes of one column in Parquet files."""
    found = 0
    for name in files:
        meta = pq.ParquetFile(name.removeprefix("file://")).metadata
        for group in range(meta.num_row_groups):
            columns = [meta.row_group(group).column(i) for i in range(meta.num_columns)]
            found += sum(c.total_compressed_size for c in columns if c.path_in_schema == column)
    return found


def test_only_folders_of_the_days_are_read(spark, tmp_path):
    ledger = ParquetLedger(spark, str(tmp_path / "ledger"))
    ledger.append(read_ledger_table(spark, tables("sf0.001")), "aa", 0)
    for rows in (ledger.on_days([dt.date(2024, 1, 8)], ("aa", 1)),
                 ledger.read_range("2024-01-08 22:00:00", "2024-01-09 01:00:00", before=("aa", 1))):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^\]]*event_date", plan)
        assert rows.count() > 0
