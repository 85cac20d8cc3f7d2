"""Backend reads over a layered ledger, and the command-line runner."""

import datetime as dt

from tablefolders import tables
from pennyflow.__main__ import jobs, main


def test_command_line_runs_a_job(spark, tmp_path):
    assert "spend_summary_by_category" in jobs()
    out = str(tmp_path / "out")
    main(["daily_active_cards", tables("sf0.001"), out])
    assert spark.read.parquet(out).count() > 0
