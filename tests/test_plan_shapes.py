"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from tablefolders import tables
from pennyflow.operators import budgets, fraud
from pennyflow.plans import ingest_jobs, ledger_jobs
from pennyflow.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_first_arrival_combines_map_side_without_a_window(spark):
    plan = _plan(ingest_jobs.first_arrival_per_id(spark, tables("sf0.001")))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_parse_stays_out_of_the_scan_filter(spark):
    plan = _plan(ingest_jobs.project_ledger_rows(spark, tables("sf0.001")))
    scans = [block.strip() for block in plan.split("\n\n") if block.strip().startswith("(") and "Scan parquet" in block]
    assert len(scans) == 1
    scan = scans[0]
    assert "PushedFilters" not in scan or "PushedFilters: []" in scan
    assert "parse_json" not in scan and "unbase64" not in scan
    assert "Generate" in plan


def test_card_windows_are_split_by_time_bucket(spark):
    clean = ledger_jobs.cleaned(spark, tables("sf0.001"))
    for df in (fraud.velocity(clean), fraud.country_change(clean), fraud.sessions(clean),
               fraud.amount_outliers(clean)):
        plan = _plan(df)
        windows = [block for block in plan.split("\n\n") if ") Window" in block]
        assert windows
        assert any("_bucket" in w.split("Arguments:")[-1] for w in windows), windows


def test_range_read_pushes_filters_into_the_scan(spark):
    plan = _plan(ledger_jobs.ledger_range_for_cards(spark, tables("sf0.001")))
    assert "PushedFilters" in plan and "In(card_last4" in plan and "GreaterThanOrEqual(ts" in plan


def test_directory_join_is_broadcast_and_scans_are_pruned(spark):
    plan = _plan(ledger_jobs.spend_summary_by_category(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "raw:string" not in plan


def test_outcome_counts_scan_the_log_once(spark):
    plan = _plan(ingest_jobs.ingest_outcome_counts(spark, tables("sf0.001")))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "log_records" in block]
    assert len(scans) == 1


def test_budgets_are_never_broadcast(spark):
    rows = read_table(spark, tables("sf0.001"), "card_budgets")
    plan = _plan(rows.drop("budget").join(budgets.distinct_budgets(rows), budgets.BUDGET_KEYS))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
