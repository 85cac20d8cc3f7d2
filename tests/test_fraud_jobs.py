"""Fraud rules, sessions, label quality and budgets against DuckDB statements."""

import os

import pytest

from tablefolders import tables
from pennyflow.plans import fraud_jobs as J
import sqlcheck

JOBS = {
    "amount_outlier_flags": (J.amount_outlier_flags, J.AMOUNT_OUTLIER_FLAGS_SQL),
    "velocity_flags": (J.velocity_flags, J.VELOCITY_FLAGS_SQL),
    "country_change_flags": (J.country_change_flags, J.COUNTRY_CHANGE_FLAGS_SQL),
    "fraud_alerts": (J.fraud_alerts, J.FRAUD_ALERTS_SQL),
    "spending_sessions": (J.spending_sessions, J.SPENDING_SESSIONS_SQL),
    "fraud_rule_quality": (J.fraud_rule_quality, J.FRAUD_RULE_QUALITY_SQL),
    "dispute_rate_by_merchant": (J.dispute_rate_by_merchant, J.DISPUTE_RATE_BY_MERCHANT_SQL),
    "daily_alert_counts": (J.daily_alert_counts, J.DAILY_ALERT_COUNTS_SQL),
    "budget_status": (J.budget_status, J.BUDGET_STATUS_SQL),
    "budget_threshold_crossings": (J.budget_threshold_crossings, J.BUDGET_THRESHOLD_CROSSINGS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def folder(request):
    path = tables(request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, folder, name):
    job, sql = JOBS[name]
    sqlcheck.assert_same(job(spark, folder), sqlcheck.duck(folder), sql)


@pytest.mark.parametrize("width", ["7 minutes", "45 minutes", "3 hours"])
def test_bucket_width_does_not_change_results(spark, width):
    """Narrow buckets force many context copies; wide ones few. Results agree."""
    from pennyflow.operators import fraud
    folder = tables("odd") if os.path.exists(tables("odd")) else tables("sf0.01")
    clean = J.cleaned(spark, folder)
    con = sqlcheck.duck(folder)
    sqlcheck.assert_same(fraud.velocity(clean, bucket_width=width), con, J.VELOCITY_FLAGS_SQL)
    sqlcheck.assert_same(fraud.country_change(clean, bucket_width=width), con, J.COUNTRY_CHANGE_FLAGS_SQL)
    sqlcheck.assert_same(fraud.sessions(clean, bucket_width=width), con, J.SPENDING_SESSIONS_SQL)
    sqlcheck.assert_same(fraud.amount_outliers(clean, bucket_width=width), con, J.AMOUNT_OUTLIER_FLAGS_SQL)


@pytest.mark.parametrize("busy_rows", [5, 40])
def test_cutting_busy_cards_into_days_does_not_change_results(spark, busy_rows):
    """Some cards are cut into days and others are not."""
    from pennyflow.operators import fraud
    folder = tables("sf0.01")
    flagged = fraud.amount_outliers(J.cleaned(spark, folder), busy_rows=busy_rows)
    sqlcheck.assert_same(flagged, sqlcheck.duck(folder), J.AMOUNT_OUTLIER_FLAGS_SQL)
