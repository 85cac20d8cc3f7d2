"""Calendar buckets and parsed instants are UTC whatever the session time zone."""

from tablefolders import tables
from pennyflow.plans import fraud_jobs, ingest_jobs, ledger_jobs

JOBS = [ingest_jobs.project_ledger_rows, ingest_jobs.reject_rate_by_shard_day,
        ledger_jobs.spend_over_time_daily, ledger_jobs.spend_over_time_hourly,
        ledger_jobs.weekly_spend_by_category, ledger_jobs.monthly_spend_by_card,
        ledger_jobs.ledger_range_for_cards, fraud_jobs.budget_status]


def test_results_do_not_depend_on_session_time_zone(spark):
    folder = tables("sf0.001")
    original = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for tz in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            for job in JOBS:
                results.setdefault(job.__name__, []).append(sorted(map(str, job(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    for name, runs in results.items():
        assert runs[0] == runs[1] == runs[2], name
