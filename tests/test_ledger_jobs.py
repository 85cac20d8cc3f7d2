"""Ledger analytics against their DuckDB statements, at two scales and on odd rows."""

import os

import pytest

from tablefolders import tables
from pennyflow.plans import ledger_jobs as L
import sqlcheck

JOBS = {
    "categorize_spending": (L.categorize_spending, L.CATEGORIZE_SPENDING_SQL),
    "clean_ledger": (L.clean_ledger, L.CLEAN_LEDGER_SQL),
    "category_source_coverage": (L.category_source_coverage, L.CATEGORY_SOURCE_COVERAGE_SQL),
    "spend_summary_by_category": (L.spend_summary_by_category, L.SPEND_SUMMARY_BY_CATEGORY_SQL),
    "spend_summary_by_merchant": (L.spend_summary_by_merchant, L.SPEND_SUMMARY_BY_MERCHANT_SQL),
    "spend_rollup_category_merchant": (L.spend_rollup_category_merchant, L.SPEND_ROLLUP_CATEGORY_MERCHANT_SQL),
    "spend_over_time_daily": (L.spend_over_time_daily, L.SPEND_OVER_TIME_DAILY_SQL),
    "spend_over_time_hourly": (L.spend_over_time_hourly, L.SPEND_OVER_TIME_HOURLY_SQL),
    "weekly_spend_by_category": (L.weekly_spend_by_category, L.WEEKLY_SPEND_BY_CATEGORY_SQL),
    "monthly_spend_by_card": (L.monthly_spend_by_card, L.MONTHLY_SPEND_BY_CARD_SQL),
    "top_merchants_per_card": (L.top_merchants_per_card, L.TOP_MERCHANTS_PER_CARD_SQL),
    "unknown_merchants": (L.unknown_merchants, L.UNKNOWN_MERCHANTS_SQL),
    "card_monthly_statement": (L.card_monthly_statement, L.CARD_MONTHLY_STATEMENT_SQL),
    "month_over_month_change": (L.month_over_month_change, L.MONTH_OVER_MONTH_CHANGE_SQL),
    "channel_mix_by_card": (L.channel_mix_by_card, L.CHANNEL_MIX_BY_CARD_SQL),
    "foreign_spend_by_card": (L.foreign_spend_by_card, L.FOREIGN_SPEND_BY_CARD_SQL),
    "recurring_payments": (L.recurring_payments, L.RECURRING_PAYMENTS_SQL),
    "daily_active_cards": (L.daily_active_cards, L.DAILY_ACTIVE_CARDS_SQL),
    "refund_summary": (L.refund_summary, L.REFUND_SUMMARY_SQL),
    "ledger_column_profile": (L.ledger_column_profile, L.LEDGER_COLUMN_PROFILE_SQL),
    "ledger_range_for_cards": (L.ledger_range_for_cards, L.LEDGER_RANGE_FOR_CARDS_SQL),
    "newest_transactions": (L.newest_transactions, L.NEWEST_TRANSACTIONS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = tables(request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, folder, name):
    job, sql = JOBS[name]
    sqlcheck.assert_same(job(spark, folder), sqlcheck.duck(folder), sql)
