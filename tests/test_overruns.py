"""The forecast of exceeded budgets: coverage, and quality on months whose end is known."""

import pytest
from pyspark.sql import functions as F

from pennyflow.operators import budgets
from pennyflow.operators.overruns import overrun_forecast
from pennyflow.plans.insight_jobs import budget_overrun_forecast
from pennyflow.plans.ledger_jobs import categorized
from pennyflow.sources.tables import read_table
from tablefolders import tables


def auc(pairs):
    over, kept = ([s for s, y in pairs if y is end] for end in (True, False))
    return sum((a > b) + 0.5 * (a == b) for a in over for b in kept) / (len(over) * len(kept))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast(spark, scale):
    folder = tables(scale)
    got = budget_overrun_forecast(spark, folder).collect()
    status = {tuple(r[k] for k in budgets.BUDGET_KEYS): r for r in budgets.budget_status(
        categorized(spark, folder), read_table(spark, folder, "card_budgets")).collect()}
    assert len(got) == len(status) and all(0 <= r["overrun_probability"] <= 1 for r in got)
    months = {r[0] for r in categorized(spark, folder).where(F.dayofmonth("ts") >= 16).select(F.trunc("ts", "month")).distinct().collect()}
    pairs = [(r["overrun_probability"], status[tuple(r[k] for k in budgets.BUDGET_KEYS)]["status"] == "over")
             for r in got if r["month"] in months and r["spent_so_far"] <= r["budget"]]
    over = sum(y for _, y in pairs)
    print(scale, len(pairs), over, auc(pairs) if 0 < over < len(pairs) else None, sum(s for s, _ in pairs) / len(pairs))
    if over >= 50 and len(pairs) - over >= 50:
        assert auc(pairs) >= 0.85
        assert abs(sum(s for s, _ in pairs) / len(pairs) - over / len(pairs)) <= 0.1


def test_no_transactions(spark):
    folder = tables("sf0.001")
    rows = overrun_forecast(categorized(spark, folder).limit(0), read_table(spark, folder, "card_budgets")).collect()
    assert rows and {r["overrun_probability"] for r in rows} == {0.5} and {r["spent_so_far"] for r in rows} == {0}
