"""Streaming jobs against their batch counterparts, and laws of the log writer."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablefolders import tables
from pennyflow.operators import  ingest, spending
from pennyflow.plans import ledger_jobs
from pennyflow.sources.tables import read_log


@pytest.fixture(scope="module")
def folder():
    return tables("odd") if os.path.exists(tables("odd")) else tables("sf0.01")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _firsts(spark, folder):
    return ingest.first_arrival(ingest.to_ledger(ingest.check_payloads(read_log(spark, folder))))


def test_approximate_distinct_cards_within_bounds(spark, folder):
    clean = ledger_jobs.cleaned(spark, folder)
    est = {r[0]: r[1] for r in spending.approx_distinct_cards(clean).collect()}
    exact = {r[0]: r[1] for r in clean.groupBy(F.lower("merchant")).agg(F.countDistinct("card_last4")).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - v) / v if v else abs(est[k]) for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approximate_quantiles_within_rank_error(spark, folder):
    cat = ledger_jobs.categorized(spark, folder)
    got = spending.approx_amount_quantiles(cat).collect()
    groups = {}
    for r in cat.select("category", "currency", "amount").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in got:
        values = groups[(r["category"], r["currency"])]
        assert r["transactions"] == len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[name]
            assert v in values
            assert sum(x < v for x in values) / len(values) <= q + 0.01
            assert sum(x <= v for x in values) / len(values) >= q - 0.01


def test_arrival_lag_quantiles_within_rank_error(spark, folder):
    checked = ingest.check_payloads(read_log(spark, folder))
    got = ingest.arrival_lag_quantiles(checked).collect()
    rows = ingest.accepted(checked).select(
        ingest.utc_day(F.col("arrival_ts")).alias("d"),
        ((F.unix_micros("arrival_ts") - F.unix_micros("ts")) / 1e6).alias("lag")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["d"], []).append(r["lag"])
    for r in got:
        values = groups[r["arrival_date"]]
        assert r["records"] == len(values)
        for q, name in [(0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")]:
            v = r[name]
            assert sum(x < v for x in values) / len(values) <= q + 0.01
            assert sum(x <= v for x in values) / len(values) >= q - 0.01
