"""Refunds matched to charges, against a stack for each card, merchant, currency and amount."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from pennyflow.operators.refunds import match_refunds
from pennyflow.plans.review_jobs import match_refunds as job
from pennyflow.plans.ledger_jobs import cleaned_history
from tablefolders import tables

SCHEMA = "history_id long, card_last4 string, merchant string, currency string, amount decimal(18,2), ts timestamp"


def by_stack(rows):
    open_charges, found = {}, {}
    for history_id, card, merchant, currency, amount, ts in sorted(rows, key=lambda r: (r[5], r[0])):
        if None in (card, merchant, currency) or not amount:
            continue
        charges = open_charges.setdefault((card, merchant.lower(), currency, abs(amount)), [])
        if amount > 0:
            charges.append((history_id, ts))
        else:
            found[history_id] = charges.pop() if charges else (None, None)
    return found


def matched(df):
    return {r["history_id"]: (r["charge_id"], r["charge_ts"]) for r in df.collect()}


@pytest.mark.parametrize("block", ["1 hour", "1 day", "400 days"])
def test_nested_and_unmatched_refunds(spark, block):
    pick = random.Random(5)
    rows = [(i, pick.choice(["1111", "1111", "1111", "2222", None]), pick.choice(["Tesco", "TESCO", "Uber", None]),
             pick.choice(["GBP", "GBP", "EUR", None]), Decimal(pick.choice(["5.00", "-5.00", "-5.00", "5.00", "7.50", "-7.50", "0.00"])),
             dt.datetime(2024, 1, 1) + dt.timedelta(minutes=30 * pick.randrange(400))) for i in range(1500)]
    want = by_stack(rows)
    assert len({c for c, _ in want.values()}) > 200 and (None, None) in want.values()
    assert matched(match_refunds(spark.createDataFrame(rows, SCHEMA), block)) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refunds_of_the_history(spark, scale):
    rows = [tuple(r) for r in cleaned_history(spark, tables(scale)).select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()]
    want = by_stack(rows)
    assert want and matched(job(spark, tables(scale))) == want


def test_no_rows(spark):
    assert match_refunds(spark.createDataFrame([], SCHEMA)).count() == 0
