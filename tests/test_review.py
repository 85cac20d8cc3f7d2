"""Double charges and hint disagreement on small tables with literal results."""

import datetime as dt
from decimal import Decimal

from pennyflow.operators.review import duplicate_charges, hint_disagreement


def at(minute, second=0):
    return dt.datetime(2024, 1, 1, 10, minute, second)


def test_double_charges(spark):
    rows = [(1, "1111", "Tesco", "GBP", "5.00", at(0)), (2, "1111", "TESCO", "GBP", "5.00", at(4)),
            (3, "1111", "Tesco", "GBP", "5.00", at(8)), (4, "1111", "Tesco", "GBP", "5.01", at(8)),
            (5, "1111", "Tesco", "GBP", "5.00", at(13, 1)), (6, "2222", "Tesco", "GBP", "5.00", at(8)),
            (7, "2222", "Tesco", "GBP", "5.00", at(8)), (8, "2222", "Tesco", "GBP", "-5.00", at(8)),
            (9, "2222", "Tesco", "GBP", "-5.00", at(9)), (10, None, "Tesco", "GBP", "5.00", at(0)),
            (11, None, "Tesco", "GBP", "5.00", at(0))]
    frame = spark.createDataFrame([(*r[:4], Decimal(r[4]), r[5]) for r in rows],
                                  "history_id long, card_last4 string, merchant string, currency string, "
                                  "amount decimal(18,2), ts timestamp")
    found = sorted((r["history_id"], r["previous_id"]) for r in duplicate_charges(frame).collect())
    assert found == [(2, 1), (3, 2), (7, 6)]


def test_hint_disagreement(spark):
    rows = [("tesco", "groceries", "merchant", "dining")] * 2 + [("tesco", "groceries", "merchant", "groceries")] * 2 + [
        ("uber", "transport", "merchant", "transport"), ("asda", "dining", "hint", "dining"), ("tesco", "groceries", "merchant", None)]
    frame = spark.createDataFrame(rows, "merchant_key string, category string, category_source string, category_hint string")
    assert [tuple(r) for r in hint_disagreement(frame).collect()] == [("tesco", "groceries", 4, 2, 0.5, "dining", 2)]
