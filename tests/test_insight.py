"""Forecasts, peers, purchase points and merchant matches on small tables with literal results."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from tablefolders import tables

from pennyflow.operators.enrich import DirectoryError
from pennyflow.operators.insight import common_purchase_points, spend_forecast, spend_versus_peers
from pennyflow.operators.merchant_match import match_merchants
from pennyflow.streaming.enriched import EnrichedStore

SPENDING = "card_last4 string, category string, currency string, amount decimal(18,2), ts timestamp"


def spending(spark, rows):
    return spark.createDataFrame([(card, "dining", currency, Decimal(amount), dt.datetime(2024, month, 15))
                                  for card, currency, amount, month in rows], SPENDING)


def test_forecast_uses_earlier_months_only(spark):
    rows = [("1111", "GBP", 30, 1), ("1111", "GBP", 60, 3), ("2222", "GBP", 5, 4), (None, "GBP", 9, 4), ("1111", None, 9, 4)]
    found = {(r["card_last4"], r["month"].month): (float(r["expected_amount"]), r["actual_amount"])
             for r in spend_forecast(spending(spark, rows), memory=0.5).collect()}
    assert found == {
        ("1111", 2): (30.0, 0), ("1111", 3): (10.0, 60), ("1111", 4): (38.57, 0), ("1111", 5): (18.0, None),
        ("2222", 5): (5.0, None)}


def test_forecast_of_nothing(spark):
    assert spend_forecast(spark.createDataFrame([], SPENDING)).collect() == []


def test_peers(spark):
    rows = [("1111", "GBP", 4, 1), ("1111", "GBP", 6, 1), ("2222", "GBP", 10, 1), ("3333", "GBP", 1, 1), ("4444", "GBP", 20, 1),
            ("1111", None, 7, 1), ("1111", "GBP", 7, 2), (None, "GBP", 7, 1)]
    found = {(r["card_last4"], r["month"].month, r["currency"]): (int(r["total_amount"]), r["cards"], r["median_amount"], r["share_below"])
             for r in spend_versus_peers(spending(spark, rows)).collect()}
    assert found == {
        ("1111", 1, "GBP"): (10, 4, 10.0, 0.25), ("2222", 1, "GBP"): (10, 4, 10.0, 0.25), ("3333", 1, "GBP"): (1, 4, 10.0, 0.0),
        ("4444", 1, "GBP"): (20, 4, 10.0, 0.75), ("1111", 1, None): (7, 1, 7.0, 0.0), ("1111", 2, "GBP"): (7, 1, 7.0, 0.0)}


def test_purchase_points(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    rows = [("a", "1111", "Shop", day[1]), ("b", "1111", "SHOP", day[2]), ("c", "1111", "Late", day[5]), ("d", "1111", "Web", day[4]),
            ("e", "2222", "Shop", day[1]), ("f", "3333", "Late", day[1]), ("g", "4444", None, day[1]), ("h", None, "Shop", day[1])]
    clean = spark.createDataFrame(rows, "id string, card_last4 string, merchant string, ts timestamp")
    labels = spark.createDataFrame([("d", "fraud"), ("e", "not_fraud"), ("x", "fraud")], "id string, label string")
    assert [tuple(r) for r in common_purchase_points(clean, labels).collect()] == [("shop", 2, 1, 0.5, 2.0)]


def test_merchant_matches(spark):
    directory = spark.createDataFrame(
        [("Lark Cabs", "transport"), ("Lark", "dining"), ("Café  Uno", "dining"), ("cafe uno", None), ("́", "dining")],
        "merchant string, category string")
    names = ["lark cabs *7xk", "lark cab", "larks", "café uno 12", "søren", "́", "lark"]
    found = {r[0]: r[1:] for r in match_merchants(spark.createDataFrame([(n,) for n in names], "merchant_key string"), directory).collect()}
    assert found == {
        "lark cabs *7xk": ("Lark Cabs", "transport"), "lark cab": ("Lark", "dining"), "larks": (None, None),
        "café uno 12": ("cafe uno", None), "søren": (None, None), "́": (None, None), "lark": ("Lark", "dining")}
    assert [tuple(r) for r in match_merchants(spark.createDataFrame([("lark",)], "merchant_key string"), directory.limit(0)).collect()] == [
        ("lark", None, None)]


def test_enriched_store_refuses_an_ambiguous_directory(spark, tmp_path):
    directory = spark.createDataFrame([("Lark", "dining", "1", True), (" lark", "dining", "1", True)],
                                      "merchant string, category string, mcc string, online_only boolean")
    with pytest.raises(DirectoryError):
        EnrichedStore(spark, str(tmp_path), directory)
