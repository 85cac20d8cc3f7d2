"""Hand-built ledger rows at the edges of each rule's definition."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pennyflow import schemas
from pennyflow.operators import budgets, enrich, fraud

T0 = dt.datetime(2024, 1, 10, 12, 0, tzinfo=dt.timezone.utc)
US = dt.timedelta(microseconds=1)


def _ledger(spark, rows):
    """rows: (id, card, ts, amount, channel, country, merchant, currency).

    The transactions are made up for the test.
    """
    full = [(i, m, "dining", Decimal(a), cur, ts, country, ch, card, "{}")
            for i, card, ts, a, ch, country, m, cur in rows]
    return spark.createDataFrame(full, schemas.LEDGER)


def _ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_velocity_counts_the_hour_before_but_not_the_same_instant(spark):
    h = dt.timedelta(hours=1)
    rows = [("a1", "1111", T0, "5", "online", "GB", "m", "GBP"),
            ("a2", "1111", T0 + h / 2, "5", "online", "GB", "m", "GBP"),
            ("a3", "1111", T0 + h, "5", "online", "GB", "m", "GBP"),
            ("a4", "1111", T0 + h + US, "5", "online", "GB", "m", "GBP"),
            ("b1", "2222", T0, "5", "online", "GB", "m", "GBP"),
            ("b2", "2222", T0, "5", "online", "GB", "m", "GBP"),
            ("b3", "2222", T0, "5", "online", "GB", "m", "GBP")]
    got = {r["id"]: r["prior_count"] for r in fraud.velocity(_ledger(spark, rows), bucket_width="20 minutes").collect()}
    assert got == {"a3": 2, "a4": 2}


def test_country_change_within_two_hours_inclusive_in_person_only(spark):
    two = dt.timedelta(hours=2)
    rows = [("c1", "3333", T0, "5", "card_present", "GB", "m", "GBP"),
            ("c2", "3333", T0 + two, "5", "card_present", "FR", "m", "GBP"),
            ("c3", "3333", T0 + two + two + US, "5", "card_present", "DE", "m", "GBP"),
            ("c4", "3333", T0 + two + two + 2 * US, "5", "online", "US", "m", "GBP"),
            ("c5", "3333", T0 + 3 * two, "5", "card_present", None, "m", "GBP"),
            ("c6", "3333", T0 + 3 * two + US, "5", "card_present", "DE", "m", "GBP")]
    got = fraud.country_change(_ledger(spark, rows), bucket_width="30 minutes").collect()
    assert [(r["id"], r["previous_id"], r["previous_country"]) for r in got] == [("c2", "c1", "GB")]


def test_constant_history_flags_any_increase_but_needs_five_rows(spark):
    day = dt.timedelta(days=1)
    rows = [(f"h{i}", "4444", T0 + i * day, "10.00", "online", "GB", "m", "GBP") for i in range(5)]
    rows += [("up", "4444", T0 + 5 * day, "10.01", "online", "GB", "m", "GBP"),
             ("same", "4444", T0 + 6 * day, "10.00", "online", "GB", "m", "GBP")]
    rows += [(f"k{i}", "5555", T0 + i * day, "10.00", "online", "GB", "m", "GBP") for i in range(4)]
    rows += [("big", "5555", T0 + 4 * day, "999.00", "online", "GB", "m", "GBP")]
    got = {r["id"]: r["history_count"] for r in fraud.amount_outliers(_ledger(spark, rows)).collect()}
    assert got == {"up": 5}


def test_sessions_split_only_after_more_than_thirty_minutes(spark):
    gap = dt.timedelta(minutes=30)
    rows = [("s1", "6666", T0, "1", "online", "GB", "A", "GBP"),
            ("s2", "6666", T0 + gap, "1", "online", "GB", "a", "GBP"),
            ("s3", "6666", T0 + 2 * gap + US, "1", "online", "GB", "b", "GBP")]
    got = sorted((r["session_start"], r["transactions"], r["merchants"])
                 for r in fraud.sessions(_ledger(spark, rows), bucket_width="7 minutes").collect())
    starts = [T0.replace(tzinfo=None), (T0 + 2 * gap + US).replace(tzinfo=None)]
    assert got == [(starts[0], 2, 1), (starts[1], 1, 1)]


def test_budget_levels_at_exact_boundaries_and_refunds(spark):
    rows = [("p1", "7777", T0, "80.00", "online", "GB", "m", "GBP"),
            ("p2", "7777", T0 + US, "20.00", "online", "GB", "m", "GBP"),
            ("p3", "7777", T0 + 2 * US, "-50.00", "online", "GB", "m", "GBP"),
            ("p4", "7777", T0 + 3 * US, "30.00", "online", "GB", "m", "GBP"),
            ("p5", "7777", T0 + 4 * US, "0.01", "online", "GB", "m", "GBP")]
    ledger = enrich.categorize(enrich.clean_transactions(_ledger(spark, rows)),
                               spark.createDataFrame([], "merchant string, category string, mcc string, "
                                                     "online_only boolean, listed_on date"))
    plan = spark.createDataFrame([("7777", "dining", "GBP", dt.date(2024, 1, 1), Decimal("100.00"))] * 2,
                                 "card_last4 string, category string, currency string, month date, "
                                 "budget decimal(18,2)")
    status = budgets.budget_status(ledger, plan).collect()
    assert [(r["spent"], r["remaining"], r["status"]) for r in status] == [(Decimal("80.01"), Decimal("19.99"), "warning")]
    crossings = {r["threshold"]: (r["id"], r["spent_after"]) for r in budgets.threshold_crossings(ledger, plan).collect()}
    assert crossings == {"warning": ("p1", Decimal("80.00"))}


def test_cleaning_is_idempotent_on_odd_spacing(spark):
    # Made-up merchant names with tabs, form feeds, vertical tabs and no-break spaces.
    names = [" Lark\t\tCabs ", "\x0bCafe\x0c", "   ", "Cafe Noir", "éclair  bar", None]
    rows = [(f"n{i}", "8888", T0, "1", " Online ", " gb ", n, " gbp\n") for i, n in enumerate(names)]
    once = enrich.clean_transactions(_ledger(spark, rows))
    twice = enrich.clean_transactions(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = {r["id"]: (r["merchant"], r["channel"], r["location_country"], r["currency"]) for r in once.collect()}
    assert got["n0"] == ("Lark Cabs", "online", "GB", "GBP")
    assert got["n1"][0] == "Cafe"
    assert got["n2"][0] is None
    assert got["n3"][0] == "Cafe Noir"
    assert got["n4"][0] == "éclair bar"
