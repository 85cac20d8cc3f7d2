"""Predicted merchant categories: held-out accuracy, and that no entry judges itself."""

import pytest

from tablefolders import tables
from pennyflow.operators.merchant_categories import predict_categories
from pennyflow.plans import insight_jobs

USE = "merchant string, category_hint string"
DIRECTORY = "merchant string, category string, mcc string, online_only boolean"
ENTRIES = [("Elm Diner", "dining"), ("Oak  Diner", "Dining "), ("Ash Diner", "dining"), ("Elm Cabs", "transport"),
           ("Oak Cabs", "transport"), ("Ash Cabs", "transport"), ("Quiet", None)]


def predicted(spark, uses, entries, **more):
    directory = spark.createDataFrame([(m, c, None, None) for m, c in entries], DIRECTORY)
    clean = {name: spark.createDataFrame(rows, USE) for name, rows in {"ledger": uses, **more}.items()}
    rows = predict_categories(clean, directory).collect()
    assert len({r["merchant_key"] for r in rows}) == len(rows)
    return {r["merchant_key"]: (r["known_category"], r["predicted_category"]) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_listed_merchants_are_found_again(spark, scale):
    rows = insight_jobs.predict_merchant_categories(spark, tables(scale)).collect()
    known = [r for r in rows if r["known_category"]]
    assert len(known) >= 30 and all(r["predicted_category"] for r in rows)
    assert sum(r["known_category"] == r["predicted_category"] for r in known) >= 0.9 * len(known)


def test_names_and_hints(spark):
    uses = [("BIRCH diner", None), ("Birch Diner", "transport"), ("fir cabs", None), ("Quiet", None), (None, "dining"), ("Plain", None)]
    found = predicted(spark, uses, ENTRIES)
    assert found == {"birch diner": (None, "dining"), "fir cabs": (None, "transport"), "quiet": (None, "dining"), "plain": (None, "dining")}
    # Listed merchants show that the history's hints tell the category, and the ledger's don't.
    history = [(m.replace("  ", " "), c.strip().lower()) for m, c in ENTRIES if c] + [("Plain", "transport")] * 2
    noise = [(m.replace("  ", " "), "dining") for m, c in ENTRIES if c] + [("Plain", "dining")]
    assert predicted(spark, noise, ENTRIES, history=history)["plain"] == (None, "transport")


def test_own_category_has_no_part(spark):
    uses = [(m.replace("  ", " "), None) for m, _ in ENTRIES]
    before = predicted(spark, uses, ENTRIES)
    assert before["elm diner"] == ("dining", "dining")
    for i, (merchant, category) in enumerate(ENTRIES[:-1]):
        turned = list(ENTRIES)
        turned[i] = (merchant, "transport" if category.strip().lower() == "dining" else "dining")
        key = merchant.lower().replace("  ", " ")
        assert predicted(spark, uses, turned)[key][1] == before[key][1]


def test_nothing_to_learn_from(spark):
    assert predicted(spark, [("Shop", "dining")], [("Shop", None)]) == {"shop": (None, None)}
    assert predicted(spark, [], ENTRIES) == {}
