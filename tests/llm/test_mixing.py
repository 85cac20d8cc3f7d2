"""The source mix against a word-by-word count."""

import re

import pytest

from pennyflow.llm.mixing import mix, mixed_texts

ROWS = [(1, "a b c d", "x"), (2, "e  f\tg", "x"), (3, "h", "y"), (4, None, "y"), (5, "", None), (6, "i j", None),
        (7, "k l m n o p q", "z"), (7, "k l m n o p q", "z"), (8, " \n ", "z"), (None, "r s", "x")]
SCHEMA = "doc_id long, text string, source string, size string, row string"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*r, "clash", "clash") for r in ROWS], SCHEMA)


def filled(sizes, weights, total):
    """Targets by resharing the excess until no source is above twice its size."""
    target, open_ = {}, dict(zip(sizes, weights))
    while open_:
        left = total - sum(target.values())
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in open_ if share[s] > 2 * sizes[s] + 1e-9]
        if not over:
            return target | share
        for s in over:
            target[s] = 2 * sizes[s]
            del open_[s]
    return target


def test_targets_and_taken_words(documents):
    rows = mix(documents).collect()
    size = {s: sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, o in ROWS if o == s) for s in ("x", "y", "z", None)}
    want = filled(size, (5, 2, 1, 5), 1.5 * sum(size.values()))
    assert len(rows) == len(ROWS)
    for row in rows:
        assert row["source_size"] == size[row["row"]["source"]]
        assert row["target"] == pytest.approx(want[row["row"]["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
    for source in size:
        taken = sum(r["taken"] for r in rows if r["row"]["source"] == source)
        assert taken == round(want[source])


def test_result_does_not_depend_on_the_number_of_ranges(documents):
    few, many = (sorted((str(r["row"]["doc_id"]), r["taken"]) for r in mix(documents, ranges=n).collect()) for n in (1, 13))
    assert few == many


def test_texts_hold_the_words_taken(documents):
    mixed = mix(documents)
    texts = mixed_texts(mixed)
    assert texts.columns == documents.columns
    words = sum(len(r["text"].split()) for r in texts.collect())
    assert words == sum(r["taken"] for r in mixed.collect())
    starts = {t[:len(r["text"])] for r in texts.collect() for _, t, _ in ROWS if t and t.startswith(r["text"])}
    assert {r["text"] for r in texts.collect()} <= starts


def test_empty_table(documents):
    assert mix(documents.limit(0)).count() == 0
