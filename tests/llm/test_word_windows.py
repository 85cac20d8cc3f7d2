"""Removing repeated word passages against a word-by-word version."""

import random
import re

import pytest

from pennyflow.llm.word_windows import lengths, remove_repeats

SCHEMA = "doc_id long, text string, bucket int, start string"


def removed_by_hand(rows, length):
    """Kept words of every row, by comparing each window with the first place it starts at."""
    last = 1 << 63
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    places = [(last if d is None else d) for d, _ in rows]
    first = {}
    for doc, words in zip(places, split):
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            first[window] = min(first.get(window, (doc, i)), (doc, i))
    result = []
    for doc, words in zip(places, split):
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < (doc, i):
                gone.update(range(i, i + length))
        result.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return result


def compare(spark, rows, length, **settings):
    documents = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    got = remove_repeats(documents, length, **settings).collect()
    want = [(d, *r) for (d, _), r in zip(rows, removed_by_hand(rows, length))]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def mixed_rows(seed):
    rng = random.Random(seed)
    passages = [[rng.choice("abcdé") for _ in range(rng.randint(3, 40))] for _ in range(12)]
    rows = []
    for doc in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.6 else [rng.choice("abcdéfgh") for _ in range(rng.randint(1, 20))]
        rows.append((rng.choice([doc, doc, doc // 2, None]), rng.choice([" ", "\n\t", "  "]).join(words)))
    return rows + [(7, None), (8, ""), (9, " \n "), rows[3], rows[3], (100, " ".join("abc"))]


@pytest.mark.parametrize(("length", "buckets"), [(1, 3), (3, 1), (8, 5), (13, 4), (20, 7)])
def test_equals_the_comparison_of_all_windows(spark, length, buckets):
    compare(spark, mixed_rows(length), length, buckets=buckets)


def test_repeats_within_one_document_and_very_long_texts(spark):
    rng = random.Random(5)
    long = " ".join(rng.choice("abcdefgh") + str(rng.randint(0, 9)) for _ in range(400_000))
    compare(spark, [(1, "x " * 50), (2, long), (3, "new " + long[:2000]), (4, "x" * 3_000_000)], 20, buckets=2)


def test_a_passage_that_every_document_has(spark):
    line = " ".join(f"w{i}" for i in range(25))
    compare(spark, [(i, f"{i} {line} {i + 1}") for i in range(300)], 20, buckets=6)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_each_length_is_at_most_twice_the_one_before():
    for length in range(1, 200):
        steps = lengths(length)
        assert steps[-1] == length
        assert all(a < b <= 2 * a for a, b in zip(steps, steps[1:]))
