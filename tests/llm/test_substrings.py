"""Repeated passages against a table of every passage."""

import random

import numpy as np
import pytest

from pennyflow.llm import substrings
from pennyflow.llm.substrings import LENGTH, Anchors, Suffixes, remove_repeats

draw = random.Random(11)
SYLLABLES = ["the", "on", " ", "re", "in ", "é", "ing", "at ", "st"]


def prose(size):
    return "".join(draw.choice(SYLLABLES) for _ in range(size))


PASSAGE, LINE = prose(60), prose(22)
ROWS = [(i, prose(40) + PASSAGE[:draw.randrange(20, 200)] + prose(40) + LINE + prose(draw.randrange(30))) for i in range(60)]
ROWS += [(100 + i, ROWS[3][1][:60] + str(i) + ROWS[3][1][60:]) for i in range(20)]
ROWS += [(200, ROWS[5][1]), (201, ROWS[5][1]), (201, ROWS[5][1]), (202, "a " * 300), (203, "a " * 200), (204, "a" * 49), (205, "a" * 49),
         (206, "b" * 50), (207, "b" * 51), (208, None), (209, ""), (None, ROWS[7][1]), (None, ROWS[7][1] + "x")]


def expected(rows):
    first, last = {}, 1 << 63
    texts = [(last if i is None else i, (t or "").encode()) for i, t in rows]
    for doc, text in texts:
        for at in range(len(text) - LENGTH + 1):
            passage = text[at:at + LENGTH]
            first[passage] = min(doc, first.get(passage, last))
    result = []
    for (name, _), (doc, text) in zip(rows, texts):
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - LENGTH + 1):
            if first[text[at:at + LENGTH]] < doc:
                gone[at:at + LENGTH] = True
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(text) else 0
        result.append((str(name), len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()))
    return sorted(result)


@pytest.mark.parametrize("buckets", [1, 7])
def test_every_repeated_passage_goes_and_nothing_else(spark, buckets):
    documents = spark.createDataFrame([(*r, "clash") for r in ROWS], "doc_id long, text string, bucket string")
    found = sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
                   for r in remove_repeats(documents, buckets).collect())
    assert found == expected(ROWS)


@pytest.mark.parametrize("buckets", [1, 7])
def test_frequent_strings_are_split_without_loss(spark, buckets):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
                   for r in remove_repeats(documents, buckets, frequent=5).collect())
    assert found == expected(ROWS)


def test_a_task_sends_one_document_of_each_passage():
    rows = np.zeros(1000, substrings.ASKED)
    rows["doc"], rows["around"], rows["left"], rows["right"] = np.arange(1000), np.arange(1000), 30, 50
    rows["text"] = np.arange(80)
    hits, sent = substrings.split_repeats(substrings.passages_of(rows))
    assert len(sent) == 31 and set(sent["doc"]) == {0}
    assert hits["doc"].tolist() == list(range(1, 1000)) and set(hits["low"]) == {-30} and set(hits["high"]) == {50}


def test_colliding_hashes_do_not_remove_anything(monkeypatch):
    text = np.frombuffer(b"x" * 30 + b"0123456789abcdefghij" + b"y" * 30, np.uint8)
    rows = np.zeros(3, substrings.ASKED)
    rows["doc"], rows["around"], rows["left"], rows["right"], rows["text"] = [1, 2, 3], [1, 2, 3], 30, 50, text
    rows["text"][1, 5] = ord("z")
    rows["text"][2, 79] = ord("z")
    honest = substrings.shared_passages(rows)
    monkeypatch.setattr(substrings, "CODES", np.ones(257, np.uint64))
    assert sorted(substrings.shared_passages(rows).tolist()) == sorted(honest.tolist())


def test_a_long_text_has_the_same_anchors_in_parts(monkeypatch):
    text = np.frombuffer(prose(4000).encode(), np.uint8)
    whole = Anchors().of(text)
    monkeypatch.setattr(substrings, "PART", 1000)
    for a, b in zip(whole, Anchors().of(text)):
        assert (a == b).all()


def test_suffix_order():
    rows = np.frombuffer(b"".join(bytes(draw.choices(b"ab", k=12)) for _ in range(500)), np.uint8).reshape(-1, 12)
    group = np.sort(np.array([draw.randrange(9) for _ in rows]))
    order = Suffixes(rows).order(group)
    assert order.tolist() == sorted(range(len(rows)), key=lambda i: (group[i], rows[i].tobytes(), i))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_groups_follow_the_size_of_the_texts(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string")
    size = sum(len((text or "").encode()) for _, text in ROWS)
    assert substrings.groups_of(documents) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    many = substrings.groups_of(documents, size // 40)
    assert many >= 40
    found = sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
                   for r in remove_repeats(documents, many).collect())
    assert found == expected(ROWS)
