"""Recall of the vector search against all distances."""

import os

import numpy as np

from pennyflow.llm import vector_search
from pennyflow.llm.vector_search import nearest


def exact(vectors, query, k):
    ids = np.array([i for i, _ in vectors if i != query])
    far = np.sqrt(((np.array([v for i, v in vectors if i != query], float) - dict(vectors)[query]) ** 2).sum(axis=1))
    return [(int(ids[i]), far[i]) for i in np.lexsort((ids, far))[:k]]


def test_recall(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    vectors = [(r["vec_id"], np.array(r["embedding"], float)) for r in table.collect() if r["embedding"]]
    found = {}
    for r in nearest(table, table.where("vec_id % 100 = 0")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = []
    for query, rows in found.items():
        want = exact(vectors, query, 10)
        assert [r[0] for r in sorted(rows)] == list(range(1, 11))
        hits.append(len({i for i, _ in want} & {r[1] for r in rows}) / 10)
    assert np.mean(hits) >= 0.9


def test_recall_when_only_a_share_is_compared(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAST", 1)
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    vectors = [(r["vec_id"], np.array(r["embedding"], float)) for r in table.collect() if r["embedding"]]
    found = {}
    for r in nearest(table, table.where("vec_id % 10 = 0")).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    recall = np.mean([len({i for i, _ in exact(vectors, query, 10)} & ids) / 10 for query, ids in found.items()])
    assert 0.9 <= recall < 1, recall


def test_copies_ties_and_odd_rows(spark):
    rows = [(i, [1.0, 0.0, 0.0, 1.0]) for i in range(40)] + [(i, [float(i), 1.0, 2.0, 3.0]) for i in range(50, 56)]
    odd = [(60, None), (61, [0.0] * 4), (62, [1.0, None, 0.0, 0.0]), (63, [float("nan"), 1.0, 1.0, 1.0]),
           (64, [float("inf"), 1.0, 1.0, 1.0]), (65, [1.0]), (None, [1.0, 2.0, 3.0, 4.0])]
    frame = spark.createDataFrame([(*r, "clash") for r in rows + odd + rows[:3]], "vec_id long, embedding array<double>, cell string")
    found = {}
    for r in nearest(frame, frame.where("vec_id in (0, 39, 52, 60, 61)")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == {0, 39, 52}
    for query, got in found.items():
        assert [(i, s) for _, i, s in sorted(got)] == exact(rows, query, 10)
    few = frame.where("vec_id in (1, 50, 51)")
    assert nearest(few, few.where("vec_id = 50")).count() == 2
    assert nearest(frame.limit(0), frame.limit(0)).count() == 0
