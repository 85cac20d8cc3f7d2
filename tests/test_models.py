"""The fraud model by held-out AUC, and clusters by the k-means fixed point."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tablefolders import tables
from pennyflow.operators import models
from pennyflow.plans import fraud_jobs as J
from pennyflow.plans.ledger_jobs import categorized


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_fraud_scores_cover_every_row_and_rank_held_out_labels(spark):
    folder = tables("sf0.1")
    scores = J.fraud_model_scores(spark, folder)
    ledger = spark.read.parquet(f"{folder}/txn_ledger.parquet")
    assert scores.count() == ledger.count() == scores.select("id").distinct().count()
    assert scores.filter((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)
                         | F.col("fraud_score").isNull()).count() == 0
    labels = J._labels(spark, folder)
    pairs = [(r["fraud_score"], r["label"] == "fraud")
             for r in scores.join(labels, "id").collect() if r["label"] in ("fraud", "not_fraud")]
    assert sum(y for _, y in pairs) >= 30 and sum(not y for _, y in pairs) >= 30
    assert _auc(pairs) >= 0.8


def test_a_fit_takes_labelled_rows_in_few_parts(spark, monkeypatch):
    monkeypatch.setattr(models, "TRAINING_ROWS", 400)
    rows = spark.range(1000).repartition(50)
    assert models.for_training(rows, 1000).rdd.getNumPartitions() == 3
    assert models.for_training(rows, 0).rdd.getNumPartitions() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_are_a_kmeans_fixed_point(spark, scale):
    folder = tables(scale)
    vectors = models.spending_vectors(categorized(spark, folder))
    result = J.card_spending_clusters(spark, folder)
    rows = {r["card_last4"]: (r["cluster"], r["distance"]) for r in result.collect()}
    vecs = {r["card_last4"]: list(r["vector"]) for r in vectors.collect()}
    assert set(rows) == set(vecs)
    k = len({c for c, _ in rows.values()})
    distinct = len({tuple(v) for v in vecs.values()})
    assert k == min(4, distinct)
    assert sorted({c for c, _ in rows.values()}) == list(range(k))
    centres = {}
    for card, (c, _) in rows.items():
        centres.setdefault(c, []).append(vecs[card])
    means = {c: [sum(col) / len(members) for col in zip(*members)] for c, members in centres.items()}
    for card, (c, dist) in rows.items():
        own = math.dist(vecs[card], means[c])
        assert abs(own - dist) < 1e-9
        for other, centre in means.items():
            assert own <= math.dist(vecs[card], centre) + 1e-9
