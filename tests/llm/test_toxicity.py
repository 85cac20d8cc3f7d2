"""Held-out accuracy of the toxicity model, and unseen spellings."""

import os

import numpy as np

from pennyflow.llm import queries, toxicity


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in queries.score_toxicity(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    right = np.mean([r["predicted"] == labels[r["doc_id"]] for r in rows])
    assert len(rows) > 500 and right > 0.93


def test_misspelt_words_odd_rows_and_one_class(spark):
    # Made-up texts for the test: one word marks the toxic ones.
    texts = [f"plain words number {i} about the weather and food" + (" you horrible person" if i % 4 == 0 else "") for i in range(400)]
    model = toxicity.train((t, i % 4 == 0) for i, t in enumerate(texts))
    rows = [(1, "such a horrrible thing"), (2, "plain words about food"), (3, None), (4, ""), (4, ""), (None, "horrible " * 5000)]
    frame = spark.createDataFrame([(*r, 7.0) for r in rows], "doc_id long, text string, score double")
    scores = [(r["row"]["doc_id"], r["score"]) for r in toxicity.score(frame, model).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for _, s in scores)
    by = dict(scores)
    assert by[1] > 0.5 > by[2] and by[None] > 0.5 and by[3] == by[4]
    for toxic in ([], [0, 0], [1, 1]):
        only = toxicity.train(("a b", label) for label in toxic)
        assert (only.bias > 0) == any(toxic)
    assert toxicity.score(frame.limit(0), model).count() == 0
