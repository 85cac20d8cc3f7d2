"""Toxicity scores from subword embeddings.

A word is the average of the embeddings of its byte n-grams, a passage is the average of
its words, and a linear softmax turns that into a probability.  Embeddings and softmax are
trained together.  A misspelt or inflected word shares most n-grams with the word that was
learned, so it scores alike though it was never seen.

Labels belong to whole documents, but a few words make a document toxic.  A document is
therefore scored by its most toxic passage, and training uses that passage too, chosen
anew in each round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Table of n-gram embeddings: rows, columns, and lengths of the n-grams in bytes.
BUCKETS, DIMENSIONS, LENGTHS = 1 << 18, 8, (3, 4, 5, 6)
#: Words of a passage, and most labelled documents that a model is trained on.
PASSAGE, SAMPLE = 8, 12_000
#: Words whose scores a task remembers, and texts whose new words it scores together.
REMEMBERED, TOGETHER = 400_000, 128
#: Distinct words whose n-grams training looks at together.
WORDS = 20_000


class Model(NamedTuple):
    """What scoring needs: each n-gram's pull towards toxic, and the bias."""

    pull: np.ndarray
    bias: float


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def ngrams(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table rows of the n-grams of all ``words`` and the words that they belong to, for each length.

    Each word has marks at both ends, so it has at least one n-gram.
    """
    marked = [f"<{w}>".encode("utf-8", "surrogatepass") for w in words]
    codes = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(words)), list(map(len, marked)))
    value = codes
    for n in range(2, min(max(LENGTHS), len(codes)) + 1):
        value = value[:-1] * np.uint32(16777619) ^ codes[n - 1:]
        if n in LENGTHS:
            inside = np.flatnonzero(owner[:len(value)] == owner[n - 1:])
            yield (value[inside] * np.uint32(0x9E3779B1)) % np.uint32(BUCKETS), owner[inside]


def _rows_of(words: list[str]) -> np.ndarray:
    """Table rows of the n-grams of ``words``, word after word."""
    rows, owners = map(np.concatenate, zip(*ngrams(words)))
    return rows[np.argsort(owners, kind="stable")]


def word_scores(words: list[str], pull: np.ndarray) -> np.ndarray:
    """Average pull of each word's n-grams."""
    sums, counts = np.zeros(len(words)), np.zeros(len(words))
    for rows, owner in ngrams(words):
        sums += np.bincount(owner, pull[rows], len(words))
        counts += np.bincount(owner, minlength=len(words))
    return sums / np.maximum(counts, 1)


def strongest(scores: np.ndarray) -> tuple[int, float]:
    """Start and average of the passage with the highest average."""
    if len(scores) <= PASSAGE:
        return 0, float(scores.mean()) if len(scores) else 0.0
    sums = np.cumsum(np.concatenate([[0.0], scores]))
    sums = sums[PASSAGE:] - sums[:-PASSAGE]
    return int(sums.argmax()), float(sums.max()) / PASSAGE


def train(examples: Iterable[tuple[str | None, int]], rounds: int = 12, rate: float = 0.5, seed: int = 7) -> Model:
    """Fit embeddings and softmax on whole texts and their labels, 0 or 1.

    The first passages are those whose n-grams are most over-represented in toxic texts.
    With one class only, or none, every text scores the share of toxic labels (none: 0).
    Texts are read once and not kept.
    """
    index: dict[str, int] = {}
    documents, labels = [], []
    for text, label in examples:
        documents.append(np.array([index.setdefault(w, len(index)) for w in words_of(text)], dtype=np.int32))
        labels.append(int(label))
    toxic = np.array(labels, dtype=int)
    if len(set(labels)) < 2:
        return Model(np.zeros(BUCKETS), 30.0 if toxic.any() else -30.0)
    words = list(index) or ["-"]
    del index
    bytes_of = np.array([len(w.encode("utf-8", "surrogatepass")) + 2 for w in words])
    sizes = sum(np.maximum(bytes_of - n + 1, 0) for n in LENGTHS)
    starts = np.cumsum(sizes) - sizes
    rows = np.empty(int(sizes.sum()), np.uint32)
    spans = []
    words.reverse()
    while words:
        # Words go as their n-grams come, so that both are never there in full.
        first, some = len(sizes) - len(words), words[:-WORDS - 1:-1]
        del words[-WORDS:]
        grams = slice(starts[first], starts[first] + sizes[first:first + len(some)].sum())
        rows[grams] = _rows_of(some)
        spans.append((slice(first, first + len(some)), grams))

    seen = np.ones((2, BUCKETS))
    for label in (0, 1):
        own = [np.unique(d) for d, y in zip(documents, toxic) if y == label]
        per_word = np.bincount(np.concatenate(own), minlength=len(sizes))
        for some, grams in spans:
            seen[label] += np.bincount(rows[grams], np.repeat(per_word[some], sizes[some]), BUCKETS)
    pull = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())

    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = random.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.log(np.bincount(toxic) / len(toxic))
    steps = [np.full_like(x, 1e-6) for x in (table, softmax, bias)]
    classes = np.eye(2)[toxic]

    def learn(x: np.ndarray, step: np.ndarray, slope: np.ndarray, at=slice(None)) -> None:
        step[at] += slope ** 2
        x[at] -= rate * slope / np.sqrt(step[at])

    for turn in range(rounds):
        if turn:
            pull = table @ (softmax[:, 1] - softmax[:, 0])
        scores = np.concatenate([np.add.reduceat(pull[rows[grams]], starts[some] - grams.start) / sizes[some]
                                 for some, grams in spans])
        passages = [d[(at := strongest(scores[d])[0]):at + PASSAGE] for d in documents]
        order = random.permutation([i for i, p in enumerate(passages) if len(p)])
        for batch in np.array_split(order, max(1, len(order) // 128)):
            words = np.concatenate([passages[i] for i in batch])
            lengths = np.array([len(passages[i]) for i in batch])
            owner = np.repeat(np.arange(len(batch)), lengths)
            many = sizes[words]
            grams = rows[np.repeat(starts[words] - np.cumsum(many) + many, many) + np.arange(many.sum())]
            share = np.repeat(1 / (many * lengths[owner]), many)
            hidden = np.add.reduceat(table[grams] * share[:, None], np.concatenate([[0], np.cumsum(np.bincount(owner, many))[:-1]]).astype(int))
            odds = np.exp((z := hidden @ softmax + bias) - z.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True) - classes[batch]
            used, place = np.unique(grams, return_inverse=True)
            back = (error @ softmax.T)[np.repeat(owner, many)] * share[:, None]
            slope = np.stack([np.bincount(place, back[:, i], len(used)) for i in range(DIMENSIONS)], axis=1)
            learn(table, steps[0], slope, used)
            learn(softmax, steps[1], hidden.T @ error / len(batch))
            learn(bias, steps[2], error.mean(axis=0))
    return Model((table @ (softmax[:, 1] - softmax[:, 0])), float(bias[1] - bias[0]))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Every input row as ``row``, with ``score``: the probability that its text is toxic.

    The whole text is read.  Null and empty texts get the score of an average passage.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pull, bias = shared.value
        known: dict[str, float] = {}
        for batch in batches:
            result: list[float] = []
            for first in range(0, len(batch), TOGETHER):
                texts = [words_of(t) for t in batch.iloc[first:first + TOGETHER]]
                if len(known) > REMEMBERED:
                    known = {}
                new = list(set().union(*texts).difference(known))
                known.update(zip(new, word_scores(new, pull).tolist()))
                result += [strongest(np.fromiter(map(known.__getitem__, words), float, len(words)))[1] for words in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(result, dtype=float) + bias, -30, 30))))

    return documents.select(F.struct("*").alias("row"), F.pandas_udf(run, "double")("text").alias("score"))


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on ``documents`` that ``labels`` marks as ``toxic`` 0 or 1.

    At most ``sample`` of them are brought to the driver, chosen by a hash of ``doc_id``.
    Rows without a label, an id or one of the two values take no part.
    """
    marked = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("is_toxic"))
    chosen = marked.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "is_toxic").limit(sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "is_toxic", "text")
    return train((r["text"], r["is_toxic"]) for r in rows.select("text", "is_toxic").toLocalIterator())
