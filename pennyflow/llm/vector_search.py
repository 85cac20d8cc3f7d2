"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, and each half has its own codebook.  A pair of codewords
is a cell, so a few dozen codewords give thousands of cells.  A query visits cells in the
order of the summed distances of its halves to the two codewords, until the cells visited
hold a given share of all vectors.  Their vectors are then compared exactly.

Equal vectors are stored and searched once, with the smallest of their ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.llm.common import checkpointed, partitions

#: Codewords of each half, and the most vectors that the codebooks are fitted on.
CODEWORDS, SAMPLE = 64, 20_000
#: Share of all vectors that a query is compared with, and the least number of them.
SHARE, LEAST = 0.4, 2_000
#: Vectors and queries that a task holds at once, and queries that it compares together.
VECTORS, QUERIES, TOGETHER = 16_384, 8_192, 256


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``points`` by k-means; the same points give the same centres."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        own = nearest_codeword(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, points[:, i], len(centres)) for i in range(points.shape[1])], axis=1)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest_codeword(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def cells_by_distance(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells in the order of summed distance until they hold ``wanted`` vectors; empty ones are left out.

    ``first`` and ``second`` are a query's distances to the codewords of each half.  From
    sorted distances, the next pair always borders on one that was taken, so a heap of
    bordering pairs is enough.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, found, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if sizes[cell]:
            found.append(cell)
            held += sizes[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors that can be searched.

    Left out are null and zero vectors, those with a null, infinite or NaN component, rows
    without an id, and vectors of another length than most.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    rows = rows.where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
                      & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length["n"] if length else 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def closest(here: pd.DataFrame, there: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` stored vectors of ``here`` that are nearest to each query of ``there``.

    A query's ``cells`` are compared by a matrix product.  Its rounding can swap close
    neighbours, so distances are computed exactly for all that may be among the nearest.
    """
    here = here.sort_values("cell", kind="stable")
    x, ids = _matrix(here["embedding"]), here["ids"].to_numpy()
    first, lengths = here["ids"].str[0].to_numpy(), (x ** 2).sum(axis=1)
    cells, starts = np.unique(here["cell"], return_index=True)
    found = []
    for at in range(0, len(there), TOGETHER):
        some = there.iloc[at:at + TOGETHER]
        q = _matrix(some["embedding"])
        asked = np.stack([np.isin(cells, c) for c in some["cells"]])
        far = np.full((len(q), len(x)), np.inf)
        for asks, start, end in zip(asked.T, starts, [*starts[1:], len(x)]):
            far[asks, start:end] = lengths[start:end] - 2 * q[asks] @ x[start:end].T
        rounding = 1e-9 * (lengths.max() + (q ** 2).sum(axis=1))
        last = min(k, len(x)) - 1
        limits = np.partition(far, last, axis=1)[:, last] + rounding
        for query, vector, row, limit in zip(some["asker"], q, far, limits):
            near = np.flatnonzero(~(row > limit))
            exact = np.sqrt(((x[near] - vector) ** 2).sum(axis=1))
            found += [(query, exact[i], ids[near[i]]) for i in np.lexsort((first[near], exact))[:k]]
    return pd.DataFrame(found, columns=["asker", "score", "ids"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``; queries are rows of ``vectors``, and a
    query doesn't find itself.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (the distance); ties go to the smaller id.  See :func:`usable` for the rows
    that take no part.  Repeated rows count once.  With fewer than ``k`` others, all are
    returned.
    """
    spark = vectors.sparkSession
    by_value = Window.partitionBy("embedding").orderBy("vec_id")
    # Only the k + 1 smallest ids of equal vectors can be among a query's results.
    ids = (usable(vectors).distinct().withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= k + 1))
    stored = checkpointed(ids.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = checkpointed(usable(queries).distinct())

    sample = _matrix(stored.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE).toPandas()["embedding"])
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    half = sample.shape[1] // 2
    books = codebook(sample[:, :half], CODEWORDS), codebook(sample[:, half:], CODEWORDS)
    width = len(books[1])

    def cell_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = _matrix(batch)
            yield pd.Series(nearest_codeword(x[:, :half], books[0]) * width + nearest_codeword(x[:, half:], books[1]))

    entries = checkpointed(stored.withColumn("cell", F.pandas_udf(cell_of, "int")("embedding")))
    sizes = np.zeros(len(books[0]) * width, dtype=np.int64)
    for cell, count in entries.groupBy("cell").count().collect():
        sizes[cell] = count
    wanted = max(LEAST, int(share * sizes.sum()))

    # Cells lie side by side on a line that is cut into even blocks.  A cell that reaches into
    # several blocks is dealt out among them.
    block = int(min(VECTORS, max(256, sizes.sum() // partitions(vectors))))
    ends = np.cumsum(sizes)
    first_block = (ends - sizes) // block
    spread = np.maximum(ends - 1, 0) // block - first_block + 1

    @F.pandas_udf("long")
    def block_of(cell: pd.Series, draw: pd.Series) -> pd.Series:
        return pd.Series(first_block[cell] + draw.to_numpy() % spread[cell])

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asker, vector in zip(batch["asker"], batch["embedding"]):
                x = np.array(vector, dtype=np.float64)
                cells = np.array(cells_by_distance(((x[:half] - books[0]) ** 2).sum(axis=1),
                                                   ((x[half:] - books[1]) ** 2).sum(axis=1), sizes, wanted))
                cells = np.sort(cells)
                many = spread[cells]
                blocks = np.repeat(first_block[cells] - np.cumsum(many) + many, many) + np.arange(many.sum())
                visited, starts = np.unique(blocks, return_index=True)
                yield pd.DataFrame({"asker": asker, "embedding": [vector] * len(visited), "block": visited,
                                    "cells": np.split(np.repeat(cells, many), starts[1:])})

    vector_type = stored.schema["embedding"].dataType.simpleString()
    askers = checkpointed(asked.groupBy("embedding").agg(F.min("vec_id").alias("asker"))
                          .repartition(partitions(vectors), "asker"))
    # Many queries are cut into parts too; every part meets each block that it visits.
    parts = max(1, -(-askers.count() // QUERIES))
    probes = (askers.mapInPandas(probe, f"asker long, embedding {vector_type}, block long, cells array<int>")
              .withColumn("part", F.pmod(F.xxhash64("asker"), F.lit(parts))))
    blocks = (entries.withColumn("block", block_of("cell", F.xxhash64("embedding")))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))

    def compare(_, here: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        return closest(here, there, k + 1) if len(here) and len(there) else pd.DataFrame(columns=["asker", "score", "ids"])

    pairs = (blocks.groupBy("block", "part").cogroup(probes.groupBy("block", "part"))
             .applyInPandas(compare, "asker long, score double, ids array<long>"))
    best = Window.partitionBy("asker").orderBy("score", "vec_id")
    found = (pairs.select("asker", "score", F.explode("ids").alias("vec_id"))
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1))
    ranks = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (asked.join(askers, "embedding").select(F.col("vec_id").alias("query_id"), "asker")
            .join(found, "asker").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
