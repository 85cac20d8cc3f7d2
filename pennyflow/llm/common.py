"""Helpers that the corpus operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyflow.session import checkpoint_root

#: One word: characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def partitions(df: DataFrame) -> int:
    """Number of shuffle partitions the session plans with."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def count_bits(hashes: np.ndarray) -> np.ndarray:
    """How many rows of ``hashes`` (bytes) have each bit set.

    Eight columns are added at once as one number, over so few rows that none overflows.
    """
    bits = np.unpackbits(hashes, axis=1)
    sums = np.add.reduceat(bits.view(np.uint64), np.arange(0, len(bits), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, bits.shape[1]).sum(axis=0, dtype=np.int64)


def word_count(text) -> F.Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b`` (one sortable type), in any direction and
    possibly repeated; nulls and self-links are ignored.  Returns ``node`` and
    ``component`` for every node with a link, the smallest node of a component
    included.

    Alternates two steps until nothing changes: every node's larger neighbours are
    hung on its smallest neighbour, then every node's smaller ones are.  Each step
    costs time in proportion to the links, and the number of rounds grows with the
    logarithm of a component's size.  A hub's links are never gathered: only its
    smallest neighbour is aggregated, before the shuffle.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = checkpointed(links.distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("top"))
        large = (both.where("b > a").join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("top").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("top"))
        small = (large.join(smallest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("top").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("top").alias("b")))).alias("link"))
                 .select("link.*").where("a <> b").distinct())
        links = checkpointed(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    tops = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(tops.withColumn("component", F.col("node"))))
