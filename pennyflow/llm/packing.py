"""Packing documents into sequences of a fixed number of tokens.

Best fit in bulk: pieces are ranked within their length, and lengths are taken from the
longest down.  In each step all pieces of one length go to the sequences with the
smallest gap that still holds them, in order of rank; gaps are updated, and what is left
goes to the next larger gap or opens new sequences.  Pieces of one length and sequences
with one gap are interchangeable, so the sweep works on counts: at most one count for
each length up to the capacity, whatever the number of documents.  Ranking and placing
the pieces themselves is spread over the cluster.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.llm.common import checkpointed, partitions

CAPACITY = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of each id in a byte-level BPE file of ``tokenizers``."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    tokens = {i: bytes(byte[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in special}
    return [token for _, token in sorted((tokens | special).items())]


def load_encoder(path: str, special: bool = True):
    """A function from a text to its token ids, for a byte-level BPE file of ``tokenizers``.

    ``tiktoken`` runs the file's vocabulary several times faster, with the same ids.  It
    refuses texts with very long runs of white space; ``tokenizers`` itself takes those.
    With ``special``, names of special tokens in a text stand for these tokens.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        names = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
    ranks = {token: i for i, token in enumerate(byte_level_tokens(path)) if i not in names.values()}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=names)
    allowed = set(names) if special else set()

    @cache
    def slower() -> Tokenizer:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = not special
        return tokenizer

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special=allowed, disallowed_special=())
        except ValueError:
            return slower().encode(text, add_special_tokens=False).ids

    return encode


def tokenized_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token counts of the pieces that documents are cut into.

    A document is its text's ids and a closing 0 (a null or empty text: only the 0).
    One that is longer than ``capacity`` is cut so that every piece but the first is full.
    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers).  ``tokenizer`` is a file that every executor can read.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*(encode(text) if text else ()), 0], "<u4")
                first = (len(ids) - 1) % capacity + 1
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            pieces = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pieces.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces of each length go: (length, first rank, first sequence, pieces a sequence, offset).

    A row holds from its first rank up to the next row's of the same length.
    """
    gaps: list[int] = []
    stock: dict[int, list[tuple[int, int]]] = {}
    rows, opened = [], 0

    def keep(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in stock:
                insort(gaps, gap)
            stock.setdefault(gap, []).append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                gap, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            else:
                gap = gaps[at]
                first, many = stock[gap].pop()
                if not stock[gap]:
                    del stock[gap], gaps[at]
            each = gap // length
            used = min(many, -(-left // each))
            placed = min(left, used * each)
            whole, part = divmod(placed, each)
            rows.append((length, rank, first, each, capacity - gap))
            keep(gap, first + used, many - used)
            keep(gap - each * length, first, whole)
            keep(gap - part * length, first + whole, used - whole)
            rank, left = rank + placed, left - placed
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` with a ``length`` from 1 to ``capacity``.

    Other columns are kept.  ``pieces`` should be cheap to read again; its order, and that
    of equal rows, doesn't matter for the number of sequences.
    """
    share = F.pmod(F.xxhash64(*pieces.columns), F.lit(partitions(pieces)))
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").alias("size"), share.alias("share"))
    counts = checkpointed(rows.groupBy("size", "share").count())
    steps = plan({r[0]: r[1] for r in counts.groupBy("size").agg(F.sum("count")).collect()}, capacity)
    before = Window.partitionBy("size").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("size", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("size", "share").orderBy(*[F.col("row")[c] for c in pieces.columns])
    ranked = (rows.withColumn("within", F.row_number().over(order) - 1).join(starts, ["size", "share"])
              .select("row", "size", (F.col("within") + F.col("before")).alias("rank")))
    steps = np.array(sorted(steps), dtype=np.int64).reshape(-1, 5)
    keys = steps[:, 0] << 48 | steps[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, rank = size.to_numpy(np.int64), rank.to_numpy(np.int64)
        step = steps[np.searchsorted(keys, size << 48 | rank, "right") - 1]
        sequence, place = np.divmod(rank - step[:, 1], step[:, 3])
        return pd.DataFrame({"sequence_id": step[:, 2] + sequence, "offset": step[:, 4] + place * size})

    return ranked.withColumn("at", placed("size", "rank")).select("row.*", "at.*")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack whole documents; see :func:`tokenized_pieces` and :func:`pack`.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.  An empty table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(checkpointed(tokenized_pieces(documents, tokenizer, capacity)), capacity)
