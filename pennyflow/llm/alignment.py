"""Aligning the tokens that two tokenizers make of the same texts.

Tokens of both cover the same bytes.  Where a token of each ends at one byte, the text can
be cut without splitting a token: between two such cuts lies a group.  Groups are found by
pointer jumping.  Every token points to the farthest token of the other side that overlaps
it, and then, again and again, to what the token it points to points to.  After as many
steps as the logarithm of the longest chain, all tokens of a group point to its last one.

The last tokens of a group end together and are linked.  How often an id pair is linked in
the whole corpus tells how well the ids match.  Of two tokens that end together, one ends
with all bytes of the other, so there are at most as many different pairs as the tokens of
both vocabularies have bytes.  That bounds the table of pair counts, whatever the corpus:
it is small enough to be sent to every task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyflow.llm.common import checkpointed
from pennyflow.llm.packing import byte_level_tokens, load_encoder

#: Tokens that are aligned together; a longer text is aligned alone.
PART = 1 << 20

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def overlap_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token of each group on both sides, for tokens that end at these bytes.

    Both sides are in order, leave no gaps and end at the same byte.
    """
    size = len(a_ends)
    at = np.searchsorted(a_ends, b_ends)
    points = np.concatenate([size + np.searchsorted(b_ends, a_ends),
                             np.where(a_ends[at] == b_ends, size + np.arange(len(b_ends)), at)])
    while True:
        further = points[points]
        if (further == points).all():
            break
        points = further
    last = np.ones(size, bool)
    last[:-1] = points[1:size] != points[:size - 1]
    return np.flatnonzero(last), points[:size][last] - size


class Texts:
    """Writes ids and a separator after each as text."""

    def __init__(self, size: int) -> None:
        names = [str(i).encode() for i in range(size)]
        self.width = len(names[-1]) + 1
        self.bytes = np.array(names, f"S{self.width}").view(np.uint8).reshape(size, self.width)
        self.size = np.array([len(n) for n in names])

    def write(self, ids: np.ndarray, separators: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The text and where each id's part of it ends."""
        text, size = self.bytes[ids], self.size[ids]
        text[np.arange(len(ids)), size] = separators
        return text[np.arange(self.width) <= size[:, None]].tobytes(), np.cumsum(size + 1)


def described(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, texts: Texts) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3;`` and where each group's part ends."""
    a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = a
    ids[np.arange(len(b)) + np.repeat(a_last + 1, b_sizes)] = b
    marks[a_last + b_last + 1 - b_sizes] = ord("|")
    marks[a_last + b_last + 1] = ord(";")
    text, ends = texts.write(ids, marks)
    return text, ends[a_last + b_last + 1]


def _piece_bytes(model) -> list[bytes]:
    """The bytes that each id of a sentencepiece model stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def align(documents: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """Groups of aligned tokens of every document.

    ``bytes_file`` is a byte-level BPE of ``tokenizers`` (side a) and ``pieces_file`` a
    ``sentencepiece`` model that puts a space before each text (side b; side a gets that
    space too); every executor can read both.  Special tokens in a text are plain text.

    Returns one row for each row of ``documents``, of which only ``doc_id`` and ``text``
    are read: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``) and ``links``: for each group the id pair
    that ends it, as an unsigned number, a's id times b's vocabulary plus b's id.  A text
    that is null, empty or changed by a tokenizer has no tokens and an empty ``groups``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import sentencepiece
        encode, model = load_encoder(bytes_file, special=False), sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        a_bytes, b_bytes = byte_level_tokens(bytes_file), _piece_bytes(model)
        a_size, b_size = (np.array([len(t) for t in side]) for side in (a_bytes, b_bytes))
        texts, pair = Texts(max(len(a_bytes), len(b_bytes))), pair_type(len(a_bytes), len(b_bytes))
        none = np.zeros(0, np.int64)

        def tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
            if not text:
                return none, none
            a, b, data = encode(" " + text), model.encode(text), (" " + text).encode("utf-8", "surrogatepass")
            same = b"".join(map(a_bytes.__getitem__, a)) == data == b"".join(map(b_bytes.__getitem__, b))
            return (np.array(a, np.int64), np.array(b, np.int64)) if same else (none, none)

        def result(docs: list, found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
            a, b = (np.concatenate([none, *side]) for side in zip(*found))
            n_a, n_b = (np.array([len(s) for s in side]) for side in zip(*found))
            a_last, b_last = overlap_groups(np.cumsum(a_size[a]), np.cumsum(b_size[b])) if len(a) else (none, none)
            text, ends = described(a, b, a_last, b_last, texts) if len(a) else (b"", none)
            links = (a[a_last] * len(b_bytes) + b[b_last]).astype(pair)
            upto = np.searchsorted(a_last, np.cumsum(n_a))
            places = np.append(0, ends)[np.append(0, upto)]
            rows = pd.DataFrame({"doc_id": docs, "n_a": n_a, "n_b": n_b, "n_groups": np.diff(upto, prepend=0)})
            rows["groups"] = [text[i:max(i, j - 1)].decode() for i, j in zip(places, places[1:])]
            rows["links"] = [part.tobytes() for part in np.split(links, upto[:-1])]
            return rows.astype({"doc_id": "Int64"})

        for batch in batches:
            docs, found, size = [], [], 0
            for doc, text in zip(batch["doc_id"], batch["text"]):
                docs.append(doc)
                found.append(tokens(text))
                size += len(found[-1][0]) + len(found[-1][1])
                if size >= PART:
                    yield result(docs, found)
                    docs, found, size = [], [], 0
            if docs:
                yield result(docs, found)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, ALIGNED)


def pair_type(a_size: int, b_size: int) -> np.dtype:
    """The number type that holds any id pair of two vocabularies of these sizes."""
    return np.min_scalar_type(a_size * b_size).newbyteorder("<")


def pair_counts(links: DataFrame, pair: np.dtype) -> DataFrame:
    """How often each id pair occurs in the binary column ``links``: ``pair`` and ``count``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            found, often = np.unique(np.frombuffer(b"".join(batch["links"]), pair).astype(np.int64), return_counts=True)
            every, which = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            summed = np.zeros(len(every), np.int64)
            np.add.at(summed, which, np.concatenate([counts, often]))
            pairs, counts = every, summed
        yield pd.DataFrame({"pair": pairs, "count": counts})

    return links.select("links").mapInPandas(run, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))


def rate_links(aligned: DataFrame, a_size: int, b_size: int) -> DataFrame:
    """Adds to the rows of :func:`align` how common their links are in all of them.

    ``n_best`` is the number of links whose id pair is the most frequent (or as frequent as
    it) of all with that id of side b, ``count_sum`` the sum of the links' pair counts.
    ``aligned`` should be cheap to read again.  The sizes are those of the vocabularies.
    """
    pair = pair_type(a_size, b_size)
    table = pair_counts(aligned, pair).orderBy("pair").toPandas()
    pairs, counts = table["pair"].to_numpy(np.int64), table["count"].to_numpy(np.int64)
    highest = np.zeros(b_size, np.int64)
    np.maximum.at(highest, pairs % b_size, counts)
    best = counts == highest[pairs % b_size]

    @F.pandas_udf("n_best long, count_sum long")
    def rated(links: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(pairs, np.frombuffer(b"".join(links), pair).astype(np.int64))
        ends = np.append(0, np.cumsum(links.str.len().to_numpy(np.int64) // pair.itemsize))
        sums = [np.append(0, np.cumsum(values[at]))[ends] for values in (best, counts)]
        return pd.DataFrame({"n_best": np.diff(sums[0]), "count_sum": np.diff(sums[1])})

    return aligned.withColumn("rated", rated("links")).select("*", "rated.*").drop("rated")


def compare_tokenizers(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in every document, in numbers.

    Aligns ``byte_bpe_50k.json`` (a) with ``piece_bpe_32k.model`` (b) from ``folder``, which
    defaults to the one that the environment variable TOKENIZER_DIR names.  Returns the
    columns of :func:`align` and :func:`rate_links` but ``links``, with the SHA-256 of
    ``groups`` (empty without tokens) in place of the long texts.
    """
    import sentencepiece
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    sizes = len(byte_level_tokens(files[0])), sentencepiece.SentencePieceProcessor(model_file=files[1]).get_piece_size()
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return rate_links(checkpointed(align(documents, *files).select("doc_id", "n_a", "n_b", "n_groups", "links", digest)), *sizes).drop("links")
