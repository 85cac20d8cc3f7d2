"""Removing passages of words that stand earlier in the corpus.

A passage is repeated if the same ``length`` words also start in a document with a smaller
id, or earlier in the same document.  Repeats are found by doubling: windows of a few words
come first, and only where two of them are repeated is the window of twice that length
looked at, until ``length`` is reached or no candidate is left.  Longer windows would change
nothing: all that they cover, repeated windows of ``length`` cover too.

At each length a group of documents sends every different window once, as a hash, to the
task that owns the hash, and gets back one bit for each: whether another group has it too,
or, at the last length, whether a smaller document has it.  A window that a third of all
documents share is one hash from each group.  Texts are shuffled once and read from that
shuffle at each length.  Windows are told apart by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyflow.llm.common import partitions

#: Words of a window in a repeated passage.
LENGTH = 20
#: Fewest words of the windows that doubling starts from.
SHORTEST = 4
#: Bytes of text in a group, on average.
GROUP = 24 << 20
#: Bytes of a text that are split into words at a time.
PART = 1 << 20

MESSAGE = "owner int, sender int, hashes binary, docs binary, state binary"
REPLY = "bucket int, owner int, bits binary, state binary"
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_FACTOR, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def lengths(length: int) -> list[int]:
    """Window lengths from the shortest to ``length``, each at most twice the one before."""
    found = [length]
    while found[0] >= 2 * SHORTEST:
        found.insert(0, -(-found[0] // 2))
    return found


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, as UTF-8, in lists of a bounded size."""
    data = (text or "").encode("utf-8", "surrogatepass")
    start = 0
    while start < len(data):
        space = _SPACE.search(data, start + PART)
        end = space.start() if space else len(data)
        yield data[start:end].split()
        start = end


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of windows that consist of two parts each."""
    mixed = (first * _FACTOR) ^ (second + _OTHER)
    mixed = (mixed ^ mixed >> np.uint64(31)) * _OTHER
    return mixed ^ mixed >> np.uint64(29)


class Group:
    """The words of some documents, numbered through in order of document id."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.rows = rows.sort_values("doc", kind="stable")
        codes, self.sizes = [np.zeros(0, np.uint64)], []
        for text in self.rows["text"]:
            parts = [pd.util.hash_array(np.array(words, object), categorize=False) for words in words_of(text) if words]
            codes += parts
            self.sizes.append(sum(map(len, parts)))
        self.codes = np.concatenate(codes)
        sizes = np.array(self.sizes, np.int64)
        self.start = np.arange(len(self.codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.room = np.repeat(sizes, sizes) - self.start
        self.doc = np.repeat(self.rows["doc"].to_numpy(np.int64), sizes)

    def hashes(self, length: int, at: np.ndarray) -> np.ndarray:
        """Hashes of the windows of ``length`` words that start ``at`` some words."""
        steps = lengths(length)
        whole = self.codes
        for i in range(1, steps[0]):
            whole = _joined(whole[:-1], self.codes[i:]) if len(whole) > 1 else whole[:0]
        for shorter, longer in zip(steps, steps[1:]):
            whole = _joined(whole[:max(0, len(whole) + shorter - longer)], whole[longer - shorter:])
        return whole[at]

    def candidates(self, shorter: int, length: int, repeated: np.ndarray) -> np.ndarray:
        """Where windows of ``length`` words start that begin and end with a repeated shorter one."""
        at = repeated[self.room[repeated] >= length]
        known = np.zeros(len(self.codes) + 1, bool)
        known[repeated] = True
        return at[known[at + length - shorter]]


def ask(sender: int, group: Group, length: int, at: np.ndarray, last: bool, owners: int) -> pd.DataFrame:
    """What a group sends about its windows that start ``at`` some words: :data:`MESSAGE` rows."""
    hashes, first = np.unique(group.hashes(length, at), return_index=True)
    owner = (hashes >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)
    ends = np.searchsorted(owner, np.arange(owners + 1))
    sent = hashes.astype("<u8") if last else (hashes & np.uint64(0xFFFFFFFF)).astype("<u4")
    docs = group.doc[at[first]] if last else np.zeros(0, np.int64)
    rows = [(o, sender, sent[a:b].tobytes(), docs[a:b].tobytes(), None)
            for o, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
    marks = np.zeros(len(group.codes), bool)
    marks[at] = True
    rows.append((sender, sender, b"", b"", np.packbits(marks).tobytes()))
    return pd.DataFrame(rows, columns=["owner", "sender", "hashes", "docs", "state"])


def answer(messages: pd.DataFrame, last: bool) -> pd.DataFrame:
    """One bit for each hash that a task was sent, and every group's own notes: :data:`REPLY` rows."""
    sent = [np.frombuffer(h, "<u8" if last else "<u4") for h in messages["hashes"]]
    _, which = np.unique(np.concatenate(sent), return_inverse=True)
    if last:
        docs = np.frombuffer(b"".join(messages["docs"]), "<i8")
        first = np.full(int(which.max(initial=-1)) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, which, docs)
        found = docs > first[which]
    else:
        found = np.bincount(which)[which] > 1 if len(which) else np.zeros(0, bool)
    ends = np.cumsum([len(s) for s in sent])
    bits = [np.packbits(f).tobytes() if len(f) else None for f in np.split(found, ends[:-1])]
    return pd.DataFrame({"bucket": messages["sender"], "owner": messages["owner"], "bits": bits, "state": messages["state"]})


def told(group: Group, length: int, last: bool, owners: int, replies: pd.DataFrame) -> np.ndarray:
    """Starts of the group's windows of ``length`` words that are repeated, from the replies.

    At the last length only those that are not the first of their kind count.
    """
    notes = replies["state"].dropna().iloc[0]
    at = np.flatnonzero(np.unpackbits(np.frombuffer(notes, np.uint8), count=len(group.codes)))
    every = group.hashes(length, at)
    hashes, which, count = np.unique(every, return_inverse=True, return_counts=True)
    owner = (hashes >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)
    sizes = np.bincount(owner.astype(np.int64), minlength=owners)
    bits = dict(zip(replies["owner"][replies["bits"].notna()], replies["bits"].dropna()))
    elsewhere = np.concatenate([np.zeros(0, bool), *[
        np.unpackbits(np.frombuffer(bits[o], np.uint8), count=sizes[o]).astype(bool) for o in np.flatnonzero(sizes)]])
    if not last:
        return at[elsewhere[which] | (count[which] > 1)]
    order = np.lexsort((group.start[at], group.doc[at], which))
    first = order[np.cumsum(count) - count][which]
    later = (group.doc[at] > group.doc[at[first]]) | (group.start[at] > group.start[at[first]])
    return at[elsewhere[which] | later]


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` words the windows of ``length`` words from ``starts`` cover."""
    edges = np.zeros(size + 1, np.int64)
    edges[starts] = 1
    edges[starts + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(documents: DataFrame, length: int = LENGTH, buckets: int | None = None) -> DataFrame:
    """Texts without the words of passages that stand earlier in the corpus.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    for each of its rows: ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining
    words, joined by a space).  Words are separated by ASCII white space and compared as they
    are.  What is removed is judged on the input: a passage goes even if the earlier one is
    removed too.  A null text has no words.  Rows with one ``doc_id`` count as one document
    whose passages may start at the same place, so equal rows don't remove each other; rows
    without a ``doc_id`` count as one document after all others.  ``buckets`` is the number
    of groups that documents are dealt to, by default one for each :data:`GROUP` bytes.
    """
    if length < 1:
        raise ValueError("a window has at least one word")
    if buckets is None:
        size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(partitions(documents), -(-size // GROUP))
    steps = lengths(length)
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    placed = documents.select("doc_id", doc.alias("doc"), "text",
                              F.pmod(F.xxhash64(doc), F.lit(buckets)).cast("int").alias("bucket"))

    def begin(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        group = Group(rows)
        return ask(key[0], group, steps[0], np.flatnonzero(group.room >= steps[0]), len(steps) == 1, buckets)

    def extend(shorter: int, longer: int):
        def run(key: tuple, rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
            group = Group(rows)
            at = group.candidates(shorter, longer, told(group, shorter, False, buckets, replies))
            return ask(key[0], group, longer, at, longer == length, buckets)
        return run

    def answered(messages: DataFrame, last: bool) -> DataFrame:
        return messages.groupBy("owner").applyInPandas(lambda group: answer(group, last), REPLY)

    def cut(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        group = Group(rows)
        gone = covered(told(group, length, True, buckets, replies), length, len(group.codes))
        ends, result = np.cumsum(group.sizes), []
        for doc_id, text, size, end in zip(group.rows["doc_id"], group.rows["text"], group.sizes, ends):
            words = [w for part in words_of(text) for w in part]
            kept = b" ".join(compress(words, ~gone[end - size:end]))
            result.append((doc_id, size, size - int((~gone[end - size:end]).sum()), kept.decode("utf-8", "replace")))
        return pd.DataFrame(result, columns=["doc_id", "n_words", "n_removed", "kept"]).astype({"doc_id": "Int64"})

    replies = answered(placed.groupBy("bucket").applyInPandas(begin, MESSAGE), len(steps) == 1)
    for shorter, longer in zip(steps, steps[1:]):
        messages = placed.groupBy("bucket").cogroup(replies.groupBy("bucket")).applyInPandas(extend(shorter, longer), MESSAGE)
        replies = answered(messages, longer == length)
    return (placed.groupBy("bucket").cogroup(replies.groupBy("bucket"))
            .applyInPandas(cut, "doc_id long, n_words long, n_removed long, kept string"))
