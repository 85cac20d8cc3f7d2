"""Removing passages that an earlier document already has.

A passage is repeated if its ``LENGTH`` bytes also stand in a document with a smaller id.
Comparing every position of every text would move many times the input, so texts are
compared around anchors: of the short strings inside any passage, the one with the smallest
hash.  Equal passages have equal anchors at the same place.

1. Every anchor is sent, as hashes of its string and of its surroundings (all passages
   that hold it), to the task that owns the string.
2. Surroundings that an earlier document has in full are repeated as a whole.  Where the
   string is shared but the surroundings differ, their bytes are asked for.
3. Those are put in order by a suffix sort.  Prefix hashes and binary search give the
   common extension of two suffixes, so a comparison in the mergesort takes a few steps
   whatever the length.  Neighbours with a long enough extension on both sides share a
   passage, and their bytes are compared to rule out a collision of hashes.
   A string with very many surroundings would be too much for one task.  The passages
   that hold it are dealt out by their own hashes instead, and of each passage a task
   sends only the smallest document that it knows.
4. Each document collects what was found around its anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyflow.llm.common import checkpointed, partitions

#: Bytes of a passage, and of the string that anchors it.
LENGTH, GRAM = 50, 20
#: Most bytes before an anchor in a passage that holds it, and bytes of the surroundings.
BEFORE = LENGTH - GRAM
AROUND = BEFORE + LENGTH
#: Most different surroundings of one string that are put in order by one task.
FREQUENT = 50_000
#: Bytes of a text that are looked at together.
PART = 1 << 20
#: Bytes of text in one group of documents, on average.
GROUP = 32 << 20

HIT = np.dtype([("doc", "<i8"), ("around", "<u8"), ("low", "i1"), ("high", "i1")])
ASKED = np.dtype([("gram", "<u8"), ("doc", "<i8"), ("around", "<u8"), ("left", "u1"), ("right", "u1"), ("text", "u1", AROUND)])
PASSAGE = np.dtype([("hash", "<u8"), ("check", "<u8"), ("doc", "<i8"), ("around", "<u8"), ("left", "u1")])

_random = np.random.default_rng(20240229)
#: A random number for every byte value and for the end of a text, and two odd multipliers with their inverses.
CODES = _random.integers(0, 1 << 63, 257, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base % (1 << 64), np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hashes:
    """Polynomial hashes of any part of a text, from sums over its beginnings."""

    def __init__(self, base: int) -> None:
        size = PART + 4 * AROUND
        self.up, self.down = _powers(base, size), _powers(pow(base, -1, 1 << 64), size)

    def sums(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.up[:len(codes)])])

    def parts(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((sums[end] - sums[start]) * self.down[start])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Anchors:
    """Finds the anchors of texts."""

    def __init__(self) -> None:
        self.gram, self.whole = Hashes(BASES[0]), Hashes(BASES[1])

    def of(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions, string hashes and surroundings' hashes of the anchors of a text's bytes."""
        found = [self._part(text, start) for start in range(0, len(text), PART) if len(text) >= LENGTH]
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64), *[np.empty(0, np.uint64)] * 2)

    def _part(self, text: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        low, high = max(0, start - 2 * LENGTH), min(len(text), start + PART + 2 * LENGTH)
        codes = CODES[text[low:high]]
        sums, size = self.gram.sums(codes), high - low
        at = np.arange(size - GRAM + 1)
        grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * self.gram.down[:len(at)])
        # An anchor is the smallest of some passage: the largest of the minima around it is itself.
        edge = np.zeros(BEFORE, np.uint64)
        highest = ~_smallest(~np.concatenate([edge, _smallest(grams, BEFORE + 1), edge]), BEFORE + 1)
        at = at[(highest == grams) & (at + low >= start) & (at + low < start + PART)]
        left, right = np.maximum(at - BEFORE, 0), np.minimum(at + LENGTH, size)
        whole = self.whole.parts(self.whole.sums(codes), left, right)
        return at + low, grams[at], _mixed(whole + (at - left).astype(np.uint64))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _dealt(records: np.ndarray, to: np.ndarray, count: int) -> Iterator[tuple[int, bytes]]:
    """Splits ``records`` by their owner: (owner, records as bytes)."""
    order = np.argsort(to, kind="stable")
    ends = np.searchsorted(to[order], np.arange(count + 1))
    for owner in np.flatnonzero(np.diff(ends)):
        yield int(owner), records[order[ends[owner]:ends[owner + 1]]].tobytes()


def _first_of_runs(*keys: np.ndarray) -> np.ndarray:
    """Where a sorted row differs from the one before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return new


def compare_surroundings(gram: np.ndarray, around: np.ndarray, doc: np.ndarray, frequent: int = FREQUENT) -> np.ndarray:
    """What is known from hashes alone, as :data:`HIT` rows.

    Surroundings that a smaller document has too are repeated in full.  Of each of the
    others that share their string with other surroundings, the first document gets a row
    with an empty range: its bytes are needed.  The range starts at 1 if the string has more
    than ``frequent`` surroundings, else at 0.
    """
    order = np.lexsort((doc, around, gram))
    gram, around, doc = gram[order], around[order], doc[order]
    grams, wholes = _first_of_runs(gram), _first_of_runs(gram, around)
    first = doc[np.flatnonzero(wholes)][np.cumsum(wholes) - 1]
    kinds = np.add.reduceat(wholes.astype(np.int64), np.flatnonzero(grams))[np.cumsum(grams) - 1]
    repeated, asked = doc > first, wholes & (kinds > 1)
    rows = np.zeros(int((repeated | asked).sum()), HIT)
    kept = repeated | asked
    rows["doc"], rows["around"] = doc[kept], around[kept]
    rows["low"], rows["high"] = np.where(repeated, -BEFORE, kinds > frequent)[kept], np.where(repeated, LENGTH, 0)[kept]
    return rows[_first_of_runs(rows["doc"], rows["around"], rows["low"])] if len(rows) else rows


class Suffixes:
    """Fixed-length suffixes that are compared by the hashes of their beginnings."""

    def __init__(self, text: np.ndarray) -> None:
        self.text = text
        self.sums = np.zeros((len(text), text.shape[1] + 1), np.uint64)
        np.cumsum(CODES[text] * _powers(BASES[0], text.shape[1]), axis=1, out=self.sums[:, 1:])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal first bytes of suffixes ``a`` and ``b``, by binary search."""
        size = self.text.shape[1]
        same, step = np.zeros(len(a), np.int64), 1 << size.bit_length() - 1
        while step:
            tried = np.minimum(same + step, size)
            same = np.where(self.sums[a, tried] == self.sums[b, tried], tried, same)
            step >>= 1
        return same

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before ``b``; equal ones are in order of number."""
        same = self.common(a, b)
        at = np.minimum(same, self.text.shape[1] - 1)
        return np.where(same == self.text.shape[1], a < b, self.text[a, at] < self.text[b, at])

    def order(self, group: np.ndarray) -> np.ndarray:
        """Order of the suffixes within each ``group`` (sorted numbers), by mergesort.

        Runs are merged two by two, all at once: an element moves up by as many places as
        elements of the other run come before it, which binary search finds.
        """
        starts = np.flatnonzero(_first_of_runs(group))
        start = starts[np.cumsum(_first_of_runs(group)) - 1] if len(group) else starts
        end = np.append(starts[1:], len(group))[np.cumsum(_first_of_runs(group)) - 1] if len(group) else starts
        order, width = np.arange(len(group)), 1
        active = np.flatnonzero(end - start > 1)
        while len(active):
            first, last = start[active], end[active]
            own = (active - first) // width
            other = first + (own ^ 1) * width
            low, high = np.minimum(other, last), np.minimum(other + width, last)
            begin, size = low.copy(), order[active]
            while (open_ := low < high).any():
                middle = (low + high) // 2
                less = open_ & self.before(order[np.minimum(middle, last - 1)], size)
                low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
            place = first + (own & ~1) * width + (active - first - own * width) + (low - begin)
            merged = order.copy()
            merged[place] = size
            order, width = merged, width * 2
            active = active[end[active] - start[active] > width]
        return order


def shared_passages(asked: np.ndarray) -> np.ndarray:
    """:data:`HIT` rows for the :data:`ASKED` surroundings that partly stand in a smaller document."""
    asked = asked[np.argsort(asked["gram"], kind="stable")]
    text = asked["text"]
    suffixes = Suffixes(np.ascontiguousarray(text[:, BEFORE:]))
    order = suffixes.order(asked["gram"])
    asked, text, group = asked[order], text[order], asked["gram"][order]
    same = np.zeros(len(asked), np.int64)
    same[1:] = np.where(group[1:] == group[:-1], suffixes.common(order[1:], order[:-1]), -1)
    lefts = np.zeros((len(asked), BEFORE + 1), np.uint64)
    np.cumsum(CODES[text[:, :BEFORE][:, ::-1]] * _powers(BASES[1], BEFORE), axis=1, out=lefts[:, 1:])
    low, high = np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64)
    for left in range(BEFORE + 1):
        right = LENGTH - left
        run = np.cumsum(same < right)
        rows = np.flatnonzero((asked["left"] >= left) & (asked["right"] >= right))
        doc = asked["doc"][rows]
        by = np.lexsort((doc, lefts[rows, left], run[rows]))
        rows, doc = rows[by], doc[by]
        if not len(rows):
            continue
        new = _first_of_runs(run[rows], lefts[rows, left])
        first = rows[np.flatnonzero(new)][np.cumsum(new) - 1]
        later = doc > asked["doc"][first]
        passages = text[:, BEFORE - left:BEFORE + right]
        if not (passages[rows[later]] == passages[first[later]]).all():
            # Hashes collided: group by the bytes themselves.
            _, own = np.unique(np.ascontiguousarray(passages[rows]).view(f"V{LENGTH}").ravel(), return_inverse=True)
            smallest = np.full(own.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(smallest, own, doc)
            later = doc > smallest[own]
        found = rows[later]
        low[found] = -left
        high[found] = np.where(high[found] == 0, right, high[found])
    hit = high > 0
    result = np.zeros(int(hit.sum()), HIT)
    for name, values in (("doc", asked["doc"]), ("around", asked["around"]), ("low", low), ("high", high)):
        result[name] = values[hit]
    return result


def passages_of(asked: np.ndarray) -> np.ndarray:
    """:data:`PASSAGE` rows for all passages in :data:`ASKED` surroundings that hold the string."""
    found = [np.zeros(0, PASSAGE)]
    for left in range(BEFORE + 1):
        rows = asked[(asked["left"] >= left) & (asked["right"] >= LENGTH - left)]
        codes = CODES[rows["text"][:, BEFORE - left:BEFORE - left + LENGTH]]
        passages = np.zeros(len(rows), PASSAGE)
        passages["hash"], passages["check"] = [_mixed((codes * _powers(base, LENGTH)).sum(axis=1)) for base in BASES]
        passages["doc"], passages["around"], passages["left"] = rows["doc"], rows["around"], left
        found.append(passages)
    return np.concatenate(found)


def split_repeats(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:data:`HIT` rows for passages that a smaller document has too, and the other passages."""
    passages = passages[np.lexsort((passages["doc"], passages["check"], passages["hash"]))]
    new = _first_of_runs(passages["hash"], passages["check"])
    later = passages["doc"] > passages["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]
    repeated = passages[later]
    hits = np.zeros(len(repeated), HIT)
    hits["doc"], hits["around"] = repeated["doc"], repeated["around"]
    hits["low"], hits["high"] = -repeated["left"].astype(np.int64), LENGTH - repeated["left"].astype(np.int64)
    return joined(hits), passages[~later]


def joined(hits: np.ndarray) -> np.ndarray:
    """One row for each document and surroundings, in order; all their ranges meet at the string."""
    hits = hits[np.lexsort((hits["around"], hits["doc"]))]
    starts = np.flatnonzero(_first_of_runs(hits["doc"], hits["around"]))
    result = hits[starts]
    if len(hits):
        result["low"], result["high"] = np.minimum.reduceat(hits["low"], starts), np.maximum.reduceat(hits["high"], starts)
    return result


def _hits_of(doc: int, hits: np.ndarray, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray) -> np.ndarray:
    at = np.searchsorted(docs, doc)
    return hits[starts[at]:ends[at]] if at < len(docs) and docs[at] == doc else hits[:0]


def _by_document(blobs: pd.Series):
    """A lookup from a document to its hits, ordered by surroundings."""
    hits = joined(np.frombuffer(b"".join(blobs), HIT))
    docs, starts = np.unique(hits["doc"], return_index=True)
    ends = np.append(starts[1:], len(hits))
    return lambda doc: _hits_of(doc, hits, starts, ends, docs)


def groups_of(texts: DataFrame, size: int = GROUP) -> int:
    """Number of groups that leave about ``size`` bytes of ``text`` in each, and every shuffle partition one."""
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(partitions(texts), -(-total // size))


def remove_repeats(documents: DataFrame, buckets: int | None = None, frequent: int = FREQUENT) -> DataFrame:
    """Texts without the passages that a document with a smaller id also has.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept`` (the remaining bytes).  What is removed is judged on the input: a passage
    goes even if the earlier document loses it too.  Repeats within a document, and
    between rows with one id, stay.  Null texts count as empty, null ids as the largest.
    ``buckets`` is the number of groups that the work is cut into; each must fit a task.  Without
    it, :func:`groups_of` sets it by the size of the texts.
    ``frequent`` is the most surroundings of one string that a task compares together.
    """
    buckets = buckets or groups_of(documents)
    last = (1 << 63) - 1
    texts = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc"), "text")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors()
        for batch in batches:
            found = [anchors.of(_bytes(t))[1:] for t in batch["text"]]
            doc = np.repeat(batch["doc"].to_numpy(np.int64), [len(g) for g, _ in found])
            gram, around = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.uint64),) * 2
            to = (gram % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(to, kind="stable")
            ends = np.searchsorted(to[order], np.arange(buckets + 1))
            rows = [(b, (gram[i] // np.uint64(buckets)).astype("<u4").tobytes(), around[i].tobytes(), doc[i].tobytes())
                    for b in np.flatnonzero(np.diff(ends)).tolist() for i in [order[ends[b]:ends[b + 1]]]]
            yield pd.DataFrame(rows, columns=["bucket", "gram", "around", "doc"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        hits = compare_surroundings(*[np.frombuffer(b"".join(group[c]), kind)
                                      for c, kind in (("gram", "<u4"), ("around", "<u8"), ("doc", "<i8"))], frequent)
        return pd.DataFrame(_dealt(hits, hits["doc"] % buckets, buckets), columns=["bucket", "hits"])

    def answer(_, group: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        hits_of, anchors, sent = _by_document(hits["hits"]), Anchors(), []
        often = [np.zeros(0, bool)]
        for doc, text in zip(group["doc"], group["text"]):
            wanted = hits_of(doc)
            wanted = wanted[wanted["high"] == 0]
            many, wanted = wanted["around"][wanted["low"] > 0], wanted["around"]
            if len(wanted):
                data = _bytes(text)
                at, gram, around = anchors.of(data)
                around, first = np.unique(around, return_index=True)
                first = first[np.isin(around, wanted, assume_unique=True)]
                at, gram, around = at[first], gram[first], around[np.isin(around, wanted, assume_unique=True)]
                rows = np.zeros(len(at), ASKED)
                rows["gram"], rows["doc"], rows["around"] = gram, doc, around
                rows["left"], rows["right"] = np.minimum(at, BEFORE), np.minimum(len(data) - at, LENGTH)
                padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
                rows["text"] = padded[at[:, None] + np.arange(AROUND)]
                sent.append(rows)
                often.append(np.isin(around, many))
        rows, often = np.concatenate(sent) if sent else np.zeros(0, ASKED), np.concatenate(often)
        repeated, passages = split_repeats(passages_of(rows[often]))
        rows = rows[~often]
        return pd.DataFrame(
            [(to, part, b"", b"") for to, part in _dealt(rows, (rows["gram"] % np.uint64(buckets)).astype(np.int64), buckets)]
            + [(to, b"", part, b"") for to, part in _dealt(passages, (passages["hash"] % np.uint64(buckets)).astype(np.int64), buckets)]
            + [(to, b"", b"", part) for to, part in _dealt(repeated, repeated["doc"] % buckets, buckets)],
            columns=["bucket", "asked", "passages", "hits"])

    def sort(group: pd.DataFrame) -> pd.DataFrame:
        asked, passages, hits = [np.frombuffer(b"".join(group[c]), kind)
                                 for c, kind in (("asked", ASKED), ("passages", PASSAGE), ("hits", HIT))]
        hits = np.concatenate([shared_passages(asked), split_repeats(passages)[0], hits])
        return pd.DataFrame(_dealt(hits, hits["doc"] % buckets, buckets), columns=["bucket", "hits"])

    def cut(_, group: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        hits_of, anchors, rows = _by_document(hits["hits"]), Anchors(), []
        for name, doc, text in zip(group["doc_id"], group["doc"], group["text"]):
            data, own = _bytes(text), hits_of(doc)
            own = own[own["high"] > 0]
            edges = np.zeros(len(data) + 1, np.int64)
            if len(own) and len(data) >= LENGTH:
                at, _, around = anchors.of(data)
                place = np.minimum(np.searchsorted(own["around"], around), len(own) - 1)
                hit = own["around"][place] == around
                at, own = at[hit], own[place[hit]]
                np.add.at(edges, np.maximum(at + own["low"], 0), 1)
                np.add.at(edges, np.minimum(at + own["high"], len(data)), -1)
            removed = np.cumsum(edges[:-1]) > 0
            spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
            rows.append((name, len(data), int(removed.sum()), spans, data[~removed].tobytes()))
        result = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
        return result.astype({"doc_id": "Int64"})

    placed = texts.withColumn("bucket", F.pmod("doc", F.lit(buckets)).cast("int"))
    known = checkpointed(texts.select("doc", "text").mapInPandas(send, "bucket int, gram binary, around binary, doc binary")
                         .groupBy("bucket").applyInPandas(compare, "bucket int, hits binary"))
    found = (placed.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInPandas(answer, "bucket int, asked binary, passages binary, hits binary")
             .groupBy("bucket").applyInPandas(sort, "bucket int, hits binary"))
    return (placed.groupBy("bucket").cogroup(known.unionByName(found).groupBy("bucket"))
            .applyInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
