"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits are found by the pigeonring principle.  The 64 bits form a
ring of segments.  If two fingerprints differ in at most ``distance`` bits, then on some
chain of consecutive segments every beginning of the chain stays within its proportional
share of that distance.  The first segments of such a chain have a share below one bit, so
they are equal and serve as a join key; the rest of the chain prunes the candidates before
all bits are compared.

Many distinct fingerprints may share one key.  They are linked without comparing all
pairs: two fingerprints differ in two bits or fewer exactly if one flipped bit in each (or
none) makes them equal, so it's enough to group them by what a flip gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyflow.llm.common import checkpointed, connected_components, count_bits

BITS = 64
SEED = 42


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of a text's word shingles, as a signed 64-bit number.

    ASCII letters are lower-cased; words are split at ASCII white space; repeats count.
    A text with fewer words than a shingle is one shingle, one without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
    votes = count_bits(hashes.view(np.uint8).reshape(-1, 8))
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row of ``documents``."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    hashed = F.pandas_udf(run, "long")
    return documents.select("doc_id", hashed("text").alias("fingerprint"))


def segments(count: int) -> list[tuple[int, int]]:
    """First bit and width of each of ``count`` segments of a fingerprint."""
    ends = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _bits(fingerprint, first: int, width: int):
    return F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << width) - 1))


def near_links(distinct: DataFrame, distance: int = 2, count: int | None = None, largest: int = 64) -> DataFrame:
    """Links that connect all distinct ``fingerprint`` values within ``distance`` (0 to 2) bits.

    Returns ``a`` and ``b``.  Groups of up to ``largest`` fingerprints with one key give
    each near pair; larger ones give links of which every near pair is a chain.
    ``count`` is the number of segments in the ring.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    if not distance:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    count = count or 2 * distance + 1
    ring = segments(count)
    equal = -(-count // distance) - 1
    value = F.col("fingerprint")

    def chain(start: int) -> list[tuple[int, int]]:
        return [ring[(start + i) % count] for i in range(count)]

    def key(start: int):
        mask = sum(((1 << width) - 1) << first for first, width in chain(start)[:equal])
        mask -= (1 << BITS) if mask >> (BITS - 1) else 0
        return F.struct(F.lit(start).alias("start"), value.bitwiseAND(F.lit(mask)).alias("same"))

    keyed = distinct.select(value, F.explode(F.array(*[key(i) for i in range(count)])).alias("key")).select(
        "key.*", "fingerprint")
    shared = checkpointed(keyed.groupBy("start", "same").count().where("count > 1"))
    rows = checkpointed(keyed.join(shared, ["start", "same"]))

    few = rows.where(F.col("count") <= largest)
    pairs = few.alias("a").join(few.alias("b"), F.expr("a.start = b.start AND a.same = b.same AND a.fingerprint < b.fingerprint"))
    pairs = pairs.select(F.col("a.start").alias("start"), F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"),
                         F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")).alias("off"))

    def within(start: int):
        """Every beginning of the chain differs in no more than its share of the distance."""
        off, holds = F.lit(0), F.lit(True)
        for i, (first, width) in enumerate(chain(start), 1):
            off = off + F.bit_count(_bits(F.col("off"), first, width))
            holds = holds & (off <= i * distance // count)
        return holds

    on_chain = F.coalesce(*[F.when(F.col("start") == i, within(i)) for i in range(count)])
    near = pairs.where(on_chain).where(F.bit_count("off") <= distance).select("a", "b")

    flips = [0, *((1 << i) - ((1 << BITS) if i == BITS - 1 else 0) for i in range(BITS))]
    if distance == 1:
        flips = flips[1:]
    many = (rows.where(F.col("count") > largest).select("fingerprint").distinct()
            .select("fingerprint", F.explode(F.transform(F.array(*[F.lit(f) for f in flips]),
                                                         lambda f: value.bitwiseXOR(f))).alias("flipped")))
    if distance == 1:
        # One flip away from each other: a fingerprint meets another's flip.
        itself = rows.where(F.col("count") > largest).select(F.col("fingerprint").alias("flipped")).distinct()
        flipped = many.join(itself, "flipped").select(F.col("fingerprint").alias("a"), F.col("flipped").alias("b"))
    else:
        # At most 65 distinct fingerprints can give the same flip.
        flipped = (many.groupBy("flipped").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
                   .select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b"))
    return near.unionByName(flipped)


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Fingerprints link at ``distance`` or fewer differing bits, and ``component_id`` is the
    smallest ``doc_id`` that links reach.  Null and empty texts have the fingerprint zero,
    which links like any other.  Rows without a ``doc_id`` keep null there and don't name a
    component unless nothing else is in it.
    """
    marked = checkpointed(fingerprints(documents, shingle))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = near_links(distinct.select("fingerprint"), distance)
    reached = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    grouped = distinct.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = checkpointed(grouped.join(smallest, "component").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``documents`` with only the row of the smallest ``doc_id`` of each group of near duplicates.

    Rows without a ``doc_id`` stay.  Different texts with one ``doc_id`` are different
    documents, in the order of their hashes; of repeated rows, one stays.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id")
    known = documents.where("doc_id is not null")
    kept = (near_duplicates(known.select(key, "text"), shingle, distance)
            .where("doc_id = component_id").select("doc_id").distinct())
    rows = known.select(F.struct("*").alias("row"), key).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rows.select("row.*").unionByName(documents.where("doc_id is null"))
