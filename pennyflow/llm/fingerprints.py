"""SimHash fingerprints of documents, and search among them.

Every term of a text has a hash, whose bits vote for (1) or against (0) the bits of the
fingerprint with the term's weight.  Terms are words and pairs of neighbouring words.
Texts that share most of their weight agree in most bits.

Fingerprints within a radius are found by block tables.  The bits are cut into more blocks
than the radius, so two fingerprints within it agree on some choice of whole blocks.  There
is one table for each choice, keyed by those blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pennyflow.llm.common import count_bits, partitions

BITS = 256
#: A pair of words says more about a text than a word, which many texts share.
WORD_WEIGHT, PAIR_WEIGHT = 1, 2


def _votes(terms: list[bytes]) -> np.ndarray:
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, terms)), np.uint8).reshape(-1, 16)
    # The second half of the bits comes from the same hash under an odd multiplier.
    more = (hashes.view("<u8") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(17)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return 2 * count_bits(np.hstack([hashes, more.view(np.uint8).reshape(-1, 16)])) - len(terms)


def simhash(text: str | None) -> str:
    """Fingerprint of a text, in hex digits.  A null or empty text's bits are all 0."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return "0" * (BITS // 4)
    votes = WORD_WEIGHT * _votes(words)
    if len(words) > 1:
        votes += PAIR_WEIGHT * _votes(list(map(b" ".join, zip(words, words[1:]))))
    return np.packbits(votes > 0).tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprint column of a text column."""
    for batch in texts:
        yield pd.Series([simhash(t) for t in batch], dtype="object")


def _words(fingerprint: Column) -> list[Column]:
    """The fingerprint as 32-bit numbers."""
    return [F.conv(F.substring(fingerprint, i + 1, 8), 16, 10).cast("long") for i in range(0, BITS // 4, 8)]


def differing_bits(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_words(a), _words(b))), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def within_radius(fingerprints: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``radius`` bits.

    ``fingerprints`` has a column ``fingerprint``; repeats and nulls are dropped.  Returns
    ``a`` < ``b`` and ``bits``, each pair once.  There are ``radius + spare`` blocks, of
    which ``spare`` agree: more of them mean more tables with fewer candidates each.
    """
    blocks, digits = radius + spare, BITS // 4
    ends = [digits * i // blocks for i in range(blocks + 1)]

    def key(table: int, chosen: tuple[int, ...]) -> Column:
        parts = [F.substring("fingerprint", ends[i] + 1, ends[i + 1] - ends[i]) for i in chosen]
        return F.struct(F.lit(table).alias("table"), F.concat(*parts).alias("blocks"))

    keys = F.array(*[key(i, chosen) for i, chosen in enumerate(combinations(range(blocks), spare))])
    tables = (fingerprints.select("fingerprint").where("fingerprint is not null").distinct()
              .select("fingerprint", F.explode(keys).alias("key")))
    pairs = tables.alias("x").join(tables.alias("y"), F.expr("x.key = y.key AND x.fingerprint < y.fingerprint"))
    return (pairs.select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
            .withColumn("bits", differing_bits(F.col("a"), F.col("b"))).where(F.col("bits") <= radius).distinct())


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` of the next row in descending ``key`` order; after the last comes the first.

    Only ``key`` and ``columns`` are kept.  Rows are cut into ranges of the key, and each
    range also gets the first row of the range below, so no task sees more than a range
    and a row.  Null keys come last; rows with one key are ordered by ``columns``.
    """
    ranges = partitions(rows)
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    keyed = rows.select(key, *columns, order.alias("order"))
    cuts = keyed.select("order").approxQuantile("order", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    edges = [-math.inf, *sorted(set(cuts) - {-math.inf, math.inf}), math.inf]
    if len(edges) > 2:
        cut = Bucketizer(splits=edges, inputCol="order_value", outputCol="range")
        ranged = cut.transform(keyed.withColumn("order_value", F.col("order").cast("double"))).drop("order_value")
    else:
        ranged = keyed.withColumn("range", F.lit(0.0))
    firsts = sorted(ranged.groupBy("range").agg(F.max("order")).collect())
    above = dict(zip([first for _, first in firsts], [part for part, _ in firsts[1:] + firsts[:1]]))
    wraps = firsts[-1][1] if firsts else 0
    places = [F.struct(F.col("range"), F.lit(0).alias("guest"))]
    if above:
        to = F.create_map(*[F.lit(x) for pair in above.items() for x in pair])[F.col("order")]
        places.append(F.when(F.col("order").isin(list(above)), F.struct(
            to.alias("range"), F.when(F.col("order") == wraps, 2).otherwise(1).alias("guest"))))
    placed = ranged.select(key, *columns, "order", F.explode(F.array_compact(F.array(*places))).alias("at"))
    window = Window.partitionBy("at.range").orderBy(F.col("at.guest"), F.col("order").desc(), *columns)
    return (placed.select(key, *columns, "at", *[F.lead(c).over(window).alias(f"next_{c}") for c in columns])
            .where("at.guest = 0").drop("at"))


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text before and after an edit, to see how they follow it.

    The edit replaces the last third of a text by as much of the start of the next
    document's (in descending ``doc_id`` order, the last followed by the first).  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of the
    fingerprint to the edited text's (``near_edited``) and to the next document's
    (``near_next``).  Null texts count as empty.  Every row gives one row.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.withColumn("fingerprint", fingerprint("text"))
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), size - cut), F.col("next_text").substr(F.lit(1), cut))
    return (with_next(marked, "doc_id", ["text", "fingerprint"])
            .select("doc_id", size.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
            .withColumn("edited_fingerprint", fingerprint("edited"))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
