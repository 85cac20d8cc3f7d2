"""Mixing text sources to target weights.

Every document gets a key drawn from a hash, so the order within a source is random
but the same on every run.  Documents are cut into ranges of that key, the words of
each range are summed, and a document's place in its source is the total of the
earlier ranges plus a running sum within its own.  A source larger than its budget is
cut exactly there; a smaller one is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.llm.common import checkpointed, partitions, word_count

WEIGHTS = (5, 2, 1)
#: Share of all words that the mix holds, and how often a source may be repeated.
TOTAL, REPEATS = 1.5, 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL,
                   repeats: float = REPEATS) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes``: ``source`` and ``source_size``, one row each.  Weights are dealt in the
    order of the source names, null last, and start again after the last.  A source
    gives at most ``repeats`` times its size; the rest is shared out among the others
    by weight.  Adds ``target``.

    Filling sources in the order in which they reach their limit gives one level (words
    per unit of weight) for each of them; the highest is where the mix settles.
    """
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everything = Window.partitionBy()
    open_weight = (F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight"))
    spent = F.sum("most").over(filling) - F.col("most")
    return (sizes.withColumn("place", F.row_number().over(order))
            .withColumn("weight", F.get(dealt, (F.col("place") - 1) % len(weights)))
            .withColumn("most", F.col("source_size") * F.lit(float(repeats)))
            .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(total)) - spent) / open_weight)
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, repeats: float = REPEATS,
        keep: Sequence[str] | None = None, ranges: int | None = None) -> DataFrame:
    """How many words the mix takes from each document.

    ``documents`` has ``doc_id``, ``text`` and ``source``.  Returns ``row`` (the columns
    ``keep`` of the input; all by default), ``size`` (words), ``source_size``, ``target``
    and ``taken``.  A document is taken whole once for every full pass over its source,
    and once more, perhaps in part, where the last pass is cut.  Null texts count as
    empty; a null source is a source of its own; an empty table gives no rows.
    ``ranges`` is the number of key ranges and does not change the result.
    """
    ranges = ranges or partitions(documents)
    name = F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed")
    rows = (documents.select(F.struct(*(keep or documents.columns)).alias("row"), "doc_id", "source", *name,
                             word_count(F.col("text")).alias("size"))
            .withColumn("draw", F.xxhash64(F.lit("mix"), "doc_id", "size"))
            .withColumn("range", F.shiftrightunsigned(F.shiftrightunsigned("draw", 40) * F.lit(ranges), 24)))
    sums = checkpointed(rows.groupBy("source", "range").agg(F.sum("size").alias("words")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total, repeats)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    places = (sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("p")
              .join(targets.alias("t"), F.expr("p.source <=> t.source"))
              .select("p.source", "range", "before", "source_size", "target")
              .select(*name, "range", "before", "source_size", "target"))
    # The join finds the rows as the window has dealt them, so they move once.
    within = (Window.partitionBy("name", "unnamed", "range").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return (rows.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(places, ["name", "unnamed", "range"])
            .withColumn("passes", passes)
            .withColumn("rest", budget - F.col("passes") * F.col("source_size") - F.col("before") - F.col("earlier"))
            .select("row", "size", "source_size", "target",
                    (F.col("passes") * F.col("size")
                     + F.greatest(F.lit(0), F.least("size", "rest"))).cast("long").alias("taken")))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, one row for each time that they are taken.

    ``mixed`` is what :func:`mix` returns.  Gives the input's columns; a text that is
    taken in part ends after the last word taken, and ``n_chars``, if there, follows it.
    Documents of which the mix takes nothing (empty ones too) are absent.
    """
    text, part = F.col("row.text"), F.col("taken") % F.col("size")
    head = F.concat_ws("", F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), part.cast("int")))
    texts = F.concat(F.array_repeat(text, F.floor(F.col("taken") / F.col("size")).cast("int")),
                     F.when(part > 0, F.array(head)).otherwise(F.array().cast("array<string>")))
    columns = mixed.schema["row"].dataType.fieldNames()
    given = {"text": F.col("taken_text"), "n_chars": F.length("taken_text")}
    return (mixed.where("taken > 0").select("row", F.explode(texts).alias("taken_text"))
            .select(*[given.get(c, F.col("row")[c]).alias(c) for c in columns]))
