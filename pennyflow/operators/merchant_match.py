"""Directory entries for merchant names that carry a suffix, lack accents or are misspelt."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennyflow.functions.text import merchant_key


def strip_marks(name: str) -> str:
    """``name`` canonically decomposed, without its accents and other non-spacing marks."""
    return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")


@F.pandas_udf(T.StringType())
def bare(names: pd.Series) -> pd.Series:
    """Each merchant key without its accents."""
    return names.map(strip_marks, na_action="ignore")


def match_merchants(names: DataFrame, directory: DataFrame) -> DataFrame:
    """The directory entry that each ``merchant_key`` of ``names`` is a variant of, if any.

    Accents don't count.  An entry matches a name that equals it or goes on after it with a
    space, as in 'lark cabs *7xk'.  The longest entry wins, then the first in order.
    """
    entry = F.struct(merchant_key(F.col("merchant")).alias("key"), "merchant", "category")
    entries = (directory.select(bare(merchant_key(F.col("merchant"))).alias("start"), entry.alias("entry"))
               .where("start <> ''").groupBy("start").agg(F.min("entry").alias("entry")))
    # No beginning that is longer than every entry can match.
    longest = entries.select(F.coalesce(F.max(F.length("start")), F.lit(0))).scalar()
    name = F.col("bare")
    ends = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.length(name), F.col("longest")))),
                    lambda i: F.substr(name, i + 1, F.lit(1)).isin("", " "))
    starts = (names.select("merchant_key", bare("merchant_key").alias("bare")).withColumn("longest", longest)
              .select("merchant_key", F.explode_outer(F.transform(ends, lambda i: F.substr(name, F.lit(1), i))).alias("start")))
    found = F.max_by("entry", F.when(F.col("entry").isNotNull(), F.length("start")))
    return (starts.join(entries, "start", "left").groupBy("merchant_key").agg(found.alias("entry"))
            .select("merchant_key", F.col("entry.merchant").alias("directory_merchant"), "entry.category"))


def misspelt_merchants(names: DataFrame, directory: DataFrame, most: int = 2) -> DataFrame:
    """The directory entry that each ``merchant_key`` of ``names`` misspells, if any.

    Up to ``most`` characters may be inserted, deleted or replaced; accents don't count.  The
    entry with the fewest edits wins, then the first in order.  Each entry is cut into one
    part more than there may be edits, so one part stands unchanged in the name, moved by at
    most that many places.  Only names and entries that meet in such a part are compared.
    """
    parts = most + 1

    def begin(i: F.Column, length: F.Column) -> F.Column:
        return F.floor(i * length / parts).cast("int")

    size, number, moved = F.col("size"), F.col("part"), F.col("moved")
    start, width = begin(number, size), begin(number + 1, size) - begin(number, size)
    numbers = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("part")
    entries = (directory.select(bare(merchant_key(F.col("merchant"))).alias("entry"), merchant_key(F.col("merchant")).alias("key"),
                                "merchant", "category").where("entry <> ''")
               .select("*", F.length("entry").alias("size"), numbers)
               .withColumn("text", F.substr(F.col("entry"), start + 1, width)))
    spelled = names.select("merchant_key").distinct().select("merchant_key", bare("merchant_key").alias("name"))
    places = (spelled.where("name <> ''")
              .select("*", F.explode(F.sequence(F.length("name") - most, F.length("name") + most)).alias("size")).where("size > 0")
              .join(F.broadcast(entries.select("size").distinct()), "size", "left_semi")
              .select("*", numbers).select("*", F.explode(F.sequence(F.lit(-most), F.lit(most))).alias("moved"))
              .where((start + moved >= 0) & (start + moved + width <= F.length("name")))
              .select("merchant_key", "name", "size", "part", F.substr(F.col("name"), start + moved + 1, width).alias("text")).distinct())
    edits = F.levenshtein("name", "entry", most)
    best = (places.join(entries, ["size", "part", "text"]).withColumn("edits", edits).where("edits > 0")
            .groupBy("merchant_key").agg(F.min(F.struct("edits", "key", "merchant", "category")).alias("best")))
    return (names.select("merchant_key").distinct().join(best, "merchant_key", "left")
            .select("merchant_key", F.col("best.merchant").alias("directory_merchant"), "best.category", "best.edits"))
