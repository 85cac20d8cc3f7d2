"""Tidying the ledger's text and giving each transaction a spending category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyflow import schemas
from pennyflow.functions.text import merchant_key, tidy

# Directories up to this many entries are broadcast to the join; larger ones
# take a shuffled join.  The size is counted before the choice is made.
MAX_BROADCAST_DIRECTORY_ROWS = 2_000_000

_UPPER = ("currency", "location_country")
_LOWER = ("category_hint", "channel")


def clean_text(column: str) -> F.Column:
    """The tidied value of one ledger text column."""
    value = tidy(F.col(column))
    if column in _UPPER:
        return F.upper(value)
    if column in _LOWER:
        return F.lower(value)
    return value


def clean_transactions(df: DataFrame) -> DataFrame:
    """Collapse white space, trim, null out empty text, fix case of codes.

    Keeps every row; ``id``, ``amount``, ``ts`` and ``raw`` pass unchanged and
    merchant names keep their case.  Cleaning twice changes nothing.
    """
    return df.select(*[clean_text(c).alias(c) if c in schemas.TEXT_COLUMNS else F.col(c)
                       for c in df.columns])


class DirectoryError(ValueError):
    """The merchant directory cannot be used to categorize."""


def directory_entries(directory: DataFrame) -> tuple[DataFrame, bool]:
    """Directory keyed by ``merchant_key``, and whether it is small enough to broadcast.

    Refuses a directory where two entries share a key, since a transaction
    would then match twice.
    """
    keyed = directory.select(
        merchant_key(F.col("merchant")).alias("merchant_key"),
        F.col("category").alias("_dir_category"),
        F.col("mcc").cast("string").alias("mcc"),
        F.col("online_only").cast("boolean").alias("online_only"),
        F.lit(True).alias("_in_directory"))
    stats = keyed.agg(F.count(F.lit(1)).alias("n"),
                      F.countDistinct("merchant_key").alias("keys"),
                      F.count("merchant_key").alias("keyed")).first()
    if stats["keys"] != stats["n"] or stats["keyed"] != stats["n"]:
        raise DirectoryError("merchant directory is not unique on lower-cased merchant name")
    return keyed, stats["n"] <= MAX_BROADCAST_DIRECTORY_ROWS


def categorize(clean: DataFrame, directory) -> DataFrame:
    """Adds merchant_key, category, category_source, mcc, online_only, in_directory.

    The category is the directory's (source ``merchant``), else the cleaned
    hint (``hint``), else ``uncategorized`` (``none``).  ``directory`` is the
    directory table, or the pair ``directory_entries`` returned for it, which
    saves repeating the check when one directory serves many calls.
    """
    keyed, small = directory if isinstance(directory, tuple) else directory_entries(directory)
    side = F.broadcast(keyed) if small else keyed
    rows = clean.withColumn("merchant_key", F.lower(F.col("merchant")))
    joined = rows.join(side, "merchant_key", "left")
    source = (F.when(F.col("_dir_category").isNotNull(), "merchant")
              .when(F.col("category_hint").isNotNull(), "hint").otherwise("none"))
    category = F.coalesce(F.col("_dir_category"), F.col("category_hint"), F.lit(schemas.UNCATEGORIZED))
    return (joined.withColumn("category", category).withColumn("category_source", source)
            .withColumn("in_directory", F.coalesce(F.col("_in_directory"), F.lit(False)))
            .drop("_dir_category", "_in_directory"))
