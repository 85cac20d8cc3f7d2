"""Data-quality profile of the ledger's columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyflow import schemas
from pennyflow.operators.enrich import clean_text


def _as_bytes(ledger: DataFrame, column: str) -> Column:
    """A column's values as bytes that differ whenever the values do."""
    if dict(ledger.dtypes)[column].startswith("timestamp"):
        return F.unix_micros(column).cast("string").cast("binary")
    return F.col(column).cast("string").cast("binary")


def column_profile(ledger: DataFrame) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values and untidy values.

    The plain counts take one pass.  For the distinct ones every value becomes a narrow row with
    its column's number, and repeats go before the shuffle.  Raw records are long, so their digests
    are counted instead.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    values = []
    for i, c in enumerate(schemas.LEDGER_COLUMNS):
        aggs.append(F.count(F.col(c)).alias(f"{c}__filled"))
        value = F.unhex(F.sha2(c, 256)) if c == "raw" else _as_bytes(ledger, c)
        values.append(F.struct(F.lit(i).alias("column"), value.alias("value")))
        if c in schemas.TEXT_COLUMNS:
            changed = F.col(c).isNotNull() & ~clean_text(c).eqNullSafe(F.col(c))
            aggs.append(F.count(F.when(changed, 1)).alias(f"{c}__untidy"))
    distinct = (ledger.select(F.inline(F.array(*values))).where("value is not null").distinct()
                .agg(*[F.count(F.when(F.col("column") == i, 1)).alias(f"{c}__distinct") for i, c in enumerate(schemas.LEDGER_COLUMNS)]))
    # Both sides are a single row.
    totals = ledger.agg(*aggs).withColumn("one", F.lit(1)).join(distinct.withColumn("one", F.lit(1)), "one")
    entries = [
        F.struct(F.lit(c).alias("column_name"),
                 (F.col("rows") - F.col(f"{c}__filled")).alias("nulls"),
                 F.col(f"{c}__distinct").alias("distinct_values"),
                 (F.col(f"{c}__untidy") if c in schemas.TEXT_COLUMNS else F.lit(0)).cast("bigint").alias("untidy"))
        for c in schemas.LEDGER_COLUMNS
    ]
    exploded = totals.select("rows", F.explode(F.array(*entries)).alias("_e"))
    return exploded.select("_e.column_name", "rows", "_e.nulls", "_e.distinct_values", "_e.untidy")
