"""The old append-only flat table: collapse its repeats, compare it with the
ledger, and carry what only it holds into the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyflow import schemas
from pennyflow.functions import payload as P

FLAT = schemas.FLAT_COLUMNS
_COMPARED = ["merchant", "category_hint", "amount", "currency", "timestamp", "channel", "card_last4"]


def dedupe_appends(legacy: DataFrame) -> DataFrame:
    """Distinct legacy rows with a non-null id and how often each occurs."""
    return legacy.filter(F.col("id").isNotNull()).groupBy(*FLAT).agg(F.count(F.lit(1)).alias("copies"))


def legacy_instant(text: F.Column) -> F.Column:
    """The instant an event-time text names, by the ingest's ISO-8601 rules."""
    zoned = P.timestamp_text(F.lit("STRING"), text)
    return P.timestamp_value(zoned)


def reconcile(legacy: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per distinct legacy id: missing, differs or match, with the differing columns.

    Repeated legacy rows are collapsed (with their counts) before the join, so
    the ledger meets one row per distinct version.
    """
    versions = dedupe_appends(legacy)
    stored = ledger.select("id", *[F.col(c).alias(f"_l_{c}") for c in
                                    ["merchant", "category_hint", "amount", "currency", "ts", "channel", "card_last4"]],
                           F.lit(True).alias("_stored"))
    joined = versions.join(stored, "id", "left")
    differs = {
        "merchant": ~F.col("merchant").eqNullSafe(F.col("_l_merchant")),
        "category_hint": ~F.col("category_hint").eqNullSafe(F.col("_l_category_hint")),
        "amount": F.col("amount").isNotNull() & ~F.coalesce(F.col("amount") == F.col("_l_amount"), F.lit(False)),
        "currency": ~F.col("currency").eqNullSafe(F.col("_l_currency")),
        "timestamp": ~F.coalesce(legacy_instant(F.col("timestamp")) == F.col("_l_ts"), F.lit(False)),
        "channel": ~F.col("channel").eqNullSafe(F.col("_l_channel")),
        "card_last4": ~F.col("card_last4").eqNullSafe(F.col("_l_card_last4")),
    }
    per_id = joined.groupBy("id").agg(
        F.sum("copies").cast("bigint").alias("legacy_rows"),
        F.max(F.coalesce(F.col("_stored"), F.lit(False))).alias("_stored"),
        *[F.max(F.col("_stored").isNotNull() & cond).alias(f"_d_{c}") for c, cond in differs.items()])
    names = F.array_sort(F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in differs])))
    status = F.when(~F.col("_stored"), "missing").when(F.size(names) > 0, "differs").otherwise("match")
    return per_id.select("id", status.alias("status"), "legacy_rows",
                         F.when(status == "differs", names).otherwise(F.array().cast("array<string>"))
                         .alias("differing_columns"))


def legacy_ledger_rows(legacy: DataFrame) -> DataFrame:
    """Legacy rows that can be stored: an id, an amount and a readable time.

    Among an id's versions the most repeated wins, then the earliest time, then
    the greatest values, so the choice does not depend on the table's order.
    ``raw`` is rebuilt as the wire JSON of the flat values.
    """
    versions = dedupe_appends(legacy).withColumn("ts", legacy_instant(F.col("timestamp")))
    usable = versions.filter(F.col("amount").isNotNull() & F.col("ts").isNotNull()
                             & ~F.isnan("amount") & (F.abs("amount") < 1e16))
    ranked = usable.groupBy("id").agg(F.max(F.struct(
        F.col("copies"), (-F.unix_micros("ts")).alias("_neg_ts"), *[F.col(c) for c in FLAT if c != "id"],
        F.col("ts"))).alias("_v"))
    rows = ranked.select("id", *[F.col(f"_v.{c}").alias(c) for c in FLAT if c != "id"], F.col("_v.ts").alias("ts"))
    raw = F.to_json(F.struct(*[F.col(c) for c in FLAT]), {"ignoreNullFields": "false"})
    return rows.select(
        "id", "merchant", "category_hint", F.round(F.col("amount").cast("decimal(38,10)"), 2)
        .cast("decimal(18,2)").alias("amount"), "currency", "ts",
        F.lit(None).cast("string").alias("location_country"), "channel", "card_last4", raw.alias("raw"))


def migrate(legacy: DataFrame, ledger: DataFrame) -> DataFrame:
    """Legacy transactions the ledger lacks, as ledger rows to insert."""
    return legacy_ledger_rows(legacy).join(ledger.select("id"), "id", "left_anti")
