"""Encoding ledger rows as wire records, the producer side of the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import (MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND, micros,
                                          utc_day)


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC with six fraction digits and +00:00.

    Built from the instant's microseconds, so no session time zone takes part.
    """
    of_day = F.pmod(micros(ts), F.lit(MICROS_PER_DAY))
    parts = [F.floor(of_day / MICROS_PER_HOUR), F.floor(of_day / MICROS_PER_MINUTE) % 60,
             F.floor(of_day / MICROS_PER_SECOND) % 60, of_day % MICROS_PER_SECOND]
    return F.when(ts.isNotNull(), F.format_string("%sT%02d:%02d:%02d.%06d+00:00", utc_day(ts).cast("string"), *parts))


def wire_records(ledger: DataFrame) -> DataFrame:
    """(partition_key, payload): each row as one JSON object keyed by its id.

    Nulls are written as JSON null, never left out; the amount is a JSON number
    and the location an object holding the country.
    """
    record = F.struct(
        F.col("id"), F.col("merchant"), F.col("category_hint"), F.col("amount"), F.col("currency"),
        iso_utc(F.col("ts")).alias("timestamp"),
        F.struct(F.col("location_country").alias("country")).alias("location"),
        F.col("channel"), F.col("card_last4").cast("string").alias("card_last4"))
    return ledger.select(F.col("id").alias("partition_key"),
                         F.to_json(record, {"ignoreNullFields": "false"}).alias("payload"))


def publish(records: DataFrame, log_path: str, lines_path: str | None = None, first_seq: int = 0,
            shards: int = 16) -> None:
    """Write envelopes keyed by id to a log folder, and optionally JSON lines.

    Rows are clustered by key, so every copy of an id lands in one file and one
    shard.  Positions are unique and rise within a file, from ``first_seq`` on;
    when adding to a log, start after its last position.
    """
    envelopes = records.repartition("partition_key").sortWithinPartitions("partition_key", "payload").select(
        (F.monotonically_increasing_id() + F.lit(first_seq)).alias("seq"),
        F.concat(F.lit("shard-"), F.pmod(F.xxhash64("partition_key"), F.lit(shards))).alias("shard_id"),
        "partition_key", F.current_timestamp().alias("arrival_ts"), F.col("payload").cast("binary").alias("data"))
    envelopes.write.mode("overwrite").parquet(log_path)
    if lines_path:
        records.select("payload").write.mode("overwrite").text(lines_path)
