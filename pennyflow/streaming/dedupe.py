"""First-arrival deduplication of a stream, with state bounded by a watermark.

``dropDuplicatesWithinWatermark`` keeps an arbitrary copy when several copies
of a key reach one micro-batch; the ingest rule is that the copy with the
smallest ``seq`` wins.  Here keys are hashed into a fixed number of buckets;
``applyInPandasWithState`` hands each bucket's rows of a micro-batch to one
vectorized pandas step that keeps the first copy of every key not seen before,
and remembers each kept key until the watermark passes its event time plus the
allowed delay.  Spark checkpoints that state, so a restart neither forgets nor
repeats keys; the state never holds more than the keys of the last
``2 * delay`` of event time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pennyflow.functions.timeutil import parse_duration_micros

# Part of the state's key, so it must stay the same between restarts.
BUCKETS = 256

_STATE_SCHEMA = "keys array<string>, expiry_us array<long>"


def _first_copies(key: str, order: str, delay_us: int, columns: list[str]):
    def step(bucket, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            keys, expiry = state.get
            seen = pd.Series(list(expiry), index=list(keys), dtype="int64")
        else:
            seen = pd.Series([], dtype="int64")
        watermark_us = state.getCurrentWatermarkMs() * 1000
        seen = seen[seen >= watermark_us]
        parts = [f for f in frames if len(f)]
        if parts:
            batch = pd.concat(parts, ignore_index=True).sort_values(order, kind="stable")
            firsts = batch.drop_duplicates(key, keep="first")
            firsts = firsts[~firsts[key].isin(seen.index)]
            added = pd.Series((firsts["_event_us"] + delay_us).to_numpy(dtype="int64"),
                              index=firsts[key].to_numpy())
            seen = pd.concat([seen, added])
            if len(firsts):
                yield firsts[columns]
        state.update((seen.index.tolist(), seen.astype("int64").tolist()))
    return step


def first_arrivals(rows: DataFrame, key: str = "id", order: str = "seq", event_time: str = "ts",
                   delay: str = "10 minutes", buckets: int = BUCKETS) -> DataFrame:
    """Streaming rows reduced to the first copy (smallest ``order``) of each ``key``.

    A copy is dropped while its key is remembered; a key is forgotten once the
    watermark (largest event time seen minus ``delay``) passes its first
    copy's event time plus ``delay``.  Keep ``buckets`` as it is for a checkpoint:
    other buckets would not find the keys that are remembered.
    """
    delay_us = parse_duration_micros(delay)
    columns = rows.columns
    prepared = (rows.withWatermark(event_time, delay)
                .withColumn("_event_us", F.unix_micros(F.col(event_time)))
                .withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))))
    schema = rows.select(*columns).schema
    return prepared.groupBy("_bucket").applyInPandasWithState(
        _first_copies(key, order, delay_us, columns), schema, _STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
