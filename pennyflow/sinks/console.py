"""Console sink of a stream, as a monitoring job prints it."""

from __future__ import annotations

import bz2
from collections.abc import Iterable, Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from pennyflow.sinks.ledger import batch_path, write_batch_partition

# Characters of text that are compressed together; bz2 works on blocks of 900 kB.
BLOCK = 850_000


def packed_lines(rows: Iterable[Row]) -> Iterator[bytes]:
    """The printed lines of ``rows``, uncut, in compressed blocks."""
    lines, size = [], 0
    for row in rows:
        lines.append(" | ".join(map(str, row)) + "\n")
        size += len(lines[-1])
        if size >= BLOCK:
            yield bz2.compress("".join(lines).encode())
            lines, size = [], 0
    if lines:
        yield bz2.compress("".join(lines).encode())


def write_console(stream: DataFrame, path: str, checkpoint: str, run: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep each micro-batch in the table at ``path`` and print all of its rows.

    The executors make the lines, all at once, and keep them compressed on disk.  They are
    fetched like that, one partition at a time, so a batch never has to fit the driver.  A
    repeated batch is printed again but stored once.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, path, run, batch_id)
        print(f"Batch {batch_id}: {', '.join(batch.columns)}")
        stored = batch.sparkSession.read.schema(batch.schema).parquet(batch_path(path, run, batch_id))
        blocks = stored.rdd.mapPartitions(packed_lines).persist(StorageLevel.DISK_ONLY)
        try:
            # Fetching alone would make one partition's lines after another's.
            blocks.count()
            for block in blocks.toLocalIterator():
                print(bz2.decompress(block).decode(), end="")
        finally:
            blocks.unpersist()

    return (stream.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
