"""pennyflow: card-transaction ingest and spending analytics on Apache Spark.

The package is a set of DataFrame-to-DataFrame functions that compose with
``DataFrame.transform``.  Sources read the transaction log and the ledger,
operators decode, validate, deduplicate, enrich and aggregate, sinks write the
ledger, quarantine and audit tables, and ``plans`` holds the runnable jobs that
tie them together over a folder of Parquet tables.
"""

__version__ = "0.1.0"
