"""Writers: the insert-only Parquet ledger, JDBC tables, console and file sinks."""
