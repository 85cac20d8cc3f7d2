"""Readers: Parquet tables in batch and the transaction log as a stream."""
