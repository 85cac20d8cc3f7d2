"""Runnable jobs, one per query, each taking a Spark session and a tables folder."""
