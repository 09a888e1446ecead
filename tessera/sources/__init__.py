"""Readers and writers: Parquet tables, raw CSV uploads, CSV and report sinks,
and keyed merge tables."""
