"""Readers and writers: Parquet tables, JDBC, broker logs, sinks."""
