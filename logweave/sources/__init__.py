"""Readers and writers: text, delimited logs, Parquet, catalog tables, JDBC, documents."""
