"""Readers and writers: Parquet tables, the store, dump files, CSV and JDBC."""
