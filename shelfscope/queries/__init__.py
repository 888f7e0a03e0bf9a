"""Predefined queries that run the library's jobs on a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The input is never modified: any
writes go to a new directory under ``spark.checkpoint.dir``. Each module has a companion
``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
