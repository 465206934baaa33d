"""Predefined queries over a directory of Parquet tables; each takes ``(spark, sf_dir)``.

By default, queries write their output to a new directory under ``spark.checkpoint.dir``. Each query
module has a matching ``*_sql`` module with DuckDB reference SQL to verify the results independently.
"""
