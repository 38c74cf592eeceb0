"""Predefined queries over a directory of inventory tables.

Every query takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns a DataFrame.
Queries that modify tables use a working catalog in scratch space and never write to ``data_dir``.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL queries. The tests compare their results.
"""
