"""Queries over a data set folder: each function takes ``(spark, folder)`` and returns
a DataFrame, reading the folder's tables as ``<folder>/<name>.parquet``.

Where DuckDB SQL over the same tables can state a query's result exactly, it sits
beside the query as a ``*_SQL`` constant, and the tests compare the two.
"""
