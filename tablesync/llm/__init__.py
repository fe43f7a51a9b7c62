"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions over DataFrames, and a function of
``(spark, folder)`` that applies it to a data set folder of ``<name>.parquet`` tables.
"""
