"""Readers: text and CSV files by pattern, and tables by name or path."""

from tablesync.sources.files import read_csv_typed, read_text_lines
from tablesync.sources.tables import read_dataset_table, read_table

__all__ = ["read_csv_typed", "read_dataset_table", "read_table", "read_text_lines"]
