"""Column expressions shared by the parsers, checks and sinks."""

from tablesync.functions.integers import (
    csv_int32,
    is_csv_int32,
    is_strict_int,
    to_int_prefix,
    to_int_strict,
)
from tablesync.functions.records import rows_to_json
from tablesync.functions.text import (
    FIELD_WHITESPACE,
    code_points,
    field,
    split_fields,
    strip_line_end,
    trim_field,
)

__all__ = [
    "FIELD_WHITESPACE",
    "code_points",
    "csv_int32",
    "field",
    "is_csv_int32",
    "is_strict_int",
    "rows_to_json",
    "split_fields",
    "strip_line_end",
    "to_int_prefix",
    "to_int_strict",
    "trim_field",
]
