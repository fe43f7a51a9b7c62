"""JSON lines are bound only if they are one object."""

from tablesync.operators.schema import bind_json_records
from tablesync.schemas import STAFF_SCHEMA

# Made-up lines: each with the ids it may bind, none if it does not conform.
LINES = {
    '{"id": 1}': {1},
    ' {"id": 2, "other": {"id": 3}} ': {2},
    '{"id": 4} trailing': set(),
    '{"id": 5}{"id": 6}': set(),
    '{"id": 7}, {"id": 8}': set(),
    '{"id": 9}] [': set(),
    '{"id": 10}} {': set(),
    '{"id": 11, "id": 12}': {11, 12},
    "[1]": set(),
    "null": set(),
    "": set(),
}


def test_one_object_per_line(spark):
    lines = spark.createDataFrame([(line, line) for line in LINES], "line string, value string")
    for row in bind_json_records(lines, STAFF_SCHEMA).collect():
        assert row.valid == bool(LINES[row.line]), row.line
        assert row.id in (LINES[row.line] or {None}), row.line
