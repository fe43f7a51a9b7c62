"""Line transform hooks: JVM-side column hooks and Python functions give the same records."""

import json

import pytest
from pyspark.sql import functions as F

from tablesync.functions import rows_to_json
from tablesync.operators import dialects, hooks
from tablesync.schemas import STAFF_SCHEMA

# Made-up lines of a user's own format: key=value pairs, with a comment and an unfinished line.
LINES = ["# staff", "id=1;name=Ada;age=41", "id=2;name=Bo", "id"]


def pairs(line):
    """A user's hook: the pairs of a line, or nothing if it holds none."""
    found = dict(pair.split("=") for pair in line.split(";") if "=" in pair)
    return {key: int(value) if value.isdecimal() else value for key, value in found.items()} or None


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "line_no long, value string")


def test_python_json_hook(spark, lines):
    rows = hooks.transform_lines_json(lines, lambda v: json.dumps(pairs(v)) if pairs(v) else None, STAFF_SCHEMA, keep=["line_no"])
    assert [(r.line_no, r.id, r.name, r.age, r.city) for r in rows.orderBy("line_no").collect()] == [
        (1, 1, "Ada", 41, None),
        (2, 2, "Bo", None, None),
    ]


def test_column_hook_agrees_with_the_lenient_dialect(spark):
    exports = spark.createDataFrame([("id,name",), ("1,Ada,41,Oslo,Finance,61000",), ("2,Bo,x,Lima,Ops,7junk",)], "value string")

    @hooks.column_hook
    def lenient_json(line):
        return F.when(dialects.keeps_line(line, 6), rows_to_json(dialects.lenient_values(line)))

    by_column = hooks.transform_lines_json(exports, lenient_json, STAFF_SCHEMA)
    assert sorted(by_column.collect()) == sorted(dialects.parse_lines_lenient(exports).collect())
    assert "BatchEvalPython" not in by_column._jdf.queryExecution().executedPlan().toString()


def test_map_lines_records_keeps_null_fields(spark, lines):
    rows = hooks.map_lines_records(lines, pairs, STAFF_SCHEMA, keep=["line_no"]).collect()
    assert {(r.line_no, r.id, r.age, r.salary) for r in rows} == {(1, 1, 41, None), (2, 2, None, None)}


def test_binding_fails_on_a_mistyped_record(spark):
    df = spark.createDataFrame([('{"id": "one"}',)], "value string")
    with pytest.raises(Exception):
        hooks.transform_lines_json(df, hooks.column_hook(lambda c: c), STAFF_SCHEMA).collect()


def test_schema_binding_and_counts(spark):
    df = spark.createDataFrame([("a", 1)], "name string, id long")
    bound = hooks.apply_declared_schema(df, STAFF_SCHEMA)
    assert bound.columns == list(STAFF_SCHEMA.names) and bound.first().age is None
    assert hooks.count_rows(bound).first().cnt == 1
    assert hooks.select_columns(bound, ["id", "name"]).columns == ["id", "name"]
