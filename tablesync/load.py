"""Load text, CSV or export files into a named table: ``python -m tablesync.load --help``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablesync.operators import dialects
from tablesync.plans.jobs import add_load_timestamp
from tablesync.schemas import STAFF_CSV_SCHEMA, STAFF_SCHEMA, declared_struct, nullable_copy
from tablesync.sinks.catalog import replace_named_table
from tablesync.sources.files import read_csv_typed, read_text_lines


def schema_from_file(spark: SparkSession, path: str) -> StructType:
    """The schema that a JSON file declares: an object whose only key holds ``name``, ``type`` and ``mode`` of each field."""
    text = "\n".join(row.value for row in spark.read.text(path, wholetext=True).collect())
    declared = json.loads(text)
    if not isinstance(declared, dict) or len(declared) != 1:
        raise ValueError(f"{path} must hold one JSON object with a single key")
    (fields,) = declared.values()
    rows = [("file", i, f["name"], f["type"], f.get("mode")) for i, f in enumerate(fields)]
    columns = "schema_name string, position int, field_name string, field_type string, field_mode string"
    return declared_struct(spark.createDataFrame(rows, columns), "file")


DIALECTS = {
    "lenient": "records, with integers read as far as they go (needs --schema)",
    "strict": "records, and a malformed integer fails the load",
    "csv": "records of files with a header line, with bad integers as nulls",
    "text": "lines as they are, with the time of the load",
}


def _rows(spark: SparkSession, dialect: str, files: str, schema: StructType | None) -> DataFrame:
    if dialect == "text":
        return add_load_timestamp(read_text_lines(spark, files).select("value"))
    if dialect == "csv":
        return read_csv_typed(spark, files, schema or STAFF_CSV_SCHEMA)
    if dialect == "strict":
        return dialects.parse_lines_strict(read_text_lines(spark, files), schema or STAFF_SCHEMA, keep_columns=[])
    return dialects.parse_lines_lenient(read_text_lines(spark, files), keep_columns=[]).to(schema)


def run(spark: SparkSession, arguments: Sequence[str] | None = None) -> int:
    """Load as the command-line ``arguments`` say, and return the number of rows."""
    parser = argparse.ArgumentParser(prog="tablesync.load", description="Replace the rows of a table with those of files.")
    parser.add_argument("--input", required=True, help="folder or pattern of the files")
    parser.add_argument("--table", required=True, help="target table, as database.table; created if missing")
    parser.add_argument("--schema", help="JSON file that declares the table's columns")
    parser.add_argument("--dialect", choices=DIALECTS, default="lenient", help="; ".join(f"{k}: {v}" for k, v in DIALECTS.items()))
    given = parser.parse_args(arguments)
    if given.dialect == "lenient" and not given.schema:
        parser.error("the lenient dialect needs --schema")
    schema = nullable_copy(schema_from_file(spark, given.schema)) if given.schema else None
    return replace_named_table(_rows(spark, given.dialect, given.input, schema), given.table)


if __name__ == "__main__":
    session = SparkSession.builder.appName("tablesync-load").getOrCreate()
    print(f"{run(session)} rows loaded")
