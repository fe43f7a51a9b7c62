"""Mirrors, clean syncs and nightly runs on a few rows each."""

import datetime as dt
import uuid

import pytest

from tablesync.operators import periods
from tablesync.sinks.catalog import replace_named_table, upsert_named_table

STAFF = "id long, name string, age long, city string, department string, salary long"


def staff(spark, *rows):
    return spark.createDataFrame([(i, name, None, "Oslo", "ops", salary) for i, name, salary in rows], STAFF)


def test_headcount_covers_months_without_a_change(spark):
    rows = [(1, dt.date(2024, 1, 31), None, "ops", 5), (2, dt.date(2024, 1, 3), dt.date(2024, 2, 29), "ops", None),
            (2, dt.date(2024, 2, 29), None, None, 7), (3, dt.date(2024, 4, 2), None, "", 1)]
    found = periods.month_end_headcount(
        spark.createDataFrame(rows, "id long, valid_from date, valid_to date, department string, salary long")
    )
    by_month = {(r.month_end.month, r.department): (r.employees, r.unknown_salary, int(r.payroll)) for r in found.collect()}
    assert by_month == {
        (1, "ops"): (2, 1, 5), (2, "ops"): (1, 0, 5), (3, "ops"): (1, 0, 5), (4, "ops"): (1, 0, 5),
        (2, None): (1, 0, 7), (3, None): (1, 0, 7), (4, None): (1, 0, 7), (4, ""): (1, 0, 1),
    }
