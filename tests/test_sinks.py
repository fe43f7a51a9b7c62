"""Table sinks and keyed upserts: replacement, appends, reruns, failures and the upsert cases."""

import pytest
from tablesync.operators.landing import check_constraints
from tablesync.plans import stepwise
from tablesync.schemas import STAFF_SCHEMA
from tablesync.sinks.jdbc import create_table_ddl, merge_statement

PAIR = "id long, salary long"


UPSERT_CASES = [
    ("insert", [], [(1, 10)], [(1, 10)]),
    ("update", [(1, 10)], [(1, 20)], [(1, 20)]),
    ("update to null", [(1, 10)], [(1, None)], [(1, None)]),
    ("no delete", [(1, 10)], [(2, 20)], [(1, 10), (2, 20)]),
    ("empty input", [(1, 10)], [], [(1, 10)]),
    ("duplicate key", [], [(1, 30), (1, 20)], [(1, 30)]),
]


def _staff(spark, rows):
    return spark.createDataFrame(rows, STAFF_SCHEMA)


def test_stepwise_replay_resumes_to_the_same_state(spark, tmp_path):
    import datetime as dt

    files = spark.createDataFrame(
        [("a", dt.date(2025, 1, 2), dt.datetime(2025, 1, 3)), ("b", dt.date(2025, 1, 1), dt.datetime(2025, 1, 4))],
        "path string, export_date date, delivered_at timestamp",
    )
    rec = "path string, line_no long, id long, name string, age long, city string, department string, salary long"
    records = spark.createDataFrame(
        [("a", 1, 1, "new", 1, "c", "d", 1), ("a", 2, 1, "newer", 1, "c", "d", 2), ("b", 1, 1, "late old", 1, "c", "d", 3),
         ("b", 2, None, "x", 1, "c", "d", 4)], rec)
    start = _staff(spark, [(1, "start", 0, "c", "d", 0), (5, "kept", 0, "c", "d", 0)])
    replay, backfill = str(tmp_path / "replay"), str(tmp_path / "backfill")
    assert stepwise.replay_files_in_order(spark, records, files, replay, stop_after=1) == 1
    assert stepwise.replay_files_in_order(spark, records, files, replay) == 1
    got = {r.id: r.name for r in stepwise.state_after_steps(spark, start, replay, stepwise.REPLAY_ORDER).collect()}
    assert got == {1: "late old", 5: "kept"}
    stepwise.backfill_by_export_date(spark, records, files, backfill)
    got = {r.id: r.name for r in stepwise.state_after_steps(spark, start, backfill, stepwise.BACKFILL_ORDER).collect()}
    assert got == {1: "newer", 5: "kept"}


def test_jdbc_statements_quote_identifiers():
    ddl = create_table_ddl("staff", STAFF_SCHEMA)
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS `staff` (`id` INT NOT NULL, `name` VARCHAR(100)")
    assert ddl.endswith("PRIMARY KEY (`id`))")
    mysql = merge_statement("staff", "stage", ["id", "name"], dialect="mysql")
    assert mysql == ("INSERT INTO `staff` (`id`, `name`) SELECT `id`, `name` FROM `stage` "
                     "ON DUPLICATE KEY UPDATE `name` = VALUES(`name`)")
    ansi = merge_statement("staff", "stage", ["id", "name"])
    assert 'MERGE INTO "staff" t USING "stage" s ON t."id" = s."id"' in ansi
    assert 'WHEN MATCHED THEN UPDATE SET "name" = s."name"' in ansi
