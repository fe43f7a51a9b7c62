"""Monthly versions of a store against a plain version, month by month."""

import datetime as dt
import random

from tablesync.plans.monthly import monthly_versions

STAFF = "id long, name string, age long, city string, department string, salary long"


def test_records_are_read_once_for_all_months(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(rows):
        for batch in rows:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, "n", 1, "c", "d", 1, "f", dt.date(2026, 1 + i % 6, 1), dt.datetime(2026, 1 + i % 6, 2), i) for i in range(60)]
    records = spark.createDataFrame(rows, f"{STAFF}, path string, export_date date, delivered_at timestamp, line_no long")
    start = spark.createDataFrame([], STAFF)
    monthly_versions(spark, records.mapInArrow(count, records.schema), records, start, str(tmp_path / "store"), str(tmp_path / "newest"))
    assert read.value == 60
