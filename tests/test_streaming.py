"""Streaming loads restart from their checkpoint without losing or repeating files."""

import os
from tablesync.streaming import ingest


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_a_replayed_batch_replaces_its_own_output(spark, tmp_path):
    target = str(tmp_path / "t")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    ingest.write_batch_partition(first, target, 0)
    ingest.write_batch_partition(first.limit(1), target, 1)
    ingest.write_batch_partition(first, target, 1)
    got = sorted(tuple(r) for r in ingest.read_batches(spark, target).collect())
    assert got == [(1, "a"), (1, "a"), (2, "b"), (2, "b")]


def test_json_feed_stream_splits_records_and_quarantine(spark, tmp_path):
    from tablesync.schemas import STAFF_SCHEMA

    folder = str(tmp_path / "feeds")
    # Made-up feed lines: a conforming record, a quoted number, broken JSON and a bare null.
    _write(folder, "d1/a.jsonl", '{"id": 1, "name": "Ada", "extra": [1]}\n{"id": "2"}\n{broken\nnull\n')
    target, quarantine, cp = str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "cp")
    ingest.stream_json_feed(spark, folder, STAFF_SCHEMA, target, quarantine, cp)
    ingest.stream_json_feed(spark, folder, STAFF_SCHEMA, target, quarantine, cp)
    records = [(r.path, r.id, r.name, r.age) for r in ingest.read_batches(spark, target).collect()]
    assert records == [("d1/a.jsonl", 1, "Ada", None)]
    assert sorted(r.value for r in ingest.read_batches(spark, quarantine).collect()) == sorted(['{"id": "2"}', "{broken", "null"])


def test_keyed_stream_never_lets_an_older_day_win(spark, tmp_path):
    import datetime as dt

    from tablesync.schemas import STAFF_SCHEMA

    folder, changes, cp = str(tmp_path / "in"), str(tmp_path / "changes"), str(tmp_path / "cp")
    manifest = spark.createDataFrame(
        [("new.csv", dt.date(2025, 2, 1), dt.datetime(2025, 2, 2)),
         ("late_old.csv", dt.date(2025, 1, 1), dt.datetime(2025, 3, 1))],
        "path string, export_date date, delivered_at timestamp",
    )
    start = spark.createDataFrame([(1, "start", 1, "c", "d", 0), (2, "kept", 1, "c", "d", 0)], STAFF_SCHEMA)
    # Made-up files: the newer day arrives first, a late file of an older day after it.
    _write(folder, "new.csv", "1,newer,30,c,d,10\n1,newest line,30,c,d,11\n")
    ingest.stream_upsert_keyed(spark, folder, manifest, changes, cp)
    _write(folder, "late_old.csv", "1,older,30,c,d,5\n3,fresh,30,c,d,7\n")
    ingest.stream_upsert_keyed(spark, folder, manifest, changes, cp)
    ingest.stream_upsert_keyed(spark, folder, manifest, changes, cp)
    got = {r.id: (r.name, r.salary) for r in ingest.keyed_state(spark, start, changes).collect()}
    assert got == {1: ("newest line", 11), 2: ("kept", 0), 3: ("fresh", 7)}


def test_redelivery_is_detected_across_many_file_splits(spark, tmp_path):
    import datetime as dt

    folder, target, seen, cp = (str(tmp_path / n) for n in ("in", "out", "seen", "cp"))
    # Made-up export lines, long enough to span many 1 KB splits.
    body = [f"{i},Name{i},30,City,Dept,{1000 + i}" for i in range(1, 400)]
    _write(folder, "orig.csv", "\n".join(body) + "\n")
    _write(folder, "resend.csv", "\n".join(body) + "\n")
    swapped = body[:200] + [body[201], body[200]] + body[202:]
    _write(folder, "other.csv", "\n".join(swapped) + "\n")
    manifest = spark.createDataFrame(
        [("orig.csv", dt.datetime(2025, 1, 1)), ("resend.csv", dt.datetime(2025, 1, 2)),
         ("other.csv", dt.datetime(2025, 1, 3))],
        "path string, delivered_at timestamp",
    )
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        ingest.stream_skip_redelivered(spark, folder, manifest, target, seen, cp)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    from collections import Counter

    got = Counter(r.path for r in ingest.read_batches(spark, target).collect())
    assert got == Counter({"orig.csv": 399, "other.csv": 399})


def test_a_batch_that_crashed_after_writing_is_replaced_on_restart(spark, tmp_path):
    from tablesync.schemas import STAFF_SCHEMA

    folder = str(tmp_path / "feeds")
    _write(folder, "d1/a.jsonl", '{"id": 1, "name": "Ada"}\n{"id": 2, "name": "Bo"}\n')
    target, quarantine, cp = str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "cp")
    # Made-up partial output of an attempt of batch 0 that died before its commit.
    stale = spark.createDataFrame([("d1/a.jsonl", 1, "Ada", None, None, None, None)],
                                  "path string, id long, name string, age long, city string, "
                                  "department string, salary long")
    ingest.write_batch_partition(stale, target, 0)
    ingest.stream_json_feed(spark, folder, STAFF_SCHEMA, target, quarantine, cp)
    got = sorted((r.id, r.name) for r in ingest.read_batches(spark, target).collect())
    assert got == [(1, "Ada"), (2, "Bo")]


def test_keyed_stream_reads_its_files_once_and_keeps_their_order(spark, tmp_path):
    import datetime as dt

    folder, changes, cp = (str(tmp_path / n) for n in ("in", "changes", "cp"))
    # Made-up export lines over many 1 KB splits; ids repeat, and the last line of each counts.
    _write(folder, "a.csv", "".join(f"{i % 7},n{i},30,c,d,{i}\n" for i in range(1000)))
    manifest = spark.createDataFrame([("a.csv", dt.date(2025, 1, 1), dt.datetime(2025, 1, 2))],
                                     "path string, export_date date, delivered_at timestamp")
    start = spark.createDataFrame([], "id long, name string, age long, city string, department string, salary long")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        query = ingest.stream_upsert_keyed(spark, folder, manifest, changes, cp)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 1000
    got = {r.id: r.name for r in ingest.keyed_state(spark, start, changes).collect()}
    assert got == {i % 7: f"n{i}" for i in range(993, 1000)}
