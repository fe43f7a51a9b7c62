"""Folders of many small files are read in few tasks, and typed CSV files in one pass."""

import gzip

import pytest
from pyspark.sql import functions as F

from tablesync.sources import files
from tablesync.streaming import ingest


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("small")
    for i in range(1500):
        (root / f"{i}.csv").write_text(f"id,name\n{i},a\n" if i % 3 else f"\n{i},b\n\n")
    return str(root)


def test_text_is_read_in_few_tasks(spark, folder):
    lines = files.read_text_lines(spark, folder, base=folder)
    assert lines.rdd.getNumPartitions() <= files.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert lines.count() == 1000 * 2 + 500 * 3


def test_first_lines_go_without_a_second_pass(spark, folder):
    rows = files.read_csv_typed(spark, folder)
    assert "Exchange" not in rows._jdf.queryExecution().toString()
    assert sorted(r.id for r in rows.collect()) == list(range(1500))


def test_first_line_of_a_file_in_several_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "WHOLE_FILE_BYTES", 0)
    for name in "ab":
        (tmp_path / name).write_text("id,name\n" + "".join(f"{i},{'x' * 50}\n" for i in range(2000)))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert sorted(r.id for r in files.read_csv_typed(spark, str(tmp_path)).collect()) == sorted([*range(2000)] * 2)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_whole_files_give_the_lines_of_sparks_reader(spark, tmp_path, monkeypatch):
    # Made-up contents: all line ends, byte-order marks at the start and elsewhere, bytes that are no UTF-8.
    mark = b"\xef\xbb\xbf"
    contents = [b"", b"\n", mark, mark + b"\n", mark + mark + b"x", b"a\r\nb\rc\n\nd", b"\r\r\n", b"\xff\xfe\x80\nz\xc3\xa9\n",
                b"a\x0bb\x0cc\x1c\xc2\x85d\n" + mark + b"e", b"long\n" * 100]
    for i, content in enumerate(contents):
        (tmp_path / f"{i} +%.txt").write_bytes(content)
    monkeypatch.setattr(files, "WHOLE_FILE_BYTES", 400)

    def rows(lines):
        return sorted(tuple(r) for r in lines.select("path", F.hex(F.col("value").cast("binary"))).collect())

    lines = files.read_text_lines(spark, str(tmp_path / "[0-8]*"))
    assert "format: text" not in lines._jdf.queryExecution().toString().lower()
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"x\ny\n"))
    usual = spark.read.text(str(tmp_path)).select(F.col("_metadata.file_path").alias("path"), "value")
    assert rows(files.read_text_lines(spark, str(tmp_path))) == rows(usual)


def test_driver_holds_no_list_of_small_files(spark, folder):
    lines = files.read_text_lines(spark, folder)
    assert lines.inputFiles() == []
    assert lines.select("path").distinct().count() == 1500


@pytest.mark.parametrize("whole_bytes", [0, 1 << 20])
def test_local_folder_gives_the_paths_and_lines_of_sparks_reader(spark, tmp_path, monkeypatch, whole_bytes):
    monkeypatch.setattr(files, "WHOLE_FILE_BYTES", whole_bytes)
    inner = tmp_path / "a é" / "k=1"
    inner.mkdir(parents=True)
    for name in ("p%q.csv", "[z]{1}.csv", "r+s t.csv", "_k=1", "_left_out", ".left_out"):
        for place in (tmp_path, inner):
            (place / name).write_text("\ufeffid\r\n1,x\ry\n\n", encoding="utf-8", newline="")
    for base in (None, str(tmp_path), str(inner)):
        found, expected = (files.read_text_lines(spark, p, base=base) for p in (str(tmp_path), [str(tmp_path)]))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
        assert found.count() == 8 * 4


def test_stream_looks_up_files_in_few_tasks(spark, folder, tmp_path):
    query = ingest.stream_lenient_ingest(spark, folder, str(tmp_path / "records"), str(tmp_path / "checkpoint"))
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages
    assert max(tracker.getStageInfo(s).numTasks for s in stages) <= files.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
