"""A replay that stops inside a step lists exactly its committed steps and goes on from there."""

import datetime as dt

import pytest

from tablesync.plans import stepwise

STAFF = "id long, name string, age long, city string, department string, salary long"


def test_progress_of_an_interrupted_replay(spark, tmp_path):
    # Made-up files in arrival order: the second has no records, the third repeats an id.
    files = spark.createDataFrame([(f"f{i}", dt.date(2026, 1, 1), dt.datetime(2026, 1, i)) for i in range(1, 5)],
                                  "path string, export_date date, delivered_at timestamp")
    rows = [("f1", 1, 1, "a"), ("f1", 2, None, "x"), ("f3", 1, 1, "b"), ("f3", 2, 1, "c"), ("f4", 1, 2, "d"), ("unknown", 1, 3, "e")]
    records = spark.createDataFrame([(p, n, i, v, None, None, None, None) for p, n, i, v in rows], f"path string, line_no long, {STAFF}")
    start, work = spark.createDataFrame([(2, "z", None, None, None, None)], STAFF), str(tmp_path / "work")

    def progress():
        return sorted(tuple(r) for r in stepwise.replay_progress(spark, files, work).collect())

    def stop_in_step_4(step):
        if step == 4:
            raise InterruptedError

    assert progress() == [(1, "f1", "resume", 0)]
    assert stepwise.replay_files_in_order(spark, records, files, work, stop_after=1) == 1
    with pytest.raises(InterruptedError):
        stepwise.replay_files_in_order(spark, records, files, work, before_commit=stop_in_step_4)
    committed = [(1, "f1", "committed", 1), (2, "f2", "committed", 0), (3, "f3", "committed", 2)]
    assert progress() == [*committed, (4, "f4", "resume", 0)]
    assert stepwise.replay_files_in_order(spark, records, files, work) == 1
    assert progress() == [*committed, (4, "f4", "committed", 1)]
    state = stepwise.state_after_steps(spark, start, work, stepwise.REPLAY_ORDER)
    assert sorted((r.id, r.name) for r in state.collect()) == [(1, "c"), (2, "d")]


def many_files(spark, count):
    start = dt.datetime(2026, 1, 1)
    files = [(f"f{i:04}", start.date(), start + dt.timedelta(minutes=i)) for i in range(count)]
    rows = [(path, 1, i % 50, f"n{i}", None, None, None, None) for i, (path, *_) in enumerate(files)]
    records = spark.createDataFrame(rows, "path string, line_no long, id long, name string, age long, city string, department string, salary long")
    return records, spark.createDataFrame(files, "path string, export_date date, delivered_at timestamp")


def test_stored_files_do_not_grow_with_the_steps(spark, tmp_path):
    records, files = many_files(spark, 400)
    assert stepwise.replay_files_in_order(spark, records, files, str(tmp_path / "work"), stop_after=150) == 150
    assert stepwise.replay_files_in_order(spark, records, files, str(tmp_path / "work")) == 250
    assert len([p for p in (tmp_path / "work").rglob("*")]) < 100
    assert stepwise.replay_progress(spark, files, str(tmp_path / "work")).where("status = 'committed'").count() == 400


def test_a_commit_that_broke_off_does_not_count(spark, tmp_path):
    records, files = many_files(spark, 123)
    work, start = tmp_path / "work", spark.createDataFrame([], STAFF)
    assert stepwise.replay_files_in_order(spark, records, files, str(work), stop_after=11) == 11
    (work / "commits" / "broken-off").write_text("11\n12")
    assert stepwise.last_committed(spark, str(work)) == 11
    assert stepwise.replay_files_in_order(spark, records, files, str(work)) == 112
    state = stepwise.state_after_steps(spark, start, str(work), stepwise.REPLAY_ORDER)
    assert {r.id: r.name for r in state.collect()} == {i % 50: f"n{i}" for i in range(123)}


def test_ready_steps_share_a_write(spark, tmp_path, monkeypatch):
    records, files = many_files(spark, 60)
    work, usual, flushes = str(tmp_path / "work"), stepwise._commit_log, []

    class Log:
        """Counts how often the log is flushed."""

        def __init__(self, inner):
            self.inner = inner

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def create(self, path):
            return Log(self.inner.create(path))

        def hflush(self):
            flushes.append(stepwise.last_committed(spark, work))
            self.inner.hflush()

    monkeypatch.setattr(stepwise, "_commit_log", lambda *a: (Log(usual(*a)[0]), usual(*a)[1]))
    monkeypatch.setattr(stepwise, "STEPS_PER_FLUSH", 25)

    def stop(step):
        if step == 58:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        stepwise.replay_files_in_order(spark, records, files, work, before_commit=stop)
    assert len(flushes) == 3
    assert stepwise.last_committed(spark, work) == 57
