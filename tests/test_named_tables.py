"""Loads, copies and upserts between named tables, and loads started from arguments."""

import json
import uuid

import pytest

from tablesync import load
from tablesync.sinks import catalog

STAFF = "id long, name string, age long, city string, department string, salary long"


@pytest.fixture
def database(spark, tmp_path):
    name = f"staff_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def _names(spark, table):
    return sorted((r.id, r.name) for r in spark.table(table).collect())


def test_copy_and_upsert_between_named_tables(spark, database):
    source, copy, store = (f"{database}.{t}" for t in ("source", "copy", "store"))
    rows = spark.createDataFrame([(1, "new", 1, "c", "d", 1), (3, "c", 1, "c", "d", 1)], STAFF)
    catalog.replace_named_table(rows, source)
    catalog.replace_named_table(rows.selectExpr("id + 1 AS id", "'old' AS name", "age", "city", "department", "salary"), store)
    assert catalog.copy_named_table(spark, source, copy) == 2
    catalog.upsert_named_table(spark, copy, store)
    assert _names(spark, store) == [(1, "new"), (2, "old"), (3, "c"), (4, "old")]
    with pytest.raises(ValueError):
        catalog.replace_named_table(rows.drop("age"), store)
    with pytest.raises(Exception, match="broken source"):
        catalog.replace_named_table(rows.selectExpr("id", "raise_error('broken source') || name AS name", *rows.columns[2:]), store)
    assert len(_names(spark, store)) == 4


def test_load_from_arguments(spark, tmp_path, database):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("id,name,age,city,department,salary\n1,Ann,30,Oslo,ops,10\n2,Bo,x,Oslo,ops,20\nshort\n")
    fields = [{"name": n, "type": t, "mode": "NULLABLE"} for n, t in (("name", "string"), ("id", "INTEGER"), ("age", "INT64"))]
    schema = tmp_path / "schema.json"
    schema.write_text(json.dumps({"any key": fields}, indent=1))
    arguments = ["--input", str(tmp_path / "in"), "--schema", str(schema), "--table", f"{database}.loaded"]
    assert load.run(spark, arguments) == 2 and load.run(spark, arguments) == 2
    loaded = spark.table(f"{database}.loaded")
    assert loaded.dtypes == [("name", "string"), ("id", "bigint"), ("age", "bigint")]
    assert sorted(map(tuple, loaded.collect())) == [("Ann", 1, 30), ("Bo", 2, None)]
    schema.write_text(json.dumps([fields]))
    with pytest.raises(ValueError):
        load.run(spark, arguments)
    with pytest.raises(SystemExit):
        load.run(spark, arguments[:4])
    assert loaded.count() == 2


def test_a_copy_takes_other_columns_and_a_failed_one_leaves_the_old_table(spark, database, monkeypatch):
    source, dest, managed = (f"{database}.{t}" for t in ("source", "dest", "managed"))
    catalog.replace_named_table(spark.createDataFrame([("x", 1.5)], "word string, share double"), source)
    catalog.replace_named_table(spark.range(3), dest)
    spark.range(4).write.saveAsTable(managed)

    sql = spark.sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text: sql("SELECT raise_error('stopped')").collect() if "_new_" in text else sql(text))
    with pytest.raises(Exception, match="stopped"):
        catalog.copy_named_table(spark, source, dest)
    monkeypatch.undo()
    assert spark.table(dest).columns == ["id"] and spark.table(dest).count() == 3

    for table in (dest, managed):
        assert catalog.copy_named_table(spark, source, table) == 1
        assert spark.table(table).dtypes == [("word", "string"), ("share", "double")]
        assert [tuple(r) for r in spark.table(table).collect()] == [("x", 1.5)]
    kept = [t.name for t in spark.catalog.listTables(database) if t.name.startswith("managed_old_")]
    assert len(kept) == 1 and spark.table(f"{database}.{kept[0]}").count() == 4


def test_an_upsert_between_named_tables_refuses_null_ids(spark, database):
    source, store = f"{database}.source", f"{database}.store"
    catalog.replace_named_table(spark.createDataFrame([(None, "a"), (2, "b")], "id long, name string"), source)
    catalog.replace_named_table(spark.createDataFrame([(2, "old")], "id long, name string"), store)
    with pytest.raises(Exception, match="null key"):
        catalog.upsert_named_table(spark, source, store)
    assert _names(spark, store) == [(2, "old")]


def test_text_csv_and_strict_loads_from_arguments(spark, tmp_path, database):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("id,name,age,city,department,salary\n1,Ann,30,Oslo,ops,10\n")
    (tmp_path / "bad.csv").write_text("1,Ann,thirty,Oslo,ops,10\n")

    def rows(dialect, files, table):
        load.run(spark, ["--dialect", dialect, "--input", str(tmp_path / files), "--table", f"{database}.{table}"])
        return [tuple(r) for r in spark.table(f"{database}.{table}").collect()]

    assert {v for v, _ in rows("text", "in", "notes")} == {"id,name,age,city,department,salary", "1,Ann,30,Oslo,ops,10"}
    assert len({at for _, at in rows("text", "in", "notes")}) == 1
    assert rows("csv", "in", "typed") == rows("strict", "in", "strict") == [(1, "Ann", 30, "Oslo", "ops", 10)]
    with pytest.raises(Exception, match="malformed integer"):
        rows("strict", "bad.csv", "strict")
    assert spark.table(f"{database}.strict").count() == 1
    with pytest.raises(SystemExit):
        load.run(spark, ["--dialect", "lenient", "--input", "x", "--table", f"{database}.typed"])
