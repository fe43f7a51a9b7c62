"""Physical plans: parsers stay in one codegen stage, and scans read only what they need."""

from tablesync.operators import dialects, keyed
from tablesync.sources.tables import read_dataset_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsers_have_no_shuffle_and_no_python(spark, sf0001):
    lines = read_dataset_table(spark, sf0001, "export_lines")
    for df in (dialects.parse_lines_lenient(lines), dialects.parse_lines_strict(lines)):
        plan = _plan(df)
        assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
        assert plan.startswith("*(1) Project")


def test_column_pruning_reaches_the_scan(spark, sf0001):
    landing = read_dataset_table(spark, sf0001, "staff_landing")
    plan = _plan(landing.select("id").where("id > 5"))
    assert "ReadSchema: struct<id:bigint>" in plan and "PushedFilters: [IsNotNull(id), GreaterThan(id,5)]" in plan


def test_one_row_per_key_aggregates_before_the_shuffle(spark, sf0001):
    landing = read_dataset_table(spark, sf0001, "staff_landing").where("id IS NOT NULL")
    plan = _plan(keyed.one_row_per_key(landing, ["id"]))
    assert "partial_max" in plan
