"""Properties: upserts match a dictionary model and are idempotent; results do not depend on
partitioning; a key holding a third of all rows is reduced exactly."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync.operators import dialects, keyed, landing

PAIR = "id long, salary long"

pairs = st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(-3, 3))), max_size=12)


def _model(target, source):
    state = dict(target)
    winners = {}
    for k, v in source:
        winners[k] = max(winners.get(k, (False, None)), (True, v), key=lambda t: (t[1] is not None, t[1] or 0))
    for k, (_, v) in winners.items():
        state[k] = v
    return sorted(state.items(), key=str)


@settings(max_examples=25, deadline=None)
@given(pairs, pairs)
def test_merge_matches_a_dictionary_model_and_is_idempotent(spark, target_rows, source_rows):
    target_rows = list(dict(target_rows).items())
    target = spark.createDataFrame(target_rows, PAIR)
    source = spark.createDataFrame(source_rows, PAIR)
    once = keyed.merge_by_key(target, source, ["id"])
    twice = keyed.merge_by_key(once, source, ["id"])
    expected = _model(target_rows, source_rows)
    assert sorted((tuple(r) for r in once.collect()), key=str) == expected
    assert sorted((tuple(r) for r in twice.collect()), key=str) == expected


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    from tablesync.sources.tables import read_dataset_table

    lines = read_dataset_table(spark, sf0001, "export_lines")
    base = sorted(dialects.parse_lines_lenient(lines).collect(), key=str)
    conflicts = sorted(landing.key_conflicts(read_dataset_table(spark, sf0001, "staff_landing")).collect(), key=str)
    for n in (1, 3, 16):
        assert sorted(dialects.parse_lines_lenient(lines.repartition(n)).collect(), key=str) == base
        shuffled = read_dataset_table(spark, sf0001, "staff_landing").repartition(n)
        assert sorted(landing.key_conflicts(shuffled).collect(), key=str) == conflicts


def test_a_hot_key_with_a_third_of_the_rows(spark):
    # Made-up rows: id 7 carries a third of them, with two distinct versions.
    rows = [(7, "hot", 1, "c", "d", i % 2) for i in range(3000)]
    rows += [(i, "cold", 1, "c", "d", 1) for i in range(100, 6100)]
    df = spark.createDataFrame(rows, "id long, name string, age long, city string, department string, salary long")
    conflicts = {r.id: r for r in landing.key_conflicts(df.repartition(12)).collect()}
    assert set(conflicts) == {7}
    hot = conflicts[7]
    assert (hot.distinct_rows, hot.total_rows, hot.diff_columns) == (2, 3000, ["salary"])
    winners = {r.id: r.salary for r in keyed.one_row_per_key(df.repartition(12), ["id"]).collect()}
    assert winners[7] == 1 and len(winners) == 6001
