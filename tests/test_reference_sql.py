"""Every table query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from tablesync.plans import  landing_checks
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_approximations_are_within_bounds(spark, sf001, con):
    est = landing_checks.approx_distinct_ids(spark, sf001).first()
    exact, n = con.execute("SELECT count(DISTINCT id), count(*) FROM staff_landing").fetchone()
    assert abs(est.estimate - exact) <= 0.05 * exact and est.exact_rows == n
    for r in landing_checks.approx_text_length_quantiles(spark, sf001).collect():
        lengths = sorted(x for (x,) in con.execute(f"SELECT length({r.column_name}) FROM staff_landing "
                                                     f"WHERE {r.column_name} IS NOT NULL").fetchall())
        assert r.max_len == lengths[-1]
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in lengths
            ranks = [i for i, x in enumerate(lengths, 1) if x == value]
            assert min(abs(k - q * len(lengths)) for k in ranks) <= 0.01 * len(lengths) + 1


def test_sample_is_a_bounded_sub_multiset(spark, sf001):
    from tests.oracle import rows

    full = rows(landing_checks._landing(spark, sf001).collect())
    sample = rows(landing_checks.sample_landing_rows(spark, sf001).collect())
    n, p = sum(full.values()), 0.01
    assert not (sample - full)
    assert abs(sum(sample.values()) - p * n) <= 4 * (n * p * (1 - p)) ** 0.5
