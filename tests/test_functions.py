"""Integer readings and field handling, checked against a plain-Python model of each rule."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesync.functions import csv_int32, is_strict_int, rows_to_json, split_fields, to_int_prefix, trim_field

INT64 = (-(2**63), 2**63 - 1)


def prefix_model(s):
    if re.match(r"[+-]?0[xX]", s):
        m = re.match(r"[+-]?0[xX]([0-9a-fA-F]+)", s)
        if not m:
            return None
        v = int(m.group(1), 16) * (-1 if s.startswith("-") else 1)
    else:
        m = re.match(r"[+-]?[0-9]+", s)
        if not m:
            return None
        v = int(m.group(0))
    return v if INT64[0] <= v <= INT64[1] else None


def strict_model(s):
    if not re.fullmatch(r"[+-]?[0-9]+(_[0-9]+)*", s):
        return None
    v = int(s.replace("_", ""))
    return v if INT64[0] <= v <= INT64[1] else None


def csv_model(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v <= 2**31 - 1 else None


EXAMPLES = ["92000junk", "12.9", "0x1A", "-0x1a", "0X", "0xg", "1_000", "+07", "NULL", "", "-", "N/A", "NaN",
            "61_000", "007", "3000000000", "9223372036854775807", "9223372036854775808", "-9223372036854775808",
            "0xFFFFFFFFFFFFFFFF", "0x7FFFFFFFFFFFFFFF", "-0x8000000000000000", "0x0000000000000000001", "+-5",
            "1__0", "_1", "1_", "٣", "12\r"]


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_examples_match_the_rules(spark):
    assert _eval(spark, EXAMPLES, to_int_prefix) == [prefix_model(s) for s in EXAMPLES]
    strict = _eval(spark, EXAMPLES, lambda c: F.when(is_strict_int(c), F.regexp_replace(c, "_", "").cast("long")))
    assert strict == [strict_model(s) for s in EXAMPLES]
    assert _eval(spark, EXAMPLES, csv_int32) == [csv_model(s) for s in EXAMPLES]


numbers = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.from_regex(r"[+-]?(0[xX])?[0-9a-fA-F_.]{0,20}[a-z ]{0,3}", fullmatch=True),
    st.text(alphabet="0123456789+-_xX. aZ", max_size=12),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_integer_rules_agree_with_the_model(spark, values):
    assert _eval(spark, values, to_int_prefix) == [prefix_model(s) for s in values]
    assert _eval(spark, values, csv_int32) == [csv_model(s) for s in values]
    got = _eval(spark, values, is_strict_int)
    assert got == [strict_model(s) is not None for s in values]


def test_split_keeps_empty_fields_and_ignores_quotes(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), ('x,"p, q"',)], "v string")
    assert [r[0] for r in df.select(split_fields("v")).collect()] == [["a", "", "b", ""], [""], ["x", '"p', ' q"']]
    pipes = spark.createDataFrame([("a|b.c",)], "v string").select(split_fields("v", "|")).first()[0]
    assert pipes == ["a", "b.c"]


def test_trim_strips_the_field_whitespace_set_only(spark):
    # Made-up padded values: tab, CR, VT, FF, no-break space around text; a leading em space (U+2003) stays.
    df = spark.createDataFrame([("\t\r\x0b\x0c\xa0 Ada \xa0",), ("\u2003x",), ("",)], "v string")
    assert [r[0] for r in df.select(trim_field("v")).collect()] == ["Ada", "\u2003x", ""]


def test_json_keeps_nulls_and_exact_longs(spark):
    df = spark.createDataFrame([(9007199254740993, None, 'q"é')], "id long, age long, name string")
    text = df.select(rows_to_json(["id", "age", "name"])).first()[0]
    import json

    assert list(json.loads(text).items()) == [("id", 9007199254740993), ("age", None), ("name", 'q"é')]
