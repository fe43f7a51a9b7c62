"""Checks and reductions of the landing table, where reruns repeat whole rows and one
id may carry several different rows.

Every result here is an aggregation with a map-side partial step, so a hot id or
value (a department holding a quarter of all rows) is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablesync.functions.text import code_points
from tablesync.schemas import STAFF_COLUMNS, VALUE_COLUMNS

INT32_MIN = -2147483648
INT32_MAX = 2147483647
MAX_TEXT_CHARS = 100


def exact_duplicates(df: DataFrame, columns: Sequence[str] = STAFF_COLUMNS) -> DataFrame:
    """Whole rows that occur more than once, with their number of copies (nulls group together)."""
    cols = list(columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def distinct_rows(df: DataFrame, columns: Sequence[str] = STAFF_COLUMNS) -> DataFrame:
    """One copy of each distinct whole row."""
    return df.select(*columns).distinct()


def _takes_several_values(c: str) -> Column:
    """Aggregate: true when ``c`` takes more than one value in the group, null counting as a value."""
    col = F.col(c)
    return (F.min(col) != F.max(col)) | (F.max(col.isNull()) & F.max(col.isNotNull()))


def key_conflicts(
    df: DataFrame, key: str = "id", value_columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Keys with more than one distinct row, their row counts and the columns that differ."""
    cols = [key, *value_columns]
    rows = df.where(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("_copies").alias("total_rows"),
        *[F.coalesce(_takes_several_values(c), F.lit(False)).alias(f"_d_{c}") for c in value_columns],
    )
    diff = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in value_columns]))
    return per_key.where(F.col("distinct_rows") > 1).select(
        key, "distinct_rows", F.col("total_rows").cast("bigint").alias("total_rows"), diff.alias("diff_columns")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, empty texts, distinct non-null values, integer range and longest text.

    All statistics come from one aggregation over the table; the result is then
    unpivoted into one row per column.
    """
    stats = []
    fields = df.schema.fields
    for f in fields:
        c = F.col(f.name)
        is_text = isinstance(f.dataType, StringType)
        stats += [
            F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__nulls"),
            (F.count(F.when(c == "", 1)) if is_text else F.lit(0).cast("bigint")).alias(f"{f.name}__empty"),
            F.count_distinct(c).alias(f"{f.name}__distinct"),
            (F.lit(None).cast("bigint") if is_text else F.min(c).cast("bigint")).alias(f"{f.name}__min"),
            (F.lit(None).cast("bigint") if is_text else F.max(c).cast("bigint")).alias(f"{f.name}__max"),
            (F.max(code_points(c)).cast("int") if is_text else F.lit(None).cast("int")).alias(f"{f.name}__chars"),
        ]
    wide = df.agg(*stats)
    per_column = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__nulls").alias("null_count"),
                F.col(f"{f.name}__empty").alias("empty_count"),
                F.col(f"{f.name}__distinct").alias("distinct_count"),
                F.col(f"{f.name}__min").alias("min_int"),
                F.col(f"{f.name}__max").alias("max_int"),
                F.col(f"{f.name}__chars").alias("max_chars"),
            )
            for f in fields
        ]
    )
    return wide.select(F.inline(per_column))


def constraint_rules(
    id_col: str = "id",
    text_columns: Sequence[str] = ("name", "city", "department"),
    int_columns: Sequence[str] = ("id", "age", "salary"),
    max_chars: int = MAX_TEXT_CHARS,
) -> list[tuple[str, Column]]:
    """The SQL target's rules as ``(rule name, row breaks it)`` predicates, never null."""
    rules = [(f"{id_col}_null", F.col(id_col).isNull())]
    rules += [(f"{c}_too_long", F.coalesce(code_points(c) > max_chars, F.lit(False))) for c in text_columns]
    rules += [
        (f"{c}_out_of_range", F.coalesce(~F.col(c).between(INT32_MIN, INT32_MAX), F.lit(False)))
        for c in int_columns
    ]
    return rules


def check_constraints(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Number of rows breaking each rule, one row per rule, zero counts included."""
    rules = constraint_rules() if rules is None else rules
    counts = df.agg(*[F.count(F.when(pred, 1)).alias(f"r{i}") for i, (_, pred) in enumerate(rules)])
    entries = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violations")) for i, (name, _) in enumerate(rules)]
    )
    return counts.select(F.inline(entries))


def broken_rules(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Per row: the names of the rules it breaks, as an array (empty when it passes)."""
    rules = constraint_rules() if rules is None else rules
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules]))


def approx_distinct(df: DataFrame, column: str = "id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values, plus the exact row count."""
    return df.agg(
        F.approx_count_distinct(column, rsd).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_length_quantiles(
    df: DataFrame,
    columns: Sequence[str] = ("name", "city", "department"),
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate length percentiles (rank error about ``1/accuracy``) and the exact maximum."""
    aggs = []
    for c in columns:
        length = code_points(c)
        aggs += [
            F.percentile_approx(length, list(quantiles), accuracy).alias(f"{c}__q"),
            F.max(length).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    names = ["p" + str(round(q * 100)) for q in quantiles]
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.get(F.col(f"{c}__q"), i).cast("int").alias(n) for i, n in enumerate(names)],
                F.col(f"{c}__max").cast("int").alias("max_len"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(entries))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bernoulli sample: every row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def missing_ids(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct rows without an id, with the one id whose known rows have the same name and city.

    Both compare without double quotes, surrounding spaces and letter case; null or empty
    ones match nothing. ``candidates`` is the number of matching ids; ``id`` is null unless
    there is exactly one. Ids are counted per name and city before the join, so a common
    name does not multiply rows.
    """

    def comparable(c: str) -> Column:
        text = F.lower(F.trim(F.replace(F.col(c), F.lit('"'), F.lit(""))))
        return F.when(text != "", text)

    person = [comparable(c).alias(f"_{c}") for c in ("name", "city")]
    ids = (
        known.where("id IS NOT NULL")
        .select("id", *person)
        .where("_name IS NOT NULL AND _city IS NOT NULL")
        .distinct()
        .groupBy("_name", "_city")
        .agg(F.min("id").alias("_id"), F.count(F.lit(1)).alias("_ids"))
    )
    wanted = rows.where("id IS NULL").select(*VALUE_COLUMNS).distinct()
    return wanted.select("*", *person).join(ids, ["_name", "_city"], "left").select(
        F.when(F.col("_ids") == 1, F.col("_id")).alias("id"), *VALUE_COLUMNS, F.coalesce("_ids", F.lit(0)).alias("candidates")
    )


def column_counts(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: its position, SQL type, rows, nulls and distinct other values.

    Values are counted one column after another, so a frequent value is combined before the shuffle.
    """
    counts = [F.count(F.lit(1)).alias("_rows")]
    for i, column in enumerate(table.columns):
        counts += [F.count(F.col(column)).alias(f"_filled{i}"), F.count_distinct(F.col(column)).alias(f"_distinct{i}")]
    rows = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(i + 1).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString().upper()).alias("column_type"),
            F.col("_rows").alias("cnt"),
            (F.col("_rows") - F.col(f"_filled{i}")).alias("null_count"),
            F.col(f"_distinct{i}").alias("distinct_count"),
        )
        for i, field in enumerate(table.schema.fields)
    ]
    return table.agg(*counts).select(F.explode(F.array(*rows)).alias("column")).select("column.*")
