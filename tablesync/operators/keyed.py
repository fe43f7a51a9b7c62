"""Keyed-sync logic as DataFrame transformations: reduce a source to one row per
key, merge it into a target by key, and describe or compare the outcome.

Reductions are ``groupBy(key).agg(max(struct(...)))``: a partial aggregate per
input partition, so a key that holds a large share of the source is combined
before the shuffle instead of being collected into one task.  Merges join two
inputs that are each unique per key, so no key can be hot in the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.schemas import KEY_COLUMNS, VALUE_COLUMNS


def one_row_per_key(
    df: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    order_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one whole row per key: the greatest by ``order_by``, then by the other columns.

    The winner is always one complete input row, so values of different rows are
    never mixed.  ``order_by`` columns need not be among the returned ``columns``.
    """
    keys = list(keys)
    out = [c for c in (columns or df.columns) if c not in keys]
    order = list(order_by) + [c for c in out if c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best").getField(c).alias(c) for c in out])


def merge_by_key(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    update_columns: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``source`` into ``target`` by key, returning the target's new contents.

    New keys are inserted; for existing keys the ``update_columns`` (default: every
    non-key column the two share) take the winning source row's values, nulls
    included; other target columns keep their values, and are null for new keys.
    Target rows whose key is not in the source are kept unchanged; nothing is
    deleted.  The result has the target's columns in the target's order.
    """
    keys = list(keys)
    if update_columns is None:
        update_columns = [c for c in source.columns if c in target.columns and c not in keys]
    update_columns = list(update_columns)
    winners = one_row_per_key(source, keys, order_by, columns=[*keys, *update_columns])
    incoming = winners.select(
        *keys, F.lit(True).alias("_incoming"), *[F.col(c).alias(f"_new_{c}") for c in update_columns]
    )
    merged = target.join(incoming, keys, "full")
    present = F.coalesce(F.col("_incoming"), F.lit(False))
    out = []
    for f in target.schema.fields:
        if f.name in keys:
            out.append(F.col(f.name))
        elif f.name in update_columns:
            out.append(F.when(present, F.col(f"_new_{f.name}")).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name))
    return merged.select(*out)


def rows_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Null-safe equality of two column lists: null equals null, text compared exactly."""
    same = F.lit(True)
    for a, b in zip(left, right):
        same = same & a.eqNullSafe(b)
    return same


def upsert_plan(
    source: DataFrame,
    target: DataFrame,
    key: str = "id",
    value_columns: Sequence[str] = VALUE_COLUMNS,
) -> DataFrame:
    """Per distinct non-null source key: 'insert', 'update' or 'unchanged', and its number of versions.

    A key is unchanged only when all its source rows equal the target row, which
    can only hold when it has one version, so one representative row per key is
    enough to decide, and the join to the target is between unique keys.
    """
    cols = [key, *value_columns]
    versions = (
        source.where(F.col(key).isNotNull())
        .select(*cols)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("versions"), F.max(F.struct(*value_columns)).alias("_row"))
    )
    current = target.select(key, F.lit(True).alias("_in_target"), F.struct(*value_columns).alias("_current"))
    joined = versions.join(current, key, "left")
    equal = rows_equal(
        [F.col("_row").getField(c) for c in value_columns], [F.col("_current").getField(c) for c in value_columns]
    )
    action = (
        F.when(F.col("_in_target").isNull(), "insert")
        .when((F.col("versions") == 1) & equal, "unchanged")
        .otherwise("update")
    )
    return joined.select(key, action.alias("action"), "versions")


def column_changes(
    source: DataFrame,
    target: DataFrame,
    key: str = "id",
    value_columns: Sequence[str] = VALUE_COLUMNS,
) -> DataFrame:
    """For each key a sync would update and whose source rows agree, the columns it would change.

    Keys with several distinct source rows have no fixed winner and are left out
    (``landing.key_conflicts`` lists them); new keys are inserts, not changes.
    """
    cols = [key, *value_columns]
    single = (
        source.where(F.col(key).isNotNull())
        .select(*cols)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_versions"), F.max(F.struct(*value_columns)).alias("_row"))
        .where(F.col("_versions") == 1)
    )
    current = target.select(key, F.struct(*value_columns).alias("_current"))
    changed = [
        (c, ~F.col("_row").getField(c).eqNullSafe(F.col("_current").getField(c))) for c in value_columns
    ]
    names = F.array_compact(F.array(*[F.when(flag, F.lit(c)) for c, flag in changed]))
    return (
        single.join(current, key)
        .select(key, names.alias("changed_columns"))
        .where(F.size("changed_columns") > 0)
    )


def upsert_change_counts(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """One-row summary of what a keyed sync of ``source`` into ``target`` would do."""
    plan = upsert_plan(source, target, key)
    read = source.agg(
        F.count(F.lit(1)).alias("rows_read"), F.count(F.when(F.col(key).isNull(), 1)).alias("null_id_rows")
    )
    by_action = plan.agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("action") == "insert", 1)).alias("inserts"),
        F.count(F.when(F.col("action") == "update", 1)).alias("updates"),
        F.count(F.when(F.col("action") == "unchanged", 1)).alias("unchanged"),
        F.count(F.when(F.col("versions") > 1, 1)).alias("conflicting_ids"),
    )
    untouched = (
        target.select(key)
        .join(source.where(F.col(key).isNotNull()).select(key).distinct(), key, "left_anti")
        .agg(F.count(F.lit(1)).alias("target_untouched"))
    )
    columns = [*read.columns, *by_action.columns, *untouched.columns]
    parts = [
        part.select(*[F.col(c) if c in part.columns else F.lit(None).cast("bigint").alias(c) for c in columns])
        for part in (read, by_action, untouched)
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def orphan_rows(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """Target rows whose key matches no non-null source key."""
    return target.join(source.where(F.col(key).isNotNull()).select(key).distinct(), key, "left_anti")


def reconcile(
    left: DataFrame,
    right: DataFrame,
    key: str = "id",
    value_columns: Sequence[str] = VALUE_COLUMNS,
    left_name: str = "only_keyed",
    right_name: str = "only_sql",
) -> DataFrame:
    """Keys present on one side only, or on both with different values, naming the differing columns."""
    l_side = left.select(key, F.lit(True).alias("_l"), *[F.col(c).alias(f"_l_{c}") for c in value_columns])
    r_side = right.select(key, F.lit(True).alias("_r"), *[F.col(c).alias(f"_r_{c}") for c in value_columns])
    both = l_side.join(r_side, key, "full")
    differs = [(c, ~F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}"))) for c in value_columns]
    any_diff = F.lit(False)
    for _, d in differs:
        any_diff = any_diff | d
    status = (
        F.when(F.col("_r").isNull(), left_name).when(F.col("_l").isNull(), right_name).when(any_diff, "differs")
    )
    diff_columns = F.when(
        status == "differs", F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in differs]))
    ).otherwise(F.array().cast("array<string>"))
    return both.select(key, status.alias("status"), diff_columns.alias("diff_columns")).where(
        F.col("status").isNotNull()
    )


def latest_per_key(
    records: DataFrame,
    order_by: Sequence[str],
    key: str = "id",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Each key's greatest record by ``order_by`` (for example business day, arrival, path, line)."""
    return one_row_per_key(records.where(F.col(key).isNotNull()), [key], order_by, columns)

