"""Upserts and snapshot diffs for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of
from tallyhouse.operators.frames import union_by_name

INSERTED = "inserted"
UPDATED = "updated"
REMOVED = "removed"
UNCHANGED = "unchanged"
KEPT = "kept"


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the target with matched rows fully replaced and unmatched updates inserted; nothing is deleted.

    Keys must be unique on each side. ``action`` records whether a row was kept, updated or inserted.
    Rows with a null key never match, so they bypass the join to avoid skew.
    """
    value_columns = [name for name in target.columns if name not in keys]
    has_null_key = any_of(F.isnull(key) for key in keys)
    joined = _join_snapshots(
        target.filter(~has_null_key), updates.filter(~has_null_key), keys, value_columns
    )
    action = (
        F.when(F.isnull("after"), KEPT)
        .when(F.isnull("before"), INSERTED)
        .otherwise(UPDATED)
    )
    merged = joined.withColumn("row", F.coalesce("after", "before")).select(
        *keys, "row.*", action.alias("action")
    )
    null_key_dfs = (
        df.filter(has_null_key).select(
            *keys, *value_columns, F.lit(label).alias("action")
        )
        for df, label in ((target, KEPT), (updates, INSERTED))
    )
    return union_by_name([merged, *null_key_dfs])


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either snapshot, with its ``change`` type and ``before`` and ``after`` values."""
    change_type = (
        F.when(F.isnull("before"), INSERTED)
        .when(F.isnull("after"), REMOVED)
        .when(F.equal_null("before", "after"), UNCHANGED)
        .otherwise(UPDATED)
    )
    value_columns = [name for name in after.columns if name not in keys]
    return _join_snapshots(before, after, keys, value_columns).withColumn(
        "change", change_type
    )


def _join_snapshots(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    value_struct = F.struct(*value_columns)
    return before.select(*keys, value_struct.alias("before")).join(
        after.select(*keys, value_struct.alias("after")), list(keys), "full"
    )
