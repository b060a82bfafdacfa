"""Deduplicate rows by key, within and across batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import BATCH_ID, POSITION_COLUMNS
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.skew import broadcast_if_small


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``. Null is treated as a regular key value.

    Spark applies this limit both before and after the shuffle, so even a heavily duplicated key
    shuffles only one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row for each key within each batch."""
    return first_per_key(df, [*keys, BATCH_ID], POSITION_COLUMNS)


def earliest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's first row from its earliest batch."""
    return first_per_key(df, keys, [BATCH_ID, *POSITION_COLUMNS])


def latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's first row from its latest batch. Reloading an old batch can't undo a later correction."""
    return first_per_key(df, keys, [F.desc(BATCH_ID), *POSITION_COLUMNS])


def last_loaded(df: DataFrame, loads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's most recently loaded row, with ``_loaded_at``. Use when batch ids aren't chronological.

    ``loads`` has a ``batch_id`` and ``loaded_at`` per load. A missing load time sorts as the Unix epoch,
    and ties resolve to the first input row.
    """
    load_times = loads.groupBy(F.col("batch_id").alias(BATCH_ID)).agg(
        F.max("loaded_at").alias("_loaded_at")
    )
    loaded_at = F.coalesce("_loaded_at", F.timestamp_seconds(F.lit(0)))
    with_load_time = df.drop("_loaded_at").join(
        broadcast_if_small(load_times), BATCH_ID, "left"
    )
    return first_per_key(
        with_load_time, keys, [F.desc(loaded_at), BATCH_ID, *POSITION_COLUMNS]
    )
