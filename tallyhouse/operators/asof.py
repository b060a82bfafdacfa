"""As-of lookups and range counts without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.periods import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    time_bucket,
)
from tallyhouse.operators import skew
from tallyhouse.session import materialize

BURST_COUNTERS = 2**16


def aggregate_as_of(
    timeline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_probe: Column,
    *,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
    maxima: Sequence[str] = (),
    ahead: bool = False,
    slot_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """For each probe row, aggregate all rows with the same key at or before its time (at or after, with ``ahead``).

    ``timeline`` is a union of fact rows, which populate the ``sums``, ``minima`` and ``maxima`` columns, and
    probe rows, which leave them null. Returns the probe rows with those columns populated. The maximum of a
    struct whose first field is the timestamp gives an as-of join; the difference of two sums gives a range count.

    Probes are never joined to individual facts, and no key is sorted in a single task. One window aggregates within
    each key and time bucket. A second accumulates totals across buckets, reading only one row per bucket.
    """
    aggregators = {
        **dict.fromkeys(
            sums,
            (F.sum, lambda current, prior: F.zeroifnull(current) + F.zeroifnull(prior)),
        ),
        **dict.fromkeys(minima, (F.min, F.least)),
        **dict.fromkeys(maxima, (F.max, F.greatest)),
    }
    sort_order = F.desc if ahead else F.asc
    bucket_keys = [*keys, "_slot"]

    bucket_window = Window.partitionBy(*bucket_keys).orderBy(sort_order(time_col))
    running_aggs = {
        name: agg_func(name).over(bucket_window)
        for name, (agg_func, _) in aggregators.items()
    }
    partial_totals = materialize(
        with_bounded_time_buckets(timeline, keys, time_col, slot_seconds)
        .withColumn("_probe", is_probe)
        .withColumns(
            {
                **running_aggs,
                "_closes_slot": F.isnull(F.lead(time_col).over(bucket_window)),
            }
        )
        .filter("_probe OR _closes_slot")
    )

    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = partial_totals.filter("_closes_slot").select(
        *bucket_keys,
        *(
            agg_func(name).over(prior_window).alias(f"_past_{name}")
            for name, (agg_func, _) in aggregators.items()
        ),
    )
    combined_aggs = {
        name: combine(name, f"_past_{name}")
        for name, (_, combine) in aggregators.items()
    }
    return (
        partial_totals.filter("_probe")
        .join(prior_totals, bucket_keys)
        .withColumns(combined_aggs)
        .select(*timeline.columns)
    )


def with_bounded_time_buckets(
    df: DataFrame, keys: Sequence[str], time_col: str, slot_seconds: int
) -> DataFrame:
    """Add an ascending time bucket, ``_slot``. A key's skewed buckets are split into about ``HOT_ROWS`` rows each."""
    micros = F.unix_micros(time_col)
    bucketed = df.withColumn(
        "_slot",
        time_bucket(time_col, slot_seconds) * (slot_seconds * MICROS_PER_SECOND),
    )
    # There are almost as many buckets as rows, so hash them into a fixed number of counters first.
    # Only a counter above the threshold can contain a skewed bucket.
    hashed = bucketed.withColumn(
        "_counter", F.pmod(F.xxhash64(*keys, "_slot"), BURST_COUNTERS)
    )
    hot_counters = materialize(
        hashed.groupBy("_counter").count().filter(F.col("count") > skew.HOT_ROWS)
    )
    if hot_counters.isEmpty():
        return bucketed
    candidates = hashed.join(F.broadcast(hot_counters), "_counter", "left_semi")
    width = F.floor((F.max(micros) - F.min(micros)) / F.count("*") * skew.HOT_ROWS) + 1
    hot_buckets = candidates.groupBy(*keys, "_slot").agg(
        F.when(F.count("*") > skew.HOT_ROWS, width).alias("_width")
    )
    hot_buckets = materialize(hot_buckets.filter("_width IS NOT NULL"))
    if not (size_bytes := skew.measure_bytes(hot_buckets)):
        return bucketed
    sub_bucket = micros - (micros - F.col("_slot")) % F.col("_width")
    with_widths = bucketed.join(
        skew.broadcast_if_small(hot_buckets, size_bytes), [*keys, "_slot"], "left"
    )
    return with_widths.withColumn("_slot", F.coalesce(sub_bucket, "_slot")).drop(
        "_width"
    )
