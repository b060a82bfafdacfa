"""Approximate distinct user counts from HyperLogLog sketches, which can be merged without rescanning events."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import EVENT_NAMES
from tallyhouse.functions.periods import month_label, utc_day, utc_month

# 2^14 registers: a sketch takes at most 16 KB, and its standard error is 0.8%.
REGISTER_BITS = 14
DAILY_SKETCH_SCHEMA = "day date, event_count bigint, users binary, workspaces binary"


def daily_sketches(events: DataFrame) -> DataFrame:
    """Aggregate each UTC day into an event count and bounded-size user and workspace sketches."""
    return events.groupBy(utc_day("event_ts").alias("day")).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg("user_id", REGISTER_BITS).alias("users"),
        F.hll_sketch_agg("workspace_id", REGISTER_BITS).alias("workspaces"),
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated active users and workspaces by day, week and month."""
    periods_expr = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month')) AS (grain, period_start)"
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("workspaces")).alias(
                "approx_workspaces"
            ),
        )
    )


def estimate_feature_overlap(
    events: DataFrame, features: Sequence[str] = EVENT_NAMES
) -> DataFrame:
    """Estimate the user counts of the union and intersection of each feature pair, per month.

    Pairs come from the fixed feature list and are built from sketches, which avoids a self-join on events.
    """
    feature_pairs = F.lit([list(pair) for pair in combinations(sorted(features), 2)])
    sketch_pairs = (
        events.groupBy(utc_month("event_ts").alias("month"), "event_name")
        .agg(F.hll_sketch_agg("user_id", REGISTER_BITS).alias("users"))
        .groupBy("month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("event_name", "users"))).alias(
                "users"
            )
        )
        .withColumn("pair", F.explode(feature_pairs))
        .selectExpr("month", "users", "pair[0] AS feature_a", "pair[1] AS feature_b")
        .selectExpr("*", "users[feature_a] AS a", "users[feature_b] AS b")
        .dropna()
    )
    size_a, size_b, union_size = (
        F.hll_sketch_estimate(sketch) for sketch in ("a", "b", F.hll_union("a", "b"))
    )
    return sketch_pairs.select(
        month_label("month").alias("activity_month"),
        "feature_a",
        "feature_b",
        union_size.alias("approx_either_users"),
        F.greatest(
            F.least(size_a + size_b - union_size, size_a, size_b, union_size), F.lit(0)
        ).alias("approx_both_users"),
    )
