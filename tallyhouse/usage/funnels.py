"""Activation funnels from signup to publish."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import map_lookup
from tallyhouse.functions.numbers import total
from tallyhouse.functions.periods import (
    SECONDS_PER_HOUR,
    month_label,
    seconds_between,
    utc_day,
    utc_month,
    utc_week,
)
from tallyhouse.operators.asof import with_bounded_time_buckets
from tallyhouse.operators.asof import aggregate_as_of
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.session import materialize

# Activation stages in funnel order, mapping each event name to its output column prefix.
STAGES = {
    "signup": "signup",
    "create_project": "created_project",
    "upload_asset": "uploaded_asset",
    "generate_asset": "generated_asset",
    "publish": "published",
}


def daily_funnel(events: DataFrame, stages: Mapping[str, str] = STAGES) -> DataFrame:
    """Count the workspaces with each stage's event per active day. Stages are counted independently.

    A bitmask per workspace and day avoids one distinct count per stage, each of which would duplicate the input.
    """
    stage_bit = map_lookup(
        "event_name", {event: 1 << index for index, event in enumerate(stages)}
    )
    stage_counts = (
        total(F.bit_get("stages", F.lit(index))).alias(f"{stage}_workspaces")
        for index, stage in enumerate(stages.values())
    )
    return (
        events.groupBy(utc_day("event_ts").alias("metric_date"), "workspace_id")
        .agg(F.bit_or(stage_bit).alias("stages"))
        .groupBy("metric_date")
        .agg(*stage_counts)
    )


def ordered_funnel(
    events: DataFrame,
    stages: Mapping[str, str] = STAGES,
    slot_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Count the workspaces that completed each stage in order, grouped by the week they entered the funnel.

    Events with equal timestamps count as in order. To avoid sorting a workspace's events in a single task,
    each time bucket is reduced to a small lookup array from the stage completed before the bucket to the
    stage completed after it. These arrays, at most one per bucket, are then folded in time order.
    """
    event_names = list(stages)
    stage_numbers = range(1, len(event_names) + 1)
    stage_events = events.filter(F.col("event_name").isin(event_names)).select(
        "workspace_id",
        "event_ts",
        F.array_position(F.lit(event_names), F.col("event_name"))
        .cast("int")
        .alias("stage"),
    )
    stage_events = with_bounded_time_buckets(
        stage_events, ["workspace_id"], "event_ts", slot_seconds
    ).withColumnRenamed("_slot", "slot")

    # "reach" is the last stage of the longest in-order sequence starting at this event within its bucket.
    lookahead_window = Window.partitionBy("workspace_id", "slot").orderBy(
        F.desc("event_ts"), F.desc("stage")
    )
    is_stage = {stage: F.col("stage") == stage for stage in stage_numbers}
    furthest_stage_from = {
        stage: F.max(F.when(is_stage[stage], F.col("reach"))) for stage in stage_numbers
    }
    stage_events = stage_events.withColumn("reach", F.col("stage"))
    for stage in reversed(stage_numbers[:-1]):
        furthest_stage = F.when(
            is_stage[stage], furthest_stage_from[stage + 1].over(lookahead_window)
        )
        stage_events = stage_events.withColumn(
            "reach", F.coalesce(furthest_stage, "reach")
        )

    buckets = stage_events.groupBy("workspace_id", "slot").agg(
        F.array(*furthest_stage_from.values()).alias("leads_to"),
        F.min(F.when(is_stage[1], F.col("event_ts"))).alias("entered_at"),
    )
    sorted_buckets = F.sort_array(F.collect_list(F.struct("slot", "leads_to")))
    completed_stages = F.aggregate(
        sorted_buckets,
        F.lit(0),
        lambda acc, bucket: F.coalesce(F.get(bucket["leads_to"], acc), acc),
    )
    return (
        buckets.groupBy("workspace_id")
        .agg(completed_stages.alias("done"), F.min("entered_at").alias("entered_at"))
        .filter("entered_at IS NOT NULL")
        .groupBy(utc_week("entered_at").alias(f"{stages[event_names[0]]}_week"))
        .agg(
            *(
                F.count_if(F.col("done") >= n).alias(f"{stages[event]}_workspaces")
                for n, event in zip(stage_numbers, event_names)
            )
        )
    )


def time_to_first_publish(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute signups, conversions and exact median and p90 time to first publish per signup month and channel."""
    timeline = events.filter(F.col("event_name").isin("signup", "publish")).select(
        "user_id",
        "event_ts",
        F.when(F.col("event_name") == "publish", F.col("event_ts")).alias(
            "published_at"
        ),
    )
    is_signup = F.isnull("published_at")
    signups = (
        aggregate_as_of(
            timeline,
            ["user_id"],
            "event_ts",
            is_signup,
            minima=["published_at"],
            ahead=True,
        )
        .groupBy("user_id")
        .agg(
            F.min("event_ts").alias("signed_up_at"),
            F.min("published_at").alias("published_at"),
        )
    )
    cohort_keys = ["signup_month", "acquisition_channel"]
    wait_counts = materialize(
        signups.join(users.select("user_id", "acquisition_channel"), "user_id", "left")
        .groupBy(
            utc_month("signed_up_at").alias("signup_month"),
            F.coalesce("acquisition_channel", F.lit("unknown")).alias(
                "acquisition_channel"
            ),
            seconds_between("signed_up_at", "published_at").alias("wait"),
        )
        .agg(F.count("*").alias("users"))
    )
    cohort_sizes = wait_counts.groupBy(*cohort_keys).agg(
        F.sum("users").alias("signed_up_users"),
        total(F.when(F.isnotnull("wait"), F.col("users"))).alias("published_users"),
    )
    percentiles = exact_percentiles(
        wait_counts,
        cohort_keys,
        "wait",
        "users",
        {"median_seconds": 50, "p90_seconds": 90},
    )
    return cohort_sizes.join(percentiles, cohort_keys, "left").withColumn(
        "signup_month", month_label("signup_month")
    )
