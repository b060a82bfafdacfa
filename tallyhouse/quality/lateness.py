"""Event arrival lateness metrics. Only an event's first version counts; resends and corrections are ignored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import BATCH_ID, EVENTS
from tallyhouse.functions.periods import (
    drop_date,
    month_label,
    seconds_between,
    utc_day,
    utc_month,
)
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.operators.versions import earliest_versions

QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def days_late(valid_events: DataFrame) -> DataFrame:
    """Build a per-drop histogram of days from event to drop date. Drops with no date in their name are skipped."""
    dated_events = valid_events.filter(F.isnotnull(drop_date(BATCH_ID)))
    lateness = F.datediff(drop_date(BATCH_ID), "day").alias("days_late")
    drop_window = Window.partitionBy(BATCH_ID)
    cumulative_share = F.sum("event_count").over(
        drop_window.orderBy(F.desc("day"))
    ) / F.sum("event_count").over(drop_window)
    return (
        earliest_versions(dated_events, EVENTS.key)
        .groupBy(BATCH_ID, utc_day("event_ts").alias("day"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("workspace_id").alias("workspaces"),
        )
        .withColumn("cumulative_share", cumulative_share)
        .select(
            F.col(BATCH_ID).alias("batch_id"),
            lateness,
            "event_count",
            "workspaces",
            "cumulative_share",
        )
    )


def delay_quantiles(
    valid_events: DataFrame, loads: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate quantiles of the seconds from an event to its drop's first load, per month and overall ('ALL').

    The estimates use mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    first_loads = (
        loads.filter("loaded_at IS NOT NULL")
        .groupBy(F.col("batch_id").alias(BATCH_ID))
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    estimates = F.percentile_approx(
        seconds_between("event_ts", "loaded_at"), list(QUANTILES.values()), accuracy
    )
    return (
        earliest_versions(valid_events, EVENTS.key)
        .join(broadcast_if_small(first_loads), BATCH_ID)
        .withColumn("month", utc_month("event_ts"))
        .rollup("month")
        .agg(F.count("*").alias("event_count"), estimates.alias("estimates"))
        .select(
            F.coalesce(month_label("month"), F.lit("ALL")).alias("activity_month"),
            "event_count",
            *(
                F.get("estimates", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
