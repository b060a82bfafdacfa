"""Attribute goal events to experiment assignments.

A conversion is any goal event at or after the assignment; the event's own experiment ID is ignored.
To avoid skew, assignments are never joined to individual events: one account can produce a large share of traffic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.functions.periods import SECONDS_PER_DAY, add_seconds
from tallyhouse.operators.asof import aggregate_as_of
from tallyhouse.operators.frames import union_by_name

# Maps each goal event to the name used for it in output columns.
GOALS = {"generate_asset": "generated", "publish": "published"}
USER_WORKSPACE_KEYS = ("user_id", "workspace_id")
USER_KEYS = ("user_id",)


def with_conversions(
    assignments: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str] = USER_WORKSPACE_KEYS,
    goals: Mapping[str, str] = GOALS,
) -> DataFrame:
    """Add a boolean conversion flag per goal. The window is open-ended, so only the latest goal event is needed."""
    latest_goal_times = (
        events.filter(F.col("event_name").isin(*goals))
        .groupBy(*join_keys)
        .agg(*(F.max(_event_ts_if(event)).alias(goal) for event, goal in goals.items()))
    )
    flags = {
        goal: F.coalesce(F.col(goal) >= F.col("assigned_at"), F.lit(False))
        for goal in goals.values()
    }
    return assignments.join(latest_goal_times, list(join_keys), "left").withColumns(
        flags
    )


def build_readout(
    assignments: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str] = USER_WORKSPACE_KEYS,
) -> DataFrame:
    """Return assigned users, converted users per goal and the publish rate by experiment ID, name and variant."""
    conversion_counts = (
        F.count_if(goal).alias(f"{goal}_users") for goal in GOALS.values()
    )
    return (
        with_conversions(assignments, events, join_keys)
        .groupBy("experiment_id", "experiment_name", "variant")
        .agg(F.count("*").alias("assigned_users"), *conversion_counts)
        .withColumn(
            "publish_conversion_rate",
            rounded_ratio("published_users", "assigned_users"),
        )
    )


def build_conversion_flags(assignments: DataFrame, events: DataFrame) -> DataFrame:
    """Return each assignment with a 0/1 flag per goal and the first publish timestamp at or after assignment."""
    goal_times = (_event_ts_if(event).alias(goal) for event, goal in GOALS.items())
    goal_events = events.filter(F.col("event_name").isin(*GOALS)).select(
        *USER_WORKSPACE_KEYS, F.col("event_ts").alias("at"), *goal_times
    )
    probes = assignments.selectExpr(
        *USER_WORKSPACE_KEYS, "assigned_at AS at", "experiment_id", "variant"
    )
    timeline = union_by_name([goal_events, probes])
    is_probe = F.isnotnull("variant")
    first_conversions = aggregate_as_of(
        timeline,
        USER_WORKSPACE_KEYS,
        "at",
        is_probe,
        minima=list(GOALS.values()),
        ahead=True,
    )
    return first_conversions.selectExpr(
        "experiment_id",
        "user_id",
        "variant",
        "at AS assigned_at",
        *(
            f"CAST({goal} IS NOT NULL AS int) AS {goal}_after_assignment"
            for goal in GOALS.values()
        ),
        "published AS first_publish_ts",
    )


def count_pre_post_publishes(
    assignments: DataFrame, events: DataFrame, window_days: int = 14
) -> DataFrame:
    """Count the user's publishes in the ``window_days`` days before and after each assignment.

    Both windows are half-open, ``[start, end)``. The counts are differences of a reverse cumulative publish count
    taken at three points: the start of the pre-period, the assignment, and the end of the post-period.
    """
    publishes = events.filter("event_name = 'publish'").selectExpr(
        *USER_WORKSPACE_KEYS, "event_ts AS at", "1L AS to_come"
    )
    probes = assignments.selectExpr("*", "explode(array(-1, 0, 1)) AS moment").select(
        *USER_WORKSPACE_KEYS,
        add_seconds(
            "assigned_at", F.col("moment") * window_days * SECONDS_PER_DAY
        ).alias("at"),
        "experiment_id",
        "variant",
        "moment",
    )
    timeline = union_by_name([publishes, probes])
    is_probe = F.isnotnull("moment")
    since_start, since_assignment, since_end = (
        F.max(F.when(F.col("moment") == offset, F.col("to_come")))
        for offset in (-1, 0, 1)
    )
    return (
        aggregate_as_of(
            timeline, USER_WORKSPACE_KEYS, "at", is_probe, sums=["to_come"], ahead=True
        )
        .groupBy("experiment_id", "user_id", "variant")
        .agg(
            (since_start - since_assignment).alias("before"),
            (since_assignment - since_end).alias("after"),
        )
    )


def _event_ts_if(event_name: str) -> Column:
    return F.when(F.col("event_name") == event_name, F.col("event_ts"))
