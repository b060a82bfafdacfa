"""Sessionization of user events based on an inactivity timeout.

An automation account can produce a large share of all traffic in one unbounded session. To avoid sorting its
events in a single task, they are bucketed by time and only the bucket boundaries enter the per-user window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.periods import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
)
from tallyhouse.operators.asof import with_bounded_time_buckets
from tallyhouse.session import materialize

IDLE_SECONDS = 1_800
START, END = "start", "end"


def with_sessions(events: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Add ``session_start`` to each event. A gap of more than ``idle_seconds`` ends a session.

    The bucket width equals the timeout, so a user's events in one bucket belong to the same session. The
    input is checkpointed; pass only the required columns.
    """
    bucketed_events = materialize(events).withColumn(
        "_slot", time_bucket("event_ts", idle_seconds)
    )
    user_window = Window.partitionBy("user_id").orderBy("_slot")
    gap = micros_between(F.lag("last_ts").over(user_window), "first_ts")
    bucket_sessions = (
        bucketed_events.groupBy("user_id", "_slot")
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
        .withColumn(
            "opens",
            F.when(
                F.isnull(gap) | (gap > idle_seconds * MICROS_PER_SECOND),
                F.col("first_ts"),
            ),
        )
        .select(
            "user_id", "_slot", F.max("opens").over(user_window).alias("session_start")
        )
    )
    return bucketed_events.join(bucket_sessions, ["user_id", "_slot"]).drop("_slot")


def with_sessions_by_user(
    events: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Add ``session_start`` like ``with_sessions``, in a single shuffle. Each user's events must fit in one task."""
    user_window = Window.partitionBy("user_id").orderBy("event_ts")
    gap = micros_between(F.lag("event_ts").over(user_window), "event_ts")
    marked_events = events.withColumn(
        "_opens",
        F.when(gap <= idle_seconds * MICROS_PER_SECOND, None).otherwise(
            F.col("event_ts")
        ),
    )
    return marked_events.withColumn(
        "session_start", F.max("_opens").over(user_window)
    ).drop("_opens")


def user_sessions(events: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Return each session's start and end time, entry and exit events, and event, publish and project counts."""
    event_struct = F.struct("event_ts", "event_id", "event_name")
    project_stats = (
        with_sessions(
            events.select(
                "user_id", "event_ts", "event_id", "event_name", "project_id"
            ),
            idle_seconds,
        )
        .groupBy("user_id", "session_start", "project_id")
        .agg(
            F.min(event_struct).alias("entry"),
            F.max(event_struct).alias("exit"),
            F.count("*").alias("events"),
            F.count_if(F.col("event_name") == "publish").alias("publishes"),
        )
    )
    return project_stats.groupBy("user_id", "session_start").agg(
        F.max("exit")["event_ts"].alias("session_end"),
        F.min("entry")["event_name"].alias("entry_event"),
        F.max("exit")["event_name"].alias("exit_event"),
        F.sum("events").alias("event_count"),
        F.sum("publishes").alias("publish_events"),
        F.count("project_id").alias("projects"),
    )


def event_transitions(events: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Compute event transition counts and probabilities within sessions, including 'start' and 'end' states."""

    def make_transition(
        source: Column, target: Column, gap: Column | None = None
    ) -> Column:
        return F.struct(
            source.alias("from_event"),
            target.alias("to_event"),
            F.lit(gap).cast("bigint").alias("gap"),
        )

    event = F.col("event_name")
    prev_event = F.col("previous_name")
    gap = F.col("gap")
    is_same_session = gap <= idle_seconds * MICROS_PER_SECOND
    transitions = F.array(
        F.when(is_same_session, make_transition(prev_event, event, gap)).otherwise(
            make_transition(F.lit(START), event)
        ),
        F.when(~is_same_session, make_transition(prev_event, F.lit(END))),
        F.when(F.col("is_last"), make_transition(event, F.lit(END))),
    )
    transition_counts = (
        _with_previous_event(events)
        .select("user_id", F.inline(transitions))
        .filter("from_event IS NOT NULL")
        .groupBy("from_event", "to_event")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
            (F.avg("gap") / MICROS_PER_SECOND).alias("mean_gap_seconds"),
        )
    )
    probability = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_event")
    )
    return transition_counts.select(
        "from_event",
        "to_event",
        "transitions",
        "users",
        probability.alias("probability"),
        "mean_gap_seconds",
    )


def _with_previous_event(events: DataFrame) -> DataFrame:
    """Add ``previous_name``, ``gap`` (microseconds since the previous event) and ``is_last`` to each user's events."""

    def add_lag_columns(df: DataFrame, *partition_keys: str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy("event_ts", "event_id")
        return df.withColumns(
            {
                "previous_name": F.lag("event_name").over(window),
                "gap": micros_between(F.lag("event_ts").over(window), "event_ts"),
                "is_last": F.isnull(F.lead("event_ts").over(window)),
            }
        )

    user_events = events.select("user_id", "event_ts", "event_id", "event_name")
    bucketed_events = with_bounded_time_buckets(
        user_events, ["user_id"], "event_ts", SECONDS_PER_HOUR
    )
    lagged_events = add_lag_columns(bucketed_events, "user_id", "_slot").withColumn(
        "opens_slot", F.isnull("gap")
    )
    interior_events = lagged_events.filter("NOT opens_slot AND NOT is_last")
    boundary_events = lagged_events.filter("opens_slot OR is_last").withColumnsRenamed(
        {"previous_name": "local_name", "gap": "local_gap"}
    )
    resolved_boundaries = add_lag_columns(boundary_events, "user_id").withColumns(
        {
            "previous_name": F.coalesce("local_name", "previous_name"),
            "gap": F.coalesce("local_gap", "gap"),
        }
    )
    return interior_events.unionByName(
        resolved_boundaries.select(*interior_events.columns)
    )
