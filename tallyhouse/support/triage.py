"""Duplicate detection and activity context for support ticket triage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.periods import SECONDS_PER_DAY, add_seconds
from tallyhouse.operators.asof import aggregate_as_of
from tallyhouse.operators.frames import union_by_name


def find_duplicate_texts(tickets: DataFrame) -> DataFrame:
    """Return one row per text shared by multiple tickets. Tickets are counted, never collected or self-joined."""
    earliest = F.min(F.struct("created_at", "ticket_id"))
    return (
        tickets.groupBy("feedback_hash")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_distinct("workspace_id").alias("workspaces"),
            F.count_if(F.col("resolution_status") != "resolved").alias(
                "unresolved_tickets"
            ),
            earliest["created_at"].alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            earliest["ticket_id"].alias("first_ticket_id"),
        )
        .filter("ticket_count > 1")
    )


def activity_context(tickets: DataFrame, events: DataFrame) -> DataFrame:
    """Return the author's last event in the workspace and the preceding 24 hours' event counts for each ticket.

    Each row is exploded into a user-level timeline and a workspace-level one (with an empty ``user_id``). Each count
    is the cumulative event count at ticket creation minus the cumulative count one day earlier.
    """
    keys = ["workspace_id", "user_id"]
    timeline_user_id = F.explode(F.array("user_id", F.lit("")))
    is_user_level = F.col("user_id") != ""
    facts = events.withColumn("user_id", timeline_user_id).select(
        *keys,
        F.col("event_ts").alias("at"),
        F.expr("1L AS so_far"),
        F.when(is_user_level, F.struct("event_ts", "event_id", "event_name")).alias(
            "latest"
        ),
    )
    probes = (
        tickets.withColumn("user_id", timeline_user_id)
        .withColumn("day_before", add_seconds("created_at", -SECONDS_PER_DAY))
        .selectExpr(
            *keys, "ticket_id", "stack(2, created_at, 1, day_before, -1) AS (at, sign)"
        )
    )
    timeline = union_by_name([facts, probes])
    is_probe = F.isnotnull("sign")
    as_of_df = aggregate_as_of(
        timeline, keys, "at", is_probe, sums=["so_far"], maxima=["latest"]
    )

    def count_events_24h(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sign") * F.col("so_far")))

    return as_of_df.groupBy("ticket_id").agg(
        *(
            F.max("latest")[name].alias(f"last_{name}")
            for name in ("event_id", "event_name", "event_ts")
        ),
        count_events_24h(is_user_level).alias("user_events_24h"),
        count_events_24h(~is_user_level).alias("workspace_events_24h"),
    )
