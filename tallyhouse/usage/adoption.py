"""Feature adoption metrics by day, user segment, plan and workspace."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.functions.periods import month_label, utc_day, utc_month
from tallyhouse.operators.skew import SALT, salted

SEGMENTS = ("region", "role", "is_enterprise")


def feature_adoption(events: DataFrame) -> DataFrame:
    """Count distinct users, distinct workspaces and events per UTC day and event name."""
    return events.groupBy(utc_day("event_ts").alias("metric_date"), "event_name").agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("workspace_id").alias("unique_workspaces"),
        F.count("*").alias("event_count"),
    )


def adoption_by_segment(events: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate feature usage by user region, role and enterprise flag, with an 'ALL' subtotal for each.

    Each user belongs to one segment, so user counts, event counts and values are additive. Only workspaces
    span segments, so only they need a distinct count after each row is exploded into its eight combinations.
    """
    keys = ["event_name", *SEGMENTS]
    segments = users.select(
        "user_id", *(F.col(name).cast("string") for name in SEGMENTS)
    )
    usage = (
        events.groupBy("event_name", "user_id", "workspace_id")
        .agg(F.count("*").alias("events"), F.sum("event_value").alias("value"))
        .join(segments, "user_id", "left")
        .fillna("unknown", SEGMENTS)
        .groupingSets(
            [[*keys, "user_id"], [*keys, "workspace_id"]],
            *keys,
            "user_id",
            "workspace_id",
        )
        .agg(F.sum("events").alias("events"), F.sum("value").alias("value"))
    )
    for name in SEGMENTS:
        usage = usage.withColumn(name, F.explode(F.array(name, F.lit("ALL"))))
    is_user_row = F.isnotnull("user_id")
    return usage.groupBy(*keys).agg(
        total(F.when(is_user_row, F.col("events"))).alias("event_count"),
        F.count("user_id").alias("unique_users"),
        F.count_distinct("workspace_id").alias("unique_workspaces"),
        total(F.when(is_user_row, F.col("value"))).alias("total_value"),
    )


def adoption_by_plan(events: DataFrame, plan_periods: DataFrame) -> DataFrame:
    """Aggregate monthly feature usage by the workspace's plan as of the event date, defaulting to 'none'.

    A workspace's plan periods don't overlap and there is at most one per batch, so the join does not fan out.
    """
    dated_events = events.select(
        "workspace_id", "user_id", "event_name", utc_day("event_ts").alias("day")
    )
    usage, plans = salted(dated_events, plan_periods, "workspace_id", spread_by="day")
    join_condition = F.expr(
        f"""usage.workspace_id = plan.workspace_id AND usage.{SALT} = plan.{SALT}
            AND day >= valid_from AND (valid_to IS NULL OR day < valid_to)"""
    )
    return (
        usage.alias("usage")
        .join(plans.alias("plan"), join_condition, "left")
        .groupBy(
            F.trunc("day", "month").alias("activity_month"),
            F.coalesce("plan_tier", F.lit("none")).alias("plan_tier"),
            "event_name",
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("usage.workspace_id").alias("unique_workspaces"),
        )
        .withColumn("activity_month", month_label("activity_month"))
    )


def top_workspaces(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top workspaces by event count for each month and feature, with their share of its events.

    Each group's total row is ranked with its workspaces and always ranks first. Each task applies the rank
    limit before the shuffle, so no window partition has to hold an entire group.
    """
    group_keys = ["month", "event_name"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("event_count"), F.asc_nulls_first("workspace_id")
    )
    top_ranked = (
        events.groupBy(
            utc_month("event_ts").alias("month"),
            "event_name",
            "workspace_id",
            "user_id",
        )
        .agg(F.count("*").alias("events"))
        .groupingSets(
            [group_keys, [*group_keys, "workspace_id"]], *group_keys, "workspace_id"
        )
        .agg(F.sum("events").alias("event_count"), F.count("*").alias("unique_users"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n + 1)
    )
    return top_ranked.select(
        month_label("month").alias("activity_month"),
        "event_name",
        (F.col("rank") - 1).alias("place"),
        "workspace_id",
        "event_count",
        "unique_users",
        (F.col("event_count") / F.first("event_count").over(rank_window)).alias(
            "event_share"
        ),
    ).filter("place > 0")
