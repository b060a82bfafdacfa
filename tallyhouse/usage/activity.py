"""Activity metrics. Distinct counts are exact and shuffle on the ID, so a high-volume day doesn't become a hot key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.functions.periods import utc_day, utc_week
from tallyhouse.operators.calendar import carry_forward


def daily_activity(events: DataFrame) -> DataFrame:
    """Count active users, active workspaces and publish events for each UTC day that has events."""
    return events.groupBy(utc_day("event_ts").alias("metric_date")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("workspace_id").alias("active_workspaces"),
        F.count_if(F.col("event_name") == "publish").alias("publish_events"),
    )


def rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute daily and trailing-window active users and stickiness (daily / longest window) for each active day.

    On any date a user is counted only through their most recent active day, so each active day is valid until the
    user's next one. This turns distinct counts into sums, and only aggregated counts are exploded over the windows.
    """
    max_days = max(window_days)
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    users_by_recency = (
        events.select("user_id", utc_day("event_ts").alias("day"))
        .distinct()
        .withColumn(
            "stands_for", F.least(F.datediff(next_active_day, "day"), F.lit(max_days))
        )
        .groupBy("day", "stands_for")
        .agg(F.count("*").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1)))
    )
    counts = (
        total(F.when(F.col("age") < days, F.col("users"))).alias(
            f"active_users_{days}d"
        )
        for days in (1, *window_days)
    )
    return (
        users_by_recency.groupBy(F.date_add("day", "age").alias("metric_date"))
        .agg(*counts)
        .filter("active_users_1d > 0")
        .withColumn(
            "stickiness", F.col("active_users_1d") / F.col(f"active_users_{max_days}d")
        )
    )


def growth_accounting(events: DataFrame) -> DataFrame:
    """Count active (new, retained, returning) and churned workspaces per week, including weeks with no activity."""
    previous_active_week = F.lag("week_start").over(
        Window.partitionBy("workspace_id").orderBy("week_start")
    )
    weekly = (
        events.select("workspace_id", utc_week("event_ts").alias("week_start"))
        .distinct()
        .withColumn("days_away", F.datediff("week_start", previous_active_week))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.isnull("days_away")).alias("new"),
            F.count_if(F.col("days_away") == 7).alias("retained"),
            F.count_if(F.col("days_away") > 7).alias("returning"),
        )
    )

    def count_workspaces(status: str, weeks_ago: int = 0) -> Column:
        return total(F.when(F.col("age") == weeks_ago, F.col(status)))

    return (
        carry_forward(weekly, "week_start", "week")
        .groupBy("week_start")
        .agg(
            *(
                count_workspaces(status).alias(f"{status}_workspaces")
                for status in ("active", "new", "retained", "returning")
            ),
            (
                count_workspaces("active", weeks_ago=1) - count_workspaces("retained")
            ).alias("lost_workspaces"),
        )
    )
