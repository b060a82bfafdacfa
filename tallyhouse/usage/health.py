"""Workspace health metrics, with one row per workspace."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.functions.periods import utc_day
from tallyhouse.operators.frames import union_by_name
from tallyhouse.revenue.snapshot import REVENUE, if_paying


def workspace_health(
    *,
    users: DataFrame,
    events: DataFrame,
    subscriptions: DataFrame,
    assignments: DataFrame,
    classified_tickets: DataFrame,
    report_day: date,
) -> DataFrame:
    """Summarize members, 28-day usage through ``report_day``, revenue, experiments and tickets per workspace.

    A workspace is ``at_risk`` if it has revenue but no events in those 28 days. Each feed is aggregated
    separately and the results are unioned, which avoids joins between feeds.
    """
    is_recent = utc_day("event_ts").between(report_day - timedelta(days=27), report_day)
    feed_metrics = union_by_name(
        [
            users.groupBy("workspace_id").agg(F.count("*").alias("members")),
            events.groupBy("workspace_id").agg(
                F.max("event_ts").alias("last_event_ts"),
                F.count_if(is_recent).alias("events_28d"),
                F.count_distinct(F.when(is_recent, F.col("user_id"))).alias(
                    "active_users_28d"
                ),
            ),
            subscriptions.groupBy("workspace_id").agg(
                F.sum(if_paying("seats")).alias("paid_seats"),
                F.sum(if_paying(REVENUE)).alias(REVENUE),
            ),
            assignments.groupBy("workspace_id").agg(
                F.count_distinct("experiment_id").alias("experiment_count")
            ),
            classified_tickets.groupBy("workspace_id").agg(
                F.count_if(F.col("resolution_status") != "resolved").alias(
                    "unresolved_tickets"
                ),
                F.count_if(F.col("sentiment") == "negative").alias("negative_tickets"),
            ),
        ]
    )
    agg_exprs = (
        (F.max if name == "last_event_ts" else total)(name).alias(name)
        for name in feed_metrics.columns[1:]
    )
    is_at_risk = (F.col(REVENUE) > 0) & (F.col("events_28d") == 0)
    return (
        feed_metrics.groupBy("workspace_id")
        .agg(*agg_exprs)
        .withColumn("at_risk", is_at_risk)
    )
