"""Revenue metrics based on the current state of each subscription. Start and renewal dates are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.frames import union_by_name
from tallyhouse.session import create_local_df

REVENUE = "monthly_recurring_revenue"


def if_paying(column: str, status: str = "active") -> Column:
    """Return ``column`` for subscriptions with the given status and positive revenue, and null otherwise."""
    return F.when((F.col("status") == status) & (F.col(REVENUE) > 0), F.col(column))


def revenue_snapshot(subscriptions: DataFrame) -> DataFrame:
    """Return one row with the paying workspace count and total revenue, both 0 if no workspace is paying."""
    return subscriptions.agg(
        F.count_distinct(if_paying("workspace_id")).alias("paid_workspaces"),
        total(if_paying(REVENUE)).alias(REVENUE),
    )


def with_revenue_snapshot(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add or replace the current snapshot columns on every row, using a scalar subquery that is evaluated once."""
    snapshot = revenue_snapshot(subscriptions)
    enriched_df = df.drop(*snapshot.columns).withColumn(
        "_snapshot", snapshot.select(F.struct("*")).scalar()
    )
    return enriched_df.select("*", "_snapshot.*").drop("_snapshot")


def revenue_by_plan(subscriptions: DataFrame) -> DataFrame:
    """Compute the revenue snapshot and past-due revenue per plan tier and overall ('ALL')."""
    exploded_df = subscriptions.withColumn(
        "plan_tier", F.explode(F.array("plan_tier", F.lit("ALL")))
    )
    # The placeholder affects no aggregate; it guarantees an 'ALL' row even when there are no subscriptions.
    placeholder_df = create_local_df(
        subscriptions.sparkSession, [{"plan_tier": "ALL"}], "plan_tier string"
    )
    return (
        union_by_name([exploded_df, placeholder_df])
        .groupBy("plan_tier")
        .agg(
            F.count("status").alias("subscription_count"),
            F.count_distinct(if_paying("workspace_id")).alias("paid_workspaces"),
            total(if_paying("seats")).alias("paid_seats"),
            total(if_paying(REVENUE)).alias(REVENUE),
            total(if_paying(REVENUE, status="past_due")).alias("past_due_revenue"),
        )
    )
