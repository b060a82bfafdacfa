"""Subscription and revenue history, rebuilt from subscription versions (one row per subscription and drop).

A version is valid from its drop date until the next version's. Rather than being exploded into daily rows,
each version emits a positive delta when it starts and a negative delta when it ends. Deltas are aggregated
before windowing, so a workspace's partition has at most one row per drop regardless of its subscription count.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import BATCH_ID
from tallyhouse.functions.numbers import rounded_ratio, total
from tallyhouse.functions.periods import drop_date, month_label
from tallyhouse.operators.calendar import carry_forward
from tallyhouse.revenue.snapshot import REVENUE, if_paying

SUBSCRIPTION_COLUMNS = ("workspace_id", "plan_tier", "status", "seats", REVENUE)
TIERS_HIGHEST_FIRST = ("enterprise", "professional", "starter", "trial")


def subscription_history(versions: DataFrame) -> DataFrame:
    """Collapse consecutive unchanged versions into SCD Type 2 rows, each valid from its first drop to the next change."""
    subscription_window = Window.partitionBy("subscription_id")
    version_window = subscription_window.orderBy(BATCH_ID)
    tracked_values = F.struct(*SUBSCRIPTION_COLUMNS)
    period_starts = versions.withColumns(
        {
            "number": F.row_number().over(version_window),
            "past_last": F.count("*").over(subscription_window) + 1,
            "repeats": F.equal_null(
                tracked_values, F.lag(tracked_values).over(version_window)
            ),
        }
    ).filter("NOT repeats")
    return period_starts.select(
        "subscription_id",
        F.col(BATCH_ID).alias("from_batch_id"),
        F.lead(BATCH_ID).over(version_window).alias("to_batch_id"),
        *SUBSCRIPTION_COLUMNS,
        (
            F.coalesce(F.lead("number").over(version_window), "past_last")
            - F.col("number")
        ).alias("versions"),
    )


def with_validity_intervals(versions: DataFrame) -> DataFrame:
    """Add ``valid_from`` (inclusive) and ``valid_to`` (exclusive, null if open-ended) dates to each version.

    Drops whose name doesn't start with a date are excluded.
    """
    dated_versions = versions.withColumn("valid_from", drop_date(BATCH_ID)).filter(
        "valid_from IS NOT NULL"
    )
    version_window = Window.partitionBy("subscription_id").orderBy(BATCH_ID)
    return dated_versions.withColumn(
        "valid_to", F.lead("valid_from").over(version_window)
    )


def plan_periods(versions: DataFrame) -> DataFrame:
    """Return the periods during which each workspace's highest active ``plan_tier`` was unchanged."""
    is_active = F.col("status") == "active"
    tier_flags = {
        tier: (is_active & (F.col("plan_tier") == tier)).cast("int")
        for tier in TIERS_HIGHEST_FIRST
    }
    workspace_window = Window.partitionBy("workspace_id").orderBy("day")
    highest_tier = F.coalesce(
        *(
            F.when(F.sum(tier).over(workspace_window) > 0, tier)
            for tier in TIERS_HIGHEST_FIRST
        )
    )
    return (
        _workspace_deltas(with_validity_intervals(versions), tier_flags)
        .withColumn("plan_tier", highest_tier)
        .withColumn(
            "repeats",
            F.equal_null("plan_tier", F.lag("plan_tier").over(workspace_window)),
        )
        .filter("NOT repeats")
        .withColumn("valid_to", F.lead("day").over(workspace_window))
        .filter("plan_tier IS NOT NULL")
        .selectExpr("workspace_id", "plan_tier", "day AS valid_from", "valid_to")
    )


def daily_revenue(versions: DataFrame) -> DataFrame:
    """Compute the paying workspace count and revenue as of each day from the first drop to the last."""
    daily_deltas = (
        _revenue_transitions(with_validity_intervals(versions))
        .groupBy(F.col("day").alias("metric_date"))
        .agg(*_net_change_aggregates())
    )
    return (
        carry_forward(daily_deltas, "metric_date", "day")
        .groupBy("metric_date")
        .agg(F.sum("payers").alias("paid_workspaces"), F.sum("change").alias(REVENUE))
    )


def revenue_movements(versions: DataFrame) -> DataFrame:
    """Build the monthly MRR bridge from opening to closing revenue, classifying each workspace's movement."""
    movement_conditions = {
        "new": "before = 0 AND NOT has_paid",
        "returning": "before = 0 AND has_paid",
        "expansion": "before > 0 AND change > 0",
        "contraction": "after > 0 AND change < 0",
        "churned": "after = 0",
    }
    monthly_movements = (
        _revenue_transitions(_with_monthly_validity(versions))
        .withColumn(
            "has_paid",
            F.max("before").over(Window.partitionBy("workspace_id").orderBy("day")) > 0,
        )
        .groupBy("day")
        .agg(
            F.sum("change").alias("change"),
            *(
                F.sum(F.when(F.expr(condition), F.abs("change"))).alias(name)
                for name, condition in movement_conditions.items()
            ),
        )
    )
    is_same_month = F.col("age") == 0
    return (
        carry_forward(monthly_movements, "day", "month")
        .groupBy(month_label("day").alias("revenue_month"))
        .agg(
            total(F.when(~is_same_month, F.col("change"))).alias("opening_revenue"),
            *(
                total(F.when(is_same_month, F.col(name))).alias(f"{name}_revenue")
                for name in movement_conditions
            ),
            F.sum("change").alias("closing_revenue"),
        )
    )


def net_revenue_retention(versions: DataFrame) -> DataFrame:
    """Compute each cohort's monthly revenue as a ratio of its first month's revenue.

    A workspace's cohort is the first month in which it was paying at month end.
    """
    cohort_month = F.min(F.when(F.col("after") > 0, F.col("day"))).over(
        Window.partitionBy("workspace_id")
    )
    transitions = _revenue_transitions(_with_monthly_validity(versions)).withColumn(
        "cohort", cohort_month
    )
    deltas = transitions.groupBy("cohort", "day").agg(
        *_net_change_aggregates(), F.expr("sum(if(day = cohort, after, 0)) AS opening")
    )
    return (
        carry_forward(deltas, "day", "month")
        .filter("day >= cohort")
        .groupBy(
            month_label("cohort").alias("cohort_month"),
            month_label("day").alias("revenue_month"),
        )
        .agg(
            F.sum("payers").alias("paid_workspaces"),
            F.sum("change").alias(REVENUE),
            rounded_ratio(F.sum("change"), F.sum("opening")).alias("net_retention"),
        )
    )


def _with_monthly_validity(versions: DataFrame) -> DataFrame:
    return with_validity_intervals(versions).withColumns(
        {bound: F.trunc(bound, "month") for bound in ("valid_from", "valid_to")}
    )


def _net_change_aggregates() -> list[Column]:
    """Build aggregates over revenue transitions for the net change in paying workspaces and in revenue."""
    return [
        F.expr("count_if(after > 0) - count_if(before > 0) AS payers"),
        F.sum("change").alias("change"),
    ]


def _workspace_deltas(
    dated_versions: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute the net change in each measure per workspace and ``day`` as versions start and end."""
    boundaries = dated_versions.withColumns(dict(measures)).selectExpr(
        "*", "stack(2, valid_from, 1, valid_to, -1) AS (day, sign)"
    )
    signed_sums = (F.sum(F.col("sign") * F.col(name)).alias(name) for name in measures)
    return (
        boundaries.filter("day IS NOT NULL")
        .groupBy("workspace_id", "day")
        .agg(*signed_sums)
    )


def _revenue_transitions(dated_versions: DataFrame) -> DataFrame:
    """Compute a workspace's revenue ``before`` and ``after`` each ``day`` on which one of its versions starts or ends."""
    return (
        _workspace_deltas(dated_versions, {"change": F.zeroifnull(if_paying(REVENUE))})
        .withColumn(
            "after",
            F.sum("change").over(Window.partitionBy("workspace_id").orderBy("day")),
        )
        .withColumn("before", F.expr("after - change"))
    )
