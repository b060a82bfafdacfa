"""Entry points for usage analytics over a directory of raw feed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import ASSIGNMENTS, EVENTS, SUBSCRIPTIONS, TICKETS, USERS
from tallyhouse.revenue.history import plan_periods
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.lake import Lake
from tallyhouse.support.keywords import KeywordClassifier
from tallyhouse.usage import (
    activity,
    adoption,
    attribution,
    funnels,
    health,
    retention,
    sessions,
    sketches,
)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users, active workspaces and publish events without writing a table."""
    return activity.daily_activity(Dataset(spark, data_dir).current(EVENTS))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts and stickiness."""
    return activity.rolling_active_users(Dataset(spark, data_dir).current(EVENTS))


def workspace_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned workspaces per week."""
    return activity.growth_accounting(Dataset(spark, data_dir).current(EVENTS))


def ordered_activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the workspaces that completed each of the five activation stages in order, by signup week."""
    return funnels.ordered_funnel(Dataset(spark, data_dir).current(EVENTS))


def time_to_first_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from signup to first publish by signup month and acquisition channel."""
    dataset = Dataset(spark, data_dir)
    return funnels.time_to_first_publish(
        dataset.current(EVENTS), dataset.current(USERS)
    )


def workspace_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workspace's cohort and a summary of its active months."""
    return retention.workspace_cohorts(Dataset(spark, data_dir).current(EVENTS))


def workspace_retention_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for dashboards that expect ``cohort_size`` to count only each month's active workspaces."""
    return retention.workspace_retention(
        Dataset(spark, data_dir).current(EVENTS), whole_cohort=False
    )


def user_retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention by acquisition channel."""
    dataset = Dataset(spark, data_dir)
    return retention.user_retention_by_channel(
        dataset.current(USERS), dataset.current(EVENTS)
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, using a 30-minute inactivity timeout."""
    return sessions.user_sessions(Dataset(spark, data_dir).current(EVENTS))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive events, including session starts and ends."""
    return sessions.event_transitions(Dataset(spark, data_dir).current(EVENTS))


def publish_path_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's removal effect on the probability of publishing."""
    return attribution.removal_effects(event_transitions(spark, data_dir))


def adoption_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feature usage by region, role and enterprise flag, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return adoption.adoption_by_segment(dataset.current(EVENTS), dataset.current(USERS))


def adoption_by_plan_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feature usage by the workspace's plan as of the event date."""
    dataset = Dataset(spark, data_dir)
    return adoption.adoption_by_plan(
        dataset.current(EVENTS), plan_periods(dataset.versions(SUBSCRIPTIONS))
    )


def top_workspaces_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten workspaces by event count for each feature and month."""
    return adoption.top_workspaces(Dataset(spark, data_dir).current(EVENTS))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HLL sketches, then estimate daily, weekly and monthly active counts from the sketches alone."""
    sketch_table = Lake.scratch(spark).table(
        "gold", "daily_sketches", sketches.DAILY_SKETCH_SCHEMA
    )
    sketch_table.overwrite(
        sketches.daily_sketches(Dataset(spark, data_dir).current(EVENTS))
    )
    return sketches.estimate_active_counts(sketch_table.read())


def approx_feature_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly user overlap for each pair of features."""
    return sketches.estimate_feature_overlap(Dataset(spark, data_dir).current(EVENTS))


def workspace_health(
    spark: SparkSession, data_dir: str, report_day: date = date(2026, 3, 31)
) -> DataFrame:
    """Summarize all five feeds in one row per workspace, flagging paying workspaces that are inactive."""
    dataset = Dataset(spark, data_dir)
    return health.workspace_health(
        users=dataset.current(USERS),
        events=dataset.current(EVENTS),
        subscriptions=dataset.current(SUBSCRIPTIONS),
        assignments=dataset.current(ASSIGNMENTS),
        classified_tickets=KeywordClassifier().classify(dataset.current(TICKETS)),
        report_day=report_day,
    )
