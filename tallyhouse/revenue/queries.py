"""Entry points for revenue reports over a directory of raw feed tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import SUBSCRIPTIONS
from tallyhouse.revenue import history, snapshot
from tallyhouse.sources.dataset import Dataset


def revenue_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current paying workspace count and monthly recurring revenue as a single row."""
    return snapshot.revenue_snapshot(Dataset(spark, data_dir).current(SUBSCRIPTIONS))


def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current and past-due revenue per plan tier and overall."""
    return snapshot.revenue_by_plan(Dataset(spark, data_dir).current(SUBSCRIPTIONS))


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's SCD Type 2 history, with one row per period of unchanged attributes."""
    return history.subscription_history(
        Dataset(spark, data_dir).versions(SUBSCRIPTIONS)
    )


def daily_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time paying workspace count and revenue for each day."""
    return history.daily_revenue(Dataset(spark, data_dir).versions(SUBSCRIPTIONS))


def revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue change into new, returning, expansion, contraction and churned revenue."""
    return history.revenue_movements(Dataset(spark, data_dir).versions(SUBSCRIPTIONS))


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly revenue of each cohort of paying workspaces, relative to its first month."""
    return history.net_revenue_retention(
        Dataset(spark, data_dir).versions(SUBSCRIPTIONS)
    )
