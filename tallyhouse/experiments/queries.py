"""Entry points for experiment analysis over a directory of raw feed tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.experiments import bootstrap, conversions, inference
from tallyhouse.feeds import ASSIGNMENTS, EVENTS
from tallyhouse.sources.dataset import Dataset


def experiment_user_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignment with its conversion flags and first publish time, as a base table for further analysis."""
    dataset = Dataset(spark, data_dir)
    return conversions.build_conversion_flags(
        dataset.current(ASSIGNMENTS), dataset.current(EVENTS)
    )


def experiment_readout_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the experiment readout joining on user ID only, so guest activity in other workspaces also counts."""
    dataset = Dataset(spark, data_dir)
    return conversions.build_readout(
        dataset.current(ASSIGNMENTS), dataset.current(EVENTS), conversions.USER_KEYS
    )


def experiment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each variant's publish conversion rate differs significantly from control."""
    return inference.compute_significance(
        _publish_conversions(Dataset(spark, data_dir))
    )


def experiment_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publish conversion rates with confidence intervals from a workspace-level cluster bootstrap."""
    return bootstrap.bootstrap_by_workspace(
        _publish_conversions(Dataset(spark, data_dir))
    )


def experiment_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publishes per user in the two weeks after assignment, CUPED-adjusted for the two weeks before."""
    dataset = Dataset(spark, data_dir)
    return inference.adjusted_lift(
        conversions.count_pre_post_publishes(
            dataset.current(ASSIGNMENTS), dataset.current(EVENTS)
        )
    )


def experiment_conversion_curve(
    spark: SparkSession, data_dir: str, observed_until: datetime | None = None
) -> DataFrame:
    """Return each variant's time-to-first-publish curve, which shows whether a lift only reflects earlier conversion.

    By default, the observation period ends at the latest event or assignment in the data.
    """
    dataset = Dataset(spark, data_dir)
    assignments = dataset.current(ASSIGNMENTS)
    events = dataset.current(EVENTS)
    latest_ts = (
        events.select("event_ts")
        .union(assignments.select("assigned_at"))
        .agg(F.max("event_ts"))
        .scalar()
    )
    cutoff_ts = F.lit(observed_until) if observed_until else latest_ts
    return inference.conversion_curve(
        conversions.build_conversion_flags(assignments, events), cutoff_ts
    )


def experiment_assignment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sample ratio mismatch, variant switching and mixed-variant workspaces per experiment."""
    return inference.assignment_health(Dataset(spark, data_dir).versions(ASSIGNMENTS))


def _publish_conversions(dataset: Dataset) -> DataFrame:
    return conversions.with_conversions(
        dataset.current(ASSIGNMENTS),
        dataset.current(EVENTS),
        goals={"publish": "published"},
    )
