"""Entry points for data quality reports over a directory of raw feed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import EVENTS, FEEDS, USERS
from tallyhouse.operators.frames import union_by_name
from tallyhouse.quality import lateness, profiles, reconciliation, volumes
from tallyhouse.sources.dataset import Dataset


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in each raw feed."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        profiles.duplicate_keys(dataset.raw(feed), feed) for feed in FEEDS
    )


def blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values in every source column."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        profiles.blank_counts(dataset.raw(feed), feed.columns).select(
            F.lit(feed.name).alias("entity"), "*"
        )
        for feed in FEEDS
    )


def rule_violations_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per drop and validation rule, with the most frequent invalid value."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        profiles.rule_violations(dataset.raw(feed), feed) for feed in FEEDS
    )


def drop_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feed and regular drop, flagging counts far below or above those of the preceding drops."""
    dataset = Dataset(spark, data_dir)
    return volumes.volume_alerts({feed.name: dataset.raw(feed) for feed in FEEDS})


def quarantine_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per feed and drop by whether they were repaired or leave silver stale or incomplete."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        profiles.reject_outcomes(dataset.raw(feed), feed) for feed in FEEDS
    )


def record_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every correction that a later drop made to a record, with the changed columns."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        profiles.find_corrections(dataset.versions(feed), feed) for feed in FEEDS
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user and workspace ids that are referenced by fact tables but missing from the user dimension."""
    dataset = Dataset(spark, data_dir)
    facts = {feed.name: dataset.current(feed) for feed in FEEDS if feed != USERS}
    return profiles.orphan_references(facts, dataset.current(USERS), dataset.raw(USERS))


def reconcile_totals(
    spark: SparkSession, data_dir: str, tolerance: int = 0
) -> DataFrame:
    """Reconcile daily publish counts between bronze and the gold metrics, breaking down the difference by cause."""
    return reconciliation.reconcile_publishes(
        Dataset(spark, data_dir).valid(EVENTS), tolerance
    )


def event_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days late each drop's new events are, showing how far back published metrics can change."""
    return lateness.days_late(Dataset(spark, data_dir).valid(EVENTS))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 delay between an event and its first load."""
    dataset = Dataset(spark, data_dir)
    return lateness.delay_quantiles(dataset.valid(EVENTS), dataset.table("drop_loads"))
