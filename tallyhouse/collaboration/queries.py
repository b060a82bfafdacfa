"""Entry points for the collaboration graph over a directory of raw feed tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.collaboration import groups, influence
from tallyhouse.feeds import EVENTS
from tallyhouse.sources.dataset import Dataset


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of users connected by shared projects. Experiments should not split a group across variants."""
    return groups.collaboration_groups(
        groups.project_memberships(Dataset(spark, data_dir).current(EVENTS))
    )


def collaborator_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's centrality in the collaboration graph to identify each team's champions. Scores average 1."""
    return influence.compute_influence_scores(
        groups.project_memberships(Dataset(spark, data_dir).current(EVENTS))
    )
