"""Entry points that train and apply models on a directory of raw feed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import EVENTS, SUBSCRIPTIONS, TICKETS
from tallyhouse.functions.periods import utc_day
from tallyhouse.models.churn import predict_churn
from tallyhouse.models.segments import cluster_workspaces
from tallyhouse.models.themes import discover_themes
from tallyhouse.models.topics import TopicModel
from tallyhouse.revenue.history import with_validity_intervals
from tallyhouse.session import materialize
from tallyhouse.sources.dataset import Dataset
from tallyhouse.support.classifier import TEXT_COLUMN
from tallyhouse.support.keywords import KeywordClassifier


def ticket_topic_model(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2026, 3, 1)
) -> DataFrame:
    """Train on staff-labelled tickets created before ``held_out_from``, holding out later ones, and classify all tickets."""
    dataset = Dataset(spark, data_dir)
    in_train_period = utc_day("created_at") < held_out_from
    split = (
        F.when(F.isnull("topic"), "unlabelled")
        .when(in_train_period, "train")
        .otherwise("held_out")
    )
    tickets = materialize(
        dataset.current(TICKETS)
        .join(dataset.table("ticket_labels"), "ticket_id", "left")
        .select(
            "ticket_id",
            TEXT_COLUMN,
            "priority",
            "topic",
            "sentiment",
            split.alias("split"),
        )
    )
    model = TopicModel.fit(tickets.filter("split = 'train'"))
    predictions = model.classify(tickets.drop("topic", "sentiment"))
    return predictions.select("ticket_id", "split", "topic", "sentiment", "confidence")


def feedback_theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring themes in tickets that match no keyword rule, as candidates for new topics."""
    return discover_themes(
        KeywordClassifier().classify(Dataset(spark, data_dir).current(TICKETS))
    )


def workspace_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 1)
) -> DataFrame:
    """Return each active workspace's churn probability and actual outcome for the four weeks starting at ``cutoff``."""
    dataset = Dataset(spark, data_dir)
    tickets = KeywordClassifier().classify(dataset.current(TICKETS))
    return predict_churn(
        dataset.current(EVENTS),
        tickets,
        with_validity_intervals(dataset.versions(SUBSCRIPTIONS)),
        cutoff,
    )


def workspace_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster workspaces into four segments by product feature usage."""
    return cluster_workspaces(Dataset(spark, data_dir).current(EVENTS))
