"""Entry points for support analytics over a directory of raw feed tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import EVENTS, TICKETS
from tallyhouse.sources.dataset import Dataset
from tallyhouse.support import replies, trends, triage
from tallyhouse.support.keywords import KeywordClassifier


def provider_reply_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged reply from the external classifier into typed fields or a failure reason."""
    decoded = replies.decode_replies(Dataset(spark, data_dir).table("provider_replies"))
    columns = (
        "reply_id",
        "ticket_id",
        "outcome",
        "topic",
        "summary",
        "sentiment",
        "severity_hint",
        "confidence",
    )
    return decoded.select(*columns).distinct()


def provider_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily topic trends from the external classifier; tickets without a valid reply are 'unknown'."""
    data = Dataset(spark, data_dir)
    return trends.topic_trends(
        replies.ReplyLogClassifier(data.table("provider_replies")).classify(
            data.current(TICKETS)
        )
    )


def support_topic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a topic's ticket count spikes above its trailing four-week baseline."""
    classified = KeywordClassifier().classify(Dataset(spark, data_dir).current(TICKETS))
    return trends.detect_topic_spikes(trends.topic_trends(classified))


def classifier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrices for the keyword rules and the external classifier against staff labels."""
    data = Dataset(spark, data_dir)
    rule_topics = (
        KeywordClassifier()
        .classify(data.current(TICKETS))
        .selectExpr("ticket_id", "topic AS rules")
    )
    labels = data.table("ticket_labels").selectExpr(
        "ticket_id", "topic AS labelled_topic"
    )
    provider_topics = replies.latest_predictions(
        data.table("provider_replies")
    ).selectExpr("ticket_id", "topic AS provider")
    predictions = rule_topics.join(labels, "ticket_id").join(
        provider_topics, "ticket_id", "left"
    )
    return trends.confusion_matrices(predictions, ["rules", "provider"])


def repeated_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate feedback texts, so that support can answer them together."""
    return triage.find_duplicate_texts(Dataset(spark, data_dir).current(TICKETS))


def ticket_activity_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author's last event and the preceding 24 hours' user and workspace event counts for each ticket."""
    data = Dataset(spark, data_dir)
    return triage.activity_context(data.current(TICKETS), data.current(EVENTS))
