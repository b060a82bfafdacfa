"""Entry points that apply one cleaning operator to a whole raw feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import ASSIGNMENTS, SUBSCRIPTIONS, TICKETS, USERS
from tallyhouse.operators.cleaning import sanitize_rows, tidy_subscriptions
from tallyhouse.operators.validation import is_valid
from tallyhouse.operators.versions import last_loaded
from tallyhouse.sources.dataset import Dataset

_POSITION_EXPRS = ("_batch_id AS batch_id", "_line_no AS line_no")


def sanitize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw user history, including invalid rows, masked for use outside bronze."""
    users = sanitize_rows(Dataset(spark, data_dir).raw(USERS), USERS)
    return users.selectExpr(
        *_POSITION_EXPRS, "user_id", "email", "full_name", "acquisition_channel"
    )


def normalize_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the plan tier and status of raw subscriptions, and flag each row's validity before and after."""
    validated = (
        Dataset(spark, data_dir)
        .raw(SUBSCRIPTIONS)
        .withColumn("was_valid", is_valid(SUBSCRIPTIONS))
    )
    revalidated = tidy_subscriptions(validated).withColumn(
        "now_valid", is_valid(SUBSCRIPTIONS)
    )
    return revalidated.selectExpr(
        *_POSITION_EXPRS,
        "subscription_id",
        "plan_tier",
        "status",
        "was_valid",
        "now_valid"
    )


def normalize_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw ticket history with cleaned text and fingerprints, to trace feedback across batches."""
    tickets = sanitize_rows(Dataset(spark, data_dir).raw(TICKETS), TICKETS)
    return tickets.selectExpr(
        *_POSITION_EXPRS, "ticket_id", "feedback_text", "user_comment", "feedback_hash"
    )


def latest_by_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw assignment per experiment and user, by load time rather than batch id."""
    dataset = Dataset(spark, data_dir)
    latest = last_loaded(
        dataset.raw(ASSIGNMENTS), dataset.table("drop_loads"), ASSIGNMENTS.key
    )
    value_columns = ("workspace_id", "experiment_name", "variant", "assigned_at")
    return latest.selectExpr(
        *ASSIGNMENTS.key, *value_columns, *_POSITION_EXPRS, "_loaded_at"
    )
