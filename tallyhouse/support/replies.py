"""Decode an external classifier's JSON replies without assuming they match the expected schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.versions import first_per_key
from tallyhouse.support.classifier import PREDICTION_COLUMNS

OK = "ok"


def decode_replies(replies: DataFrame) -> DataFrame:
    """Replace ``http_status`` and ``body`` with ``outcome`` and the prediction columns.

    The outcome is no_reply, http_error, malformed (not exactly one JSON object) or ok. A field that is
    missing or has the wrong JSON type becomes null without affecting the others.
    """
    # Spark's parser stops after the first value. Parsing the body as the first of two array elements
    # detects trailing content; the second element is a checksum, which the body can't spoof.
    checksum = F.xxhash64("body")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_object = F.rlike("body", F.lit(r"\A\s*\{")) & (
        F.try_variant_get("_parsed", "$[1]", "bigint") == checksum
    )
    outcome = (
        F.when(F.isnull("http_status"), "no_reply")
        .when(F.col("http_status") != 200, "http_error")
        .when(is_object, OK)
        .otherwise("malformed")
    )
    return (
        replies.withColumn("_parsed", F.try_parse_json(wrapped_body))
        .withColumn("outcome", outcome)
        .withColumns(
            {
                name: F.when(F.col("outcome") == OK, _extract_json_field(name))
                for name in PREDICTION_COLUMNS
            }
        )
        .drop("_parsed", "http_status", "body")
    )


def latest_predictions(replies: DataFrame) -> DataFrame:
    """Return the prediction from each ticket's latest valid reply."""
    valid_replies = decode_replies(replies).filter(F.col("outcome") == OK)
    latest = first_per_key(
        valid_replies, ["ticket_id"], [F.desc("received_at"), F.desc("reply_id")]
    )
    return latest.select("ticket_id", *PREDICTION_COLUMNS)


@dataclass(frozen=True)
class ReplyLogClassifier:
    """Reads predictions from an external classifier's reply log, to avoid paying for the same call twice."""

    replies: DataFrame
    name: str = "external"

    def classify(self, tickets: DataFrame) -> DataFrame:
        return tickets.join(latest_predictions(self.replies), "ticket_id", "left")


def _extract_json_field(name: str) -> Column:
    target_type, allowed_types = (
        ("double", "BIGINT|DECIMAL|DOUBLE")
        if name == "confidence"
        else ("string", "STRING")
    )
    path = f"$[0].{name}"
    actual_type = F.schema_of_variant(F.try_variant_get("_parsed", path, "variant"))
    return F.when(
        F.rlike(actual_type, F.lit(rf"\A(?:{allowed_types})")),
        F.try_variant_get("_parsed", path, target_type),
    )
