"""Classify tickets by ordered keyword rules, as native expressions over the whole text."""

import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import built_once
from tallyhouse.functions.text import contains_any, truncate_text
from tallyhouse.support.classifier import TEXT_COLUMN

SUMMARY_LENGTH = 96


@dataclass(frozen=True)
class KeywordRule:
    """The verdict on a text that contains any of the keywords. Words of ``praise`` make it positive."""

    topic: str
    keywords: tuple[str, ...]
    sentiment: str
    severity: str
    confidence: float
    praise: tuple[str, ...] = ()


# The support topics in order of precedence, with their keywords and verdicts, and the verdict on the rest.
RULES = (
    KeywordRule("performance", ("slow", "latency", "lag"), "negative", "high", 0.92),
    KeywordRule(
        "reliability",
        ("fail", "error", "blank", "disappear", "bug"),
        "negative",
        "high",
        0.94,
    ),
    KeywordRule(
        "billing",
        ("billing", "card", "upgrade", "invoice", "plan"),
        "negative",
        "high",
        0.90,
    ),
    KeywordRule(
        "collaboration",
        ("invite", "collaborator", "comment"),
        "negative",
        "medium",
        0.84,
        ("fast", "intuitive"),
    ),
    KeywordRule(
        "onboarding", ("checklist", "onboard", "first-run"), "positive", "low", 0.88
    ),
    KeywordRule(
        "ux_clarity",
        ("publish", "confirmation", "success state"),
        "negative",
        "medium",
        0.82,
    ),
)
DEFAULT_RULE = KeywordRule("general_product_feedback", (), "neutral", "medium", 0.73)


def cap_severity(severity: Column) -> Column:
    """A ticket that its author gave low priority is at most of medium severity."""
    return F.when(
        (severity == "high") & (F.lower("priority") == "low"), "medium"
    ).otherwise(severity)


@dataclass(frozen=True)
class KeywordClassifier:
    """The first rule with a keyword anywhere in the lower-cased text gives the verdict."""

    rules: tuple[KeywordRule, ...] = RULES
    no_match: KeywordRule = DEFAULT_RULE

    @property
    def name(self) -> str:
        """Ends in a checksum of the rules, so that editing them reclassifies stored tickets."""
        return f"keyword_rules-{zlib.crc32(repr(self).encode()):08x}"

    def classify(self, tickets: DataFrame) -> DataFrame:
        severity = F.col("_verdict.severity")
        return (
            tickets.withColumn("_lowered", F.lower(TEXT_COLUMN))
            .withColumn("_verdict", _first_match(self.rules, self.no_match))
            .withColumns(
                {
                    "topic": F.col("_verdict.topic"),
                    "sentiment": F.col("_verdict.sentiment"),
                    "severity_hint": (
                        cap_severity(severity)
                        if "priority" in tickets.columns
                        else severity
                    ),
                    "confidence": F.col("_verdict.confidence"),
                    "summary": truncate_text(TEXT_COLUMN, SUMMARY_LENGTH),
                }
            )
            .drop("_lowered", "_verdict")
        )


@built_once
def _first_match(rules: tuple[KeywordRule, ...], no_match: KeywordRule) -> Column:
    matches = (
        F.when(contains_any("_lowered", rule.keywords), _verdict(rule))
        for rule in rules
    )
    return F.coalesce(*matches, _verdict(no_match))


def _verdict(rule: KeywordRule) -> Column:
    members = {
        "topic": rule.topic,
        "sentiment": F.when(
            contains_any("_lowered", rule.praise), "positive"
        ).otherwise(rule.sentiment),
        "severity": rule.severity,
        "confidence": rule.confidence,
    }
    return F.named_struct(
        *(F.lit(part) for member in members.items() for part in member)
    )
