"""PII masking, normalization, and the transformations from raw rows to silver and quarantine rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import LINEAGE_COLUMNS, TICKETS, USERS, Feed
from tallyhouse.functions.columns import null_to_empty
from tallyhouse.functions.privacy import masked_email, pseudonym
from tallyhouse.functions.text import cleaned, fingerprint, trimmed
from tallyhouse.operators.skew import build_duplicate_key_splitter
from tallyhouse.operators.validation import (
    ERRORS_COLUMN,
    get_invalid_rows,
    get_typed_keys,
    get_valid_rows,
)
from tallyhouse.operators.versions import latest_versions

# Alternative plan tier spellings sent by billing systems.
PLAN_ALIASES = {"pro": "professional"}


def mask_personal_data(df: DataFrame, feed: Feed) -> DataFrame:
    """Mask every column that the feed declares as personal data."""
    maskers = {"email": masked_email, "name": lambda _: pseudonym(feed.key[0])}
    masked_columns = {
        field.name: maskers[field.personal](field.name)
        for field in feed.fields
        if field.personal
    }
    return df.withColumns(masked_columns) if masked_columns else df


def tidy_users(users: DataFrame) -> DataFrame:
    """Clean and lowercase the acquisition channel."""
    return users.withColumn(
        "acquisition_channel", F.lower(cleaned("acquisition_channel"))
    )


def tidy_subscriptions(
    subscriptions: DataFrame, aliases: Mapping[str, str] = PLAN_ALIASES
) -> DataFrame:
    """Normalize plan tiers and statuses. Valid rows are already normalized."""
    normalized = {
        "plan_tier": F.lower(null_to_empty(trimmed("plan_tier"))),
        "status": F.lower(cleaned("status")),
    }
    return subscriptions.withColumns(normalized).replace(
        dict(aliases), subset=["plan_tier"]
    )


def tidy_tickets(tickets: DataFrame) -> DataFrame:
    """Clean both text columns and add ``feedback_hash``, a fingerprint of the cleaned feedback text."""
    text_columns = {name: cleaned(name) for name in ("feedback_text", "user_comment")}
    return tickets.withColumns(text_columns).withColumn(
        "feedback_hash", fingerprint("feedback_text")
    )


_CLEANERS_BY_FEED = {USERS.name: tidy_users, TICKETS.name: tidy_tickets}


def sanitize_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the masking and normalization required before rows leave bronze."""
    masked = mask_personal_data(df, feed)
    return (
        _CLEANERS_BY_FEED[feed.name](masked)
        if feed.name in _CLEANERS_BY_FEED
        else masked
    )


def silver_rows(
    raw: DataFrame, feed: Feed, use_bloom_filter: bool = False
) -> DataFrame:
    """Return the latest valid row for each key, typed and sanitized.

    Validation runs first, so an invalid update leaves the older valid row in place. With ``use_bloom_filter``,
    duplicate keys are detected up front so that most rows with a unique key skip the shuffle.
    """
    valid = get_valid_rows(raw, feed).selectExpr(
        *feed.columns, *_provenance_columns(raw, feed)
    )
    if not use_bloom_filter:
        return sanitize_rows(latest_versions(valid, feed.key), feed)
    unique, possible_duplicates = build_duplicate_key_splitter(
        get_typed_keys(raw, feed)
    )(valid)
    return sanitize_rows(
        unique.unionByName(latest_versions(possible_duplicates, feed.key)), feed
    )


def quarantined_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return all invalid rows, duplicates included, with their errors. Values are unchanged except for PII masking."""
    return mask_personal_data(get_invalid_rows(raw, feed), feed).selectExpr(
        *feed.columns, ERRORS_COLUMN, *_provenance_columns(raw, feed)
    )


def _provenance_columns(raw: DataFrame, feed: Feed) -> list[str]:
    """Return the lineage columns plus any provenance columns present. Exported rows have no load metadata."""
    return [
        *LINEAGE_COLUMNS,
        *(name for name in feed.provenance if name in raw.columns),
    ]
