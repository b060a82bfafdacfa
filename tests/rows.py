"""Helpers for building small test DataFrames and CSV batches."""

import csv
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import Feed
from tallyhouse.session import create_local_df
from tallyhouse.sources.dataset import export_schema, with_lineage


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    names = [column.split()[0] for column in schema.split(",")]
    return create_local_df(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with dates as ISO strings and timestamps in UTC."""

    def normalize_value(value: object) -> object:
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return value.isoformat() if hasattr(value, "isoformat") else value

    selected_df = rows.selectExpr(*columns) if columns else rows
    collected = [tuple(map(normalize_value, row)) for row in selected_df.collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after midnight UTC on Monday, 2 March 2026."""
    return datetime(2026, 3, 2, tzinfo=UTC) + timedelta(seconds=seconds)


def make_event(
    event_id: str,
    timestamp: str,
    name: str = "login",
    user: str = "U1",
    workspace: str = "W1",
    **overrides,
) -> dict:
    return (
        dict(
            event_id=event_id,
            event_ts=timestamp,
            user_id=user,
            workspace_id=workspace,
            event_name=name,
        )
        | overrides
    )


def make_ticket(ticket_id: str, text: str, **overrides) -> dict:
    return {
        "ticket_id": ticket_id,
        "created_at": "2026-03-02T10:00:00Z",
        "user_id": "U1",
        "workspace_id": "W1",
        "product_area": "editor",
        "priority": "high",
        "resolution_status": "open",
        "feedback_text": text,
    } | overrides


def exported(spark: SparkSession, feed: Feed, *records: dict) -> DataFrame:
    """Build a DataFrame in the export schema. `batch_id` defaults to 'a' and `line_no` to the record's index."""
    numbered_records = [
        {"batch_id": "a", "line_no": line_no} | record
        for line_no, record in enumerate(records)
    ]
    return create_local_df(spark, numbered_records, export_schema(feed))


def raw(spark: SparkSession, feed: Feed, *records: dict) -> DataFrame:
    return with_lineage(exported(spark, feed, *records), feed)


def write_drop(
    landing_dir: Path, batch_id: str, records_by_feed: dict[Feed, list[dict]]
) -> None:
    batch_dir = landing_dir / batch_id
    batch_dir.mkdir(parents=True, exist_ok=True)
    for feed, rows in records_by_feed.items():
        with (batch_dir / f"{feed.name}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, feed.columns)
            writer.writeheader()
            writer.writerows(rows)
