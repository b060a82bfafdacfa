"""Streaming jobs for the bronze, silver and daily gold tables.

A correction must retract the previous row's contribution, which streaming aggregations can't do. These jobs
therefore keep their state in the silver tables and reuse the batch job's merge and restatement logic. Spark
replays interrupted micro-batches, so every write here is idempotent.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.feeds import EVENTS, LOADED_AT, TICKETS, Feed
from tallyhouse.operators.cleaning import quarantined_rows
from tallyhouse.plans import enrichment, gold, silver
from tallyhouse.session import run_concurrently, materialize
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.table import DatedTable
from tallyhouse.streaming.runner import checkpointed_writer
from tallyhouse.support.classifier import Classifier
from tallyhouse.usage.activity import daily_activity

DAILY_ACTIVITY = gold.Mart(
    "gold_daily_activity",
    "metric_date date",
    "active_users bigint, active_workspaces bigint, publish_events bigint",
    aggregate=lambda events, _: daily_activity(events),
    day="metric_date",
)


def bronze_job(landing: Landing, lake: Lake, feed: Feed) -> DataStreamWriter:
    """Ingest each new CSV file into bronze exactly once. Large files are split as in the batch job."""
    table = lake.bronze(feed)

    def process_batch(files: DataFrame, epoch_id: int) -> None:
        table.write_epoch(
            landing.records_of(files, feed).withColumn(LOADED_AT, lake.now()), epoch_id
        )

    return checkpointed_writer(
        landing.watch(feed), lake, f"bronze_{feed.name}", table
    ).foreachBatch(process_batch)


def silver_job(
    raw_df: DataFrame, lake: Lake, feed: Feed = EVENTS, marts: Sequence[gold.Mart] = ()
) -> DataStreamWriter:
    """Upsert a feed into silver, quarantine invalid rows, and restate the affected days of the daily ``marts``.

    Only a silver table's writer sees its change set, so a single job must maintain all of the table's marts.
    """
    table = lake.silver(feed)
    quarantine = lake.quarantine(feed)

    def merge_batch(batch_df: DataFrame, epoch_id: int) -> None:
        changes = table.changes(
            silver.build_rows_with_audit_columns(lake, feed, batch_df),
            silver.supersedes(),
            keys_at_stake=batch_df,
        )
        _apply_and_restate(lake, feed, table, changes, marts, epoch_id)

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        write_quarantine = partial(
            quarantine.write_epoch, quarantined_rows(batch_df, feed), epoch_id
        )
        run_concurrently(
            batch_df.sparkSession,
            [write_quarantine, partial(merge_batch, batch_df, epoch_id)],
        )

    stream_name = "_".join([f"silver_{feed.name}", *(mart.name for mart in marts)])
    return checkpointed_writer(
        raw_df,
        lake,
        stream_name,
        table,
        quarantine,
        *(mart.table(lake) for mart in marts),
    ).foreachBatch(process_batch)


def daily_activity_job(raw_events: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert events into silver and restate daily activity for the affected days."""
    return silver_job(raw_events, lake, EVENTS, [DAILY_ACTIVITY])


def topic_trends_job(
    raw_tickets: DataFrame, lake: Lake, classifier: Classifier
) -> DataStreamWriter:
    """Classify and upsert new or superseding tickets, and restate topic trends for the affected days."""
    table = lake.enriched_tickets
    mart = gold.SUPPORT_TOPIC_TRENDS

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        changed_tickets = table.changes(
            silver.build_rows_with_audit_columns(lake, TICKETS, batch_df),
            silver.supersedes(),
            keys_at_stake=batch_df,
        )
        changes = materialize(
            enrichment.classify_tickets(lake, changed_tickets, classifier)
        )
        _apply_and_restate(lake, TICKETS, table, changes, [mart], epoch_id)

    return checkpointed_writer(
        raw_tickets, lake, "topic_trends", table, mart.table(lake)
    ).foreachBatch(process_batch)


def _apply_and_restate(
    lake: Lake,
    feed: Feed,
    fact_table: DatedTable,
    changes: DataFrame,
    marts: Sequence[gold.Mart],
    epoch_id: int,
) -> None:
    if marts:
        silver.log_affected_days(lake, feed, changes, epoch_id)
    fact_table.apply(changes)
    for mart in marts:
        days = silver.days_touched_by(lake, feed, epoch_id)
        gold.restate(lake, mart, fact_table.read_days(days), days)
