"""User erasure across all lake layers, including raw history."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import BATCH_ID, FEEDS, TICKETS, Feed, Field
from tallyhouse.functions.text import is_blank, trimmed
from tallyhouse.operators.cleaning import quarantined_rows
from tallyhouse.operators.frames import count_all
from tallyhouse.operators.skew import broadcast_if_small, build_bloom_splitter
from tallyhouse.plans import enrichment, gold, silver
from tallyhouse.plans.audit import SUCCESS, StepResult, Run
from tallyhouse.session import materialize, materialize_as_parquet
from tallyhouse.sources.lake import Lake
from tallyhouse.support.classifier import Classifier

ERASURE_BATCH_ID = "erasure"
PURGE_MESSAGE = "Erased users' rows"


def erase_users(
    lake: Lake,
    users: DataFrame,
    classifier: Classifier,
    feeds: Collection[Feed] = FEEDS,
) -> Run:
    """Delete every ``user_id`` in ``users`` from bronze and propagate the deletes to all downstream tables.

    IDs are trimmed and lowercased before matching. A row with no user ID is also deleted if it shares a record ID
    or email with an erased row. Intermediate files contain only the hashes and ticket IDs of erased rows. The
    landing area and imported side tables are not modified. If the erasure is interrupted, rerun it.
    """
    erased_hashes = broadcast_if_small(
        materialize_as_parquet(
            users.filter(~is_blank("user_id")).select(_user_hash()).distinct()
        )
    )
    user_feeds = [
        feed for feed in feeds if "user_id" in feed.columns and lake.has(feed)
    ]
    run = Run.start(lake, ERASURE_BATCH_ID)
    run.stage(
        {
            f"erase_{feed.name}": partial(_erase_from_bronze, lake, feed, erased_hashes)
            for feed in user_feeds
        }
    )
    purge_steps = {
        f"silver_{feed.name}": partial(_purge_silver, lake, feed, erased_hashes)
        for feed in _get_purgeable_feeds(run, user_feeds)
    }
    run.stage(
        silver.steps(run, lake, feeds=user_feeds, from_scratch=True) | purge_steps
    )
    run.stage(gold.steps(run) | enrichment.steps(lake, classifier))
    touched_keys_log = lake.touched_keys_log(TICKETS)
    if touched_keys_log.exists():
        touched_keys_log.overwrite(touched_keys_log.empty())
    return run


def _erase_from_bronze(lake: Lake, feed: Feed, erased: DataFrame) -> StepResult:
    """Delete the erased users' rows from bronze, rewriting only the affected batch partitions."""
    table = lake.bronze(feed)
    link_column = next(
        (field.name for field in feed.fields if field.personal == "email"), feed.key[0]
    )
    raw = table.read().select(
        "*",
        _user_hash(),
        F.when(~is_blank(link_column), F.sha2(link_column, 256)).alias("_link"),
    )
    retained_rows = raw.join(erased, "_user", "left_anti")
    if len(feed.key) == 1:
        rows_without_user = raw.filter(is_blank("user_id"))
        link_hashes = materialize_as_parquet(
            raw.join(erased, "_user", "left_semi").select("_link").distinct()
        )
        unlinked_rows = rows_without_user.join(
            broadcast_if_small(link_hashes), "_link", "left_anti"
        ).hint("rebalance", BATCH_ID)
        retained_rows = retained_rows.filter(~is_blank("user_id")).unionByName(
            unlinked_rows
        )
    counts_before, counts_after = (
        dict(df.groupBy(BATCH_ID).count().collect()) for df in (raw, retained_rows)
    )
    if affected_batches := [
        batch_id
        for batch_id, count in counts_before.items()
        if counts_after.get(batch_id) != count
    ]:
        table.replace_partitions(
            retained_rows.filter(F.col(BATCH_ID).isin(affected_batches)),
            including=affected_batches,
        )
    (output_count,) = count_all(table.read())
    return StepResult(
        sum(counts_before.values()),
        output_count,
        PURGE_MESSAGE,
        rejected_count=sum(counts_before.values()) - output_count,
    )


def _get_purgeable_feeds(run: Run, feeds: Collection[Feed]) -> list[Feed]:
    """Return feeds that need no silver rebuild: every row has a user ID and the last run processed all of bronze."""
    successful_steps = run.lake.audit_log.read().filter(
        (F.col("run_no") >= run.number - 1) & (F.col("status") == SUCCESS)
    )
    entries = {
        (entry.run_no, entry.step_name): entry
        for entry in sorted(successful_steps.collect(), key=lambda row: row.attempt)
    }

    def is_silver_in_sync(feed: Feed) -> bool:
        bronze_entry, silver_entry = (
            entries.get((run.number - 1, f"{layer}_{feed.name}"))
            for layer in ("bronze", "silver")
        )
        if (
            not silver_entry
            or silver_entry.step_name not in run.previous_steps
            or silver_entry.batch_id == ERASURE_BATCH_ID
        ):
            return False
        bronze_reloaded = (
            bronze_entry is not None and bronze_entry.attempt > silver_entry.attempt
        )
        actual_counts = [
            entries[run.number, f"erase_{feed.name}"].input_count,
            *count_all(run.lake.current(feed)),
        ]
        return not bronze_reloaded and actual_counts == [
            silver_entry.input_count,
            silver_entry.output_count,
        ]

    return [
        feed
        for feed in feeds
        if feed.field("user_id") == Field("user_id") and is_silver_in_sync(feed)
    ]


def _purge_silver(lake: Lake, feed: Feed, erased: DataFrame) -> StepResult:
    """Delete the erased users' rows from silver. Each affected key reverts to its latest bronze row, if any remains."""
    table = lake.silver(feed)
    quarantine = lake.quarantine(feed)
    raw = lake.raw(feed)
    keys = list(feed.key)
    fallback_rows = table.empty()
    if "user_id" not in keys:
        purged_keys = (
            table.read()
            .select(*keys, _user_hash())
            .join(erased, "_user", "left_semi")
            .select(keys)
        )
        has_plain_keys = all(feed.field(key) == Field(key) for key in keys)
        candidates = (
            build_bloom_splitter(purged_keys)(raw)[1] if has_plain_keys else raw
        )
        fallback_rows = materialize(
            silver.build_rows_with_audit_columns(lake, feed, candidates).join(
                purged_keys, keys, "left_semi"
            )
        )
    table.purge(_user_hash(), erased, fallback_rows)
    quarantine.overwrite(quarantined_rows(raw, feed))
    input_count, output_count, rejected_count = count_all(
        raw, table.read(), quarantine.read()
    )
    return StepResult(
        input_count, output_count, PURGE_MESSAGE, rejected_count=rejected_count
    )


def _user_hash() -> Column:
    return F.sha2(F.lower(trimmed("user_id")), 256).alias("_user")
