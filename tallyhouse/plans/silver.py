"""Silver layer: the latest valid row per key, typed and masked. Invalid rows are quarantined."""

from collections.abc import Collection, Iterable
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import (
    BATCH_ID,
    EVENTS,
    FEEDS,
    LOADED_AT,
    POSITION_COLUMNS,
    TICKETS,
    EXTRA_COLUMNS,
    Feed,
)
from tallyhouse.functions.columns import all_of
from tallyhouse.operators.cleaning import quarantined_rows, silver_rows
from tallyhouse.operators.frames import count_all, compute_aggregate
from tallyhouse.operators.skew import (
    broadcast_if_small,
    is_broadcastable,
    measure_bytes,
    build_bloom_splitter,
    total_bytes,
)
from tallyhouse.operators.validation import get_typed_keys, get_valid_rows
from tallyhouse.plans.audit import SKIPPED, StepResult, Run, Step
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import batch_ids
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.table import affected_days

UPSERTED = "Upserted by key"
REBUILT = "Built from all drops"
AUDIT_COLUMNS = (LOADED_AT, "_silver_updated_at")


class RawFeeds(Protocol):
    """A source of bronze rows, backed by either a lake or exported tables."""

    def has(self, feed: Feed) -> bool: ...

    def raw(self, feed: Feed) -> DataFrame: ...


def steps(
    run: Run,
    bronze: RawFeeds,
    batches: Collection[str] | None = None,
    feeds: Iterable[Feed] = FEEDS,
    from_scratch: bool = False,
) -> dict[str, Step]:
    """Return one step per feed that upserts ``batches`` (all by default) into silver and quarantine.

    If the silver table is missing or ``from_scratch`` is set, the tables are rebuilt from all of bronze; both paths
    produce the same data. Each step reports the bronze, silver and quarantine row counts.
    """
    lake = run.lake

    def conform(feed: Feed) -> StepResult:
        if not bronze.has(feed):
            return StepResult(message="No bronze table", status=SKIPPED)
        raw = bronze.raw(feed)
        if lake.silver(feed).exists() and not from_scratch:
            upsert_drops(
                lake,
                feed,
                raw,
                batch_ids(raw) if batches is None else batches,
                run.number,
            )
            message = UPSERTED
        else:
            rebuild(lake, feed, raw)
            message = REBUILT
        input_count, output_count, rejected_count = count_all(
            raw, lake.current(feed), lake.quarantine(feed).read()
        )
        return StepResult(
            input_count, output_count, message, rejected_count=rejected_count
        )

    return {f"silver_{feed.name}": partial(conform, feed) for feed in feeds}


def build_rows_with_audit_columns(
    lake: Lake, feed: Feed, raw: DataFrame, sift: bool = False
) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in feed.provenance.items()
        if name not in raw.columns
    }
    return silver_rows(raw, feed, sift).withColumns(
        missing_columns | {"_silver_updated_at": lake.now()}
    )


def supersedes() -> Column:
    """Return the merge condition: prefer the newer batch, then the earlier record in it, regardless of merge order."""
    new_position, old_position = (
        ", ".join(f"{side}.{name}" for name in POSITION_COLUMNS)
        for side in ("new", "old")
    )
    return F.expr(
        f"new.{BATCH_ID} > old.{BATCH_ID} OR (new.{BATCH_ID} = old.{BATCH_ID} AND ({new_position}) < ({old_position}))"
    )


def rebuild(lake: Lake, feed: Feed, raw: DataFrame) -> None:
    """Overwrite the silver and quarantine tables from a feed's full history."""
    run_concurrently(
        lake.spark,
        [
            lambda: lake.silver(feed).overwrite(
                build_rows_with_audit_columns(lake, feed, raw, sift=True)
            ),
            partial(lake.quarantine(feed).overwrite, quarantined_rows(raw, feed)),
        ],
    )


def upsert_drops(
    lake: Lake, feed: Feed, raw: DataFrame, batches: Collection[str], load_no: int
) -> None:
    """Upsert new or redelivered batches of ``raw`` into tables that already contain all other batches.

    Regardless of batch size, existing rows are shuffled only if they may share a key with these batches.
    """
    keys, in_batches, existing_rows = (
        list(feed.key),
        F.col(BATCH_ID).isin(*batches),
        lake.current(feed),
    )
    incoming_rows = raw.filter(in_batches)
    incoming_keys = get_typed_keys(incoming_rows, feed).selectExpr(
        *keys, "'new' AS side"
    )
    affected_keys = incoming_keys.union(
        existing_rows.filter(in_batches).selectExpr(*keys, "'old'")
    )
    new_bytes, old_bytes = compute_aggregate(
        affected_keys,
        F.array(*(total_bytes(keys, f"side = '{side}'") for side in ("new", "old"))),
    )
    if not new_bytes:
        return
    if is_broadcastable(affected_keys, new_bytes + old_bytes):
        existing_rows = existing_rows.join(
            F.broadcast(affected_keys), keys, "left_semi"
        )
    else:
        _, existing_rows = build_bloom_splitter(affected_keys.select(keys))(
            existing_rows
        )

    def upsert_valid_rows() -> None:
        if old_bytes:
            changes = _compute_redelivery_changes(
                lake, feed, raw, batches, existing_rows
            )
        else:
            changes = lake.silver(feed).changes(
                build_rows_with_audit_columns(lake, feed, incoming_rows),
                supersedes(),
                rivals=existing_rows,
            )
        if feed.name == EVENTS.name:
            log_affected_days(lake, feed, changes, load_no)
        if feed.name == TICKETS.name:
            lake.touched_keys_log(feed).overwrite(changes)
        lake.silver(feed).apply(changes)

    update_quarantine = partial(
        lake.quarantine(feed).replace_partitions,
        quarantined_rows(incoming_rows, feed),
        batches,
    )
    run_concurrently(lake.spark, [upsert_valid_rows, update_quarantine])


def _compute_redelivery_changes(
    lake: Lake, feed: Feed, raw: DataFrame, batches: Collection[str], rivals: DataFrame
) -> DataFrame:
    """Compute the changes for batches that already have rows in silver. Identical rows are left unchanged.

    A redelivery may omit records from the original delivery. Those keys revert to their latest row in another
    batch, or are deleted if there is none. The rest of bronze is read only when records were omitted.
    """
    table = lake.silver(feed)
    keys = list(feed.key)
    in_batches = F.col(BATCH_ID).isin(*batches)
    candidates = raw.filter(in_batches)
    redelivered_keys = get_valid_rows(candidates, feed).select(keys).distinct()
    missing_keys = (
        table.read()
        .filter(in_batches)
        .select(keys)
        .join(redelivered_keys, keys, "left_anti")
    )
    if size_bytes := measure_bytes(missing_keys):
        fallback_rows = raw.filter(~in_batches).join(
            broadcast_if_small(missing_keys, size_bytes), keys, "left_semi"
        )
        candidates = candidates.unionByName(fallback_rows)

    def to_comparable(side: str, name: str) -> Column:
        return (
            F.sort_array(F.map_entries(f"{side}.{name}"))
            if name == EXTRA_COLUMNS
            else F.col(f"{side}.{name}")
        )

    compared_columns = (
        name for name in table.struct.names if name not in (*keys, *AUDIT_COLUMNS)
    )
    is_identical = all_of(
        F.equal_null(to_comparable("new", name), to_comparable("old", name))
        for name in compared_columns
    )
    should_retract = F.col(f"old.{BATCH_ID}").isin(*batches) & ~is_identical
    return table.changes(
        build_rows_with_audit_columns(lake, feed, candidates),
        supersedes(),
        retract=should_retract,
        rivals=rivals,
    )


def log_affected_days(lake: Lake, feed: Feed, changes: DataFrame, load_no: int) -> None:
    """Log the days affected by ``changes``. Call this before applying them so that no day is missed after a crash."""
    lake.touched_days_log(feed).append(
        affected_days(changes).withColumn("load_no", F.lit(load_no))
    )


def days_touched_by(lake: Lake, feed: Feed, load_no: int) -> list[date]:
    entries = lake.touched_days_log(feed).read().filter(F.col("load_no") == load_no)
    return sorted({entry.day for entry in entries.collect()})
