"""Bronze layer: unmodified raw records with lineage. Reloading a batch overwrites its existing records."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.feeds import FEEDS, LOADED_AT, Feed
from tallyhouse.operators.frames import count_all, observe_aggregate
from tallyhouse.plans.audit import SKIPPED, StepResult, Step
from tallyhouse.sources.dataset import Dataset, side_table
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import Landing

SIDE_TABLES = ("drop_loads", "provider_replies", "ticket_labels")


def load(lake: Lake, feed: Feed, records: DataFrame) -> StepResult:
    """Add a load timestamp to the records and overwrite their batch partitions. Empty input changes nothing.

    The write needs no shuffle and reads no other batch. The result has the loaded and total table row counts.
    """
    table = lake.bronze(feed)
    timestamped, get_count = observe_aggregate(
        records.withColumn(LOADED_AT, lake.now())
    )
    table.replace_partitions(timestamped)
    return _build_load_result(lake, feed, get_count())


def build_ingest_steps(
    lake: Lake, landing: Landing, batch_id: str, feeds: Iterable[Feed] = FEEDS
) -> dict[str, Step]:
    """Build one step per feed to load its CSV files for the given batch."""

    def load_files(feed: Feed) -> StepResult:
        return (
            load(lake, feed, landing.read(feed, batch_id))
            if landing.has(feed, batch_id)
            else _build_load_result(lake, feed)
        )

    return {f"bronze_{feed.name}": partial(load_files, feed) for feed in feeds}


def build_import_steps(
    lake: Lake, history: Dataset, feeds: Iterable[Feed] = FEEDS
) -> dict[str, Step]:
    """Build one step per feed to import historical batches that predate this lake."""

    def load_history(feed: Feed) -> StepResult:
        return load(lake, feed, history.raw(feed))

    return {
        f"import_{feed.name}": partial(load_history, feed)
        for feed in feeds
        if history.has(feed)
    }


def build_side_table_steps(lake: Lake, history: Dataset) -> dict[str, Step]:
    """Build steps to import any exported ``SIDE_TABLES``, which some analyses read alongside the feeds."""

    def copy_table(name: str) -> StepResult:
        df, get_count = observe_aggregate(history.table(name))
        side_table(lake, name).overwrite(df)
        return StepResult(get_count(), get_count(), "Copied the table")

    return {
        f"import_{name}": partial(copy_table, name)
        for name in SIDE_TABLES
        if history.has_table(name)
    }


def _build_load_result(lake: Lake, feed: Feed, record_count: int = 0) -> StepResult:
    (total_count,) = count_all(lake.raw(feed))
    if not record_count:
        return StepResult(0, total_count, "No records to load", SKIPPED)
    return StepResult(record_count, total_count, "Loaded records")
