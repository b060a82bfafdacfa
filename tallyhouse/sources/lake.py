"""Data lake layout: bronze, silver, quarantine, gold and ops tables under one root directory."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import BATCH_ID, LINEAGE_SCHEMA, TICKETS, Feed
from tallyhouse.session import run_concurrently, new_scratch_path
from tallyhouse.sources import filesystem
from tallyhouse.sources.table import DatedTable, Table

LAYERS = ("bronze", "silver", "quarantine", "gold", "ops")
STREAM_CLAIMS_DIR = "checkpoints/claims"

AUDIT_SCHEMA = """
    run_no bigint, attempt int, step_name string, batch_id string, status string,
    input_count bigint, output_count bigint, rejected_count bigint, message string,
    started_at timestamp, ended_at timestamp, duration_seconds bigint"""
QUALITY_SCHEMA = """
    run_no bigint, check_name string, target_name string, status string, observed_value string,
    details string, batch_id string, checked_at timestamp"""
SUMMARY_SCHEMA = """
    run_no bigint, batch_id string, asset_name string, row_count bigint, notes string, generated_at timestamp"""
PREDICTION_SCHEMA = "topic string, sentiment string, severity_hint string, confidence double, summary string"


class LakeInUseError(RuntimeError):
    """Raised before any write when another job owns the target tables."""


def utc_now() -> datetime:
    return datetime.now(UTC).replace(microsecond=0)


@dataclass(frozen=True)
class Lake:
    """Registry of table paths and schemas. ``clock`` supplies the timestamps for all writes."""

    spark: SparkSession
    root: str
    clock: Callable[[], datetime] = utc_now

    @classmethod
    def scratch(
        cls, spark: SparkSession, clock: Callable[[], datetime] = utc_now
    ) -> Self:
        """Return a new, empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"), clock)

    def now(self) -> Column:
        return F.lit(self.clock())

    def table(
        self, layer: str, name: str, schema: str, partition_by: str | None = None
    ) -> Table:
        return Table(self.spark, self.path(layer, name), schema, partition_by)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def bronze(self, feed: Feed) -> Table:
        """Return the feed's table of unmodified raw records, partitioned by batch ID."""
        schema = f"{feed.raw_schema}, _extra_columns map<string, string>, _loaded_at timestamp, {LINEAGE_SCHEMA}"
        return self.table("bronze", feed.name, schema, BATCH_ID)

    def quarantine(self, feed: Feed) -> Table:
        """Return the feed's table of invalid records and their validation errors, partitioned by batch ID."""
        schema = (
            f"{feed.raw_schema}, _validation_errors string, {_provenance_schema(feed)}"
        )
        return self.table("quarantine", feed.name, schema, BATCH_ID)

    def silver(self, feed: Feed) -> DatedTable:
        """Return the feed's silver table, which holds the current row for each key."""
        return self._dated(feed, feed.name, _silver_schema(feed))

    @property
    def enriched_tickets(self) -> DatedTable:
        """Silver tickets enriched with classifier predictions."""
        schema = f"{_silver_schema(TICKETS)}, {PREDICTION_SCHEMA}, _classifier string, _enriched_at timestamp"
        return self._dated(TICKETS, f"{TICKETS.name}_enriched", schema)

    @property
    def audit_log(self) -> Table:
        return self.table("ops", "audit_log", AUDIT_SCHEMA)

    @property
    def quality_log(self) -> Table:
        return self.table("ops", "quality_log", QUALITY_SCHEMA)

    @property
    def summary_log(self) -> Table:
        return self.table("ops", "summary_log", SUMMARY_SCHEMA)

    def touched_days_log(self, feed: Feed) -> Table:
        """Return the log of days with silver changes per run or micro-batch, used to restate daily metrics."""
        return self.table(
            "ops", f"{feed.name}_touched_days", "load_no bigint, day date"
        )

    def touched_keys_log(self, feed: Feed) -> Table:
        """Return the log of keys whose silver rows changed in the latest merge."""
        schema = ", ".join(f"{name} {feed.field(name).type}" for name in feed.key)
        return self.table("ops", f"{feed.name}_touched_keys", schema)

    def claim(self, stream_name: str, *tables: Table) -> None:
        """Register a stream as the tables' exclusive writer. Raises if the batch job or another stream owns them."""
        claims_dir = f"{self.root}/{STREAM_CLAIMS_DIR}"
        names = [table.path.removeprefix(f"{self.root}/") for table in tables]
        for name, table in zip(names, tables):
            owners = [
                path.rsplit("/", 1)[1]
                for path in filesystem.glob_paths(self.spark, f"{claims_dir}/{name}/*")
            ]
            if owners != [stream_name] and (
                owners or table.exists() or self.audit_log.exists()
            ):
                raise LakeInUseError(
                    f"{table.path} belongs to {f'the stream {owners[0]}' if owners else 'the batch job'}."
                )
        for name in names:
            filesystem.make_dir(self.spark, f"{claims_dir}/{name}/{stream_name}")

    def require_no_streams(self) -> None:
        if filesystem.exists(self.spark, f"{self.root}/{STREAM_CLAIMS_DIR}"):
            raise LakeInUseError(
                f"{self.root} is kept by streaming jobs, so the batch job can't write to it."
            )

    def has(self, feed: Feed) -> bool:
        return self.bronze(feed).exists()

    def raw(self, feed: Feed) -> DataFrame:
        return self.bronze(feed).read()

    def current(self, feed: Feed) -> DataFrame:
        return self.silver(feed).read()

    def create(self) -> None:
        """Create the layer directories and the audit, quality and summary logs if they don't exist."""
        for layer in LAYERS:
            filesystem.make_dir(self.spark, f"{self.root}/{layer}")
        run_concurrently(
            self.spark,
            [
                log.create_if_absent
                for log in (self.audit_log, self.quality_log, self.summary_log)
            ],
        )

    def table_names(self, layer: str) -> list[str]:
        return sorted(
            path.rsplit("/", 1)[1]
            for path in filesystem.glob_paths(self.spark, self.path(layer, "*"))
        )

    def _dated(self, feed: Feed, name: str, schema: str) -> DatedTable:
        path = self.path("silver", name)
        return DatedTable(
            self.spark,
            path,
            schema,
            keys=feed.key,
            dated_by=feed.dated_by,
            grain=feed.grain,
        )


def _silver_schema(feed: Feed) -> str:
    derived_columns = ["feedback_hash string"] if feed.name == TICKETS.name else []
    return ", ".join(
        [
            feed.typed_schema,
            *derived_columns,
            _provenance_schema(feed),
            "_silver_updated_at timestamp",
        ]
    )


def _provenance_schema(feed: Feed) -> str:
    return ", ".join(
        [
            *(f"{name} {data_type}" for name, data_type in feed.provenance.items()),
            LINEAGE_SCHEMA,
        ]
    )
