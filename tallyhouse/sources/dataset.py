"""Read a directory of Parquet tables containing the raw history of the five feeds and their auxiliary tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import BATCH_ID, FEEDS, LOADED_AT, Feed
from tallyhouse.operators.cleaning import silver_rows
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.validation import get_valid_rows
from tallyhouse.operators.versions import versions
from tallyhouse.sources import filesystem
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.table import Table

SCHEMAS = {
    "drop_files": "file_id bigint, batch_id string, entity string, file_name string, content string",
    "drop_loads": "load_id bigint, batch_id string, loaded_at timestamp",
    "provider_replies": "reply_id bigint, ticket_id string, received_at timestamp, http_status int, body string",
    "ticket_labels": "ticket_id string, topic string, sentiment string, labelled_at timestamp",
}


def export_schema(feed: Feed) -> str:
    """Return the DDL schema of an exported feed: its raw string columns, then the batch id and line number."""
    return f"{feed.raw_schema}, batch_id string, line_no bigint"


def with_lineage(exported_df: DataFrame, feed: Feed) -> DataFrame:
    """Add lineage columns to exported rows so they match rows read from CSV files."""
    renamed_df = exported_df.withColumnsRenamed(
        {"batch_id": BATCH_ID, "line_no": "_line_no"}
    )
    return renamed_df.withColumns(
        {"_file_id": F.expr("0L"), "_source_file": F.lit(_export_file_name(feed))}
    )


def _export_file_name(feed: Feed) -> str:
    return f"{feed.name}.parquet"


def side_table(lake: Lake, name: str) -> Table:
    """Return the lake's bronze table for one of the auxiliary tables in ``SCHEMAS``."""
    return lake.table("bronze", f"imported_{name}", SCHEMAS[name])


def batch_ids(df: DataFrame, column: str = BATCH_ID) -> list[str]:
    """Return the distinct batch ids, oldest first. Safe to collect, as there is one per drop regardless of its size."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


@dataclass(frozen=True)
class Dataset:
    """Reader for ``<folder>/<name>.parquet`` tables (single files or directories), using explicit schemas.

    If ``folder`` is a lake root, feeds are read from its bronze and silver tables instead.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``SCHEMAS``. For a lake, read the imported rows, plus its own loads for ``drop_loads``."""
        if self.has_table(name) or not self._lake.table_names("bronze"):
            return self._read(name, SCHEMAS[name])
        imported_df = side_table(self._lake, name).read()
        return (
            union_by_name([imported_df, self._own_loads()])
            if name == "drop_loads"
            else imported_df
        )

    def has_table(self, name: str) -> bool:
        return filesystem.exists(self.spark, self._path(name))

    def has(self, feed: Feed) -> bool:
        return self._lake.has(feed) or self.has_table(feed.name)

    def exported(self, feed: Feed) -> DataFrame:
        return self._read(feed.name, export_schema(feed))

    def raw(self, feed: Feed) -> DataFrame:
        """Return all loaded records, without validation."""
        return (
            self._lake.raw(feed)
            if self._lake.has(feed)
            else with_lineage(self.exported(feed), feed)
        )

    def valid(self, feed: Feed) -> DataFrame:
        """Return valid records cast to their declared types, before deduplication and masking."""
        return get_valid_rows(self.raw(feed), feed)

    def versions(self, feed: Feed) -> DataFrame:
        """Return valid records, deduplicated to one per key and drop."""
        return versions(self.valid(feed), feed.key)

    def current(self, feed: Feed) -> DataFrame:
        """Read the feed's silver table, or derive its rows from the raw records if the table doesn't exist."""
        silver_table = self._lake.silver(feed)
        return (
            silver_table.read()
            if silver_table.exists()
            else silver_rows(self.raw(feed), feed)
        )

    @property
    def _lake(self) -> Lake:
        return Lake(self.spark, self.folder)

    def _own_loads(self) -> DataFrame:
        loaded_dfs = (
            self._lake.raw(feed).filter(
                F.col("_source_file") != _export_file_name(feed)
            )
            for feed in FEEDS
        )
        return (
            union_by_name(df.select(BATCH_ID, LOADED_AT) for df in loaded_dfs)
            .distinct()
            .toDF("batch_id", "loaded_at")
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
