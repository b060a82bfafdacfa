"""Parquet tables with a declared schema and append, overwrite and merge operations.

All writes use Spark's commit protocol, so a lost executor never leaves partial output. However, plain
Parquet has no transactions: a table supports one writer at a time, and must be rebuilt from the
upstream layer if the application crashes mid-commit.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tallyhouse.functions.columns import ColumnOrName, all_of, as_column
from tallyhouse.functions.periods import is_in_dates, period_start, utc_day
from tallyhouse.operators import merge
from tallyhouse.operators.frames import (
    compute_aggregate,
    observe_aggregate,
    union_by_name,
)
from tallyhouse.operators.skew import (
    broadcast_if_small,
    is_broadcastable,
    measure_bytes,
    build_bloom_splitter,
    total_bytes,
)
from tallyhouse.session import apply_file_defaults, materialize, create_local_df
from tallyhouse.sources import filesystem

PERIOD = "_period"
BUCKET = "_bucket"
FILES_PER_PERIOD = 16
# Limit buffer sizes: a task has several files open at once, each holding its row group and dictionaries in memory.
WRITE_BUFFER_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.dictionary.page.size": 256 * 2**10,
}

# Returns the existing rows to retain: first the DataFrame that needed no shuffle, then any that did.
RetainedRowsFilter = Callable[[DataFrame], list[DataFrame]]


def partitioned_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a Parquet writer that streams rows to their partition files, avoiding Spark's per-task sort."""
    apply_file_defaults(df.sparkSession)
    return df.write.options(**WRITE_BUFFER_OPTIONS).partitionBy(*columns)


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files. Reads return an empty DataFrame until the first write."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def empty(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)

    def read(self) -> DataFrame:
        return (
            self._scan().selectExpr(*self.struct.names)
            if self.exists()
            else self.empty()
        )

    def create_if_absent(self) -> None:
        if not self.exists():
            self.append(self.empty())

    def append(self, df: DataFrame) -> None:
        self._writer(df).parquet(self.path, mode="append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must not read from this table."""
        self._writer(df).option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )

    def replace_partitions(
        self, df: DataFrame, including: Collection[str] = ()
    ) -> None:
        """Dynamically overwrite the partitions present in ``df``, committing once all rows are written.

        Partitions listed in ``including`` are truncated if ``df`` has no rows for them.
        """
        if including:
            df, get_written_partitions = observe_aggregate(
                df, F.collect_set(self._partition)
            )
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        for value in including:
            if value not in get_written_partitions():
                self._empty_partition(value)

    def write_epoch(self, df: DataFrame, epoch_id: int) -> None:
        """Write a micro-batch idempotently to its own ``_epoch`` subpartitions, which a replay overwrites."""
        partition_columns = (
            [self.partition_by, "_epoch"] if self.partition_by else ["_epoch"]
        )
        writer = partitioned_writer(
            df.to(self.struct).withColumn("_epoch", F.lit(epoch_id)), *partition_columns
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def register(self, name: str) -> None:
        """Register the table in the catalog as an external table and sync its current partitions."""
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        columns = self._scan().schema.toDDL()
        location = filesystem.qualify_path(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({columns}) USING parquet {partition_clause} LOCATION ?",
            [name, location],
        )
        if self.partition_by:
            self.spark.sql("MSCK REPAIR TABLE IDENTIFIER(?) SYNC PARTITIONS", [name])
        self.spark.catalog.refreshTable(name)

    @property
    def _partition(self) -> Column:
        return F.col(self.partition_by)

    def _empty_partition(self, value: str) -> None:
        existing_df = self._scan()
        if existing_df.filter(F.col(self.partition_by) == value).isEmpty():
            return
        self.spark.sql(
            f"INSERT OVERWRITE {{stored}} PARTITION ({self.partition_by} = :value) SELECT * FROM {{nothing}}",
            args={"value": value},
            stored=existing_df,
            nothing=self.empty().drop(self.partition_by),
        )

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.to(self.struct)
        return (
            partitioned_writer(df, self.partition_by) if self.partition_by else df.write
        )


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table hash-partitioned into ``buckets`` by its ``keys``, which are unique unless they contain a null."""

    keys: tuple[str, ...]
    buckets: int = 16
    partition_by: str = BUCKET

    def upsert(self, updates: DataFrame) -> None:
        """Replace matched rows in full and insert unmatched rows, in a single write of the affected buckets.

        Raises ``ValueError`` if ``updates`` has duplicate keys. If the schema declares an ``action`` column, it records
        the action taken on each row by the latest upsert to its bucket.
        """
        has_complete_key = all_of(F.isnotnull(key) for key in self.keys)
        key_counts = updates.groupBy(*self.keys).agg(
            F.count_if(has_complete_key).alias("copies")
        )
        max_count_by_bucket = dict(
            key_counts.groupBy(self._partition).max("copies").collect()
        )
        if any(count > 1 for count in max_count_by_bucket.values()):
            raise ValueError(f"The updates to {self.path} repeat a key.")
        existing_df = (
            self._scan().filter(F.col(BUCKET).isin(*max_count_by_bucket))
            if self.exists()
            else self.empty()
        )
        self.replace_partitions(
            merge.upsert(existing_df.drop("action", BUCKET), updates, self.keys)
        )

    @property
    def _partition(self) -> Column:
        return F.pmod(
            F.hash(*(F.col(key).cast(self.struct[key].dataType) for key in self.keys)),
            self.buckets,
        )

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {BUCKET} int").parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        bucketed_df = df.to(self.struct).withColumn(BUCKET, self._partition)
        return bucketed_df.hint("rebalance", BUCKET).write.partitionBy(BUCKET)


@dataclass(frozen=True, kw_only=True)
class DatedTable(Table):
    """A table with unique ``keys``, partitioned by its ``dated_by`` column truncated to ``grain``.

    The key and date columns must be non-null. A merge scans only the keys across the full table, and rewrites only
    partitions with deleted or replaced rows. Each write rebalances a partition's new rows into as few files as their
    size allows. Multi-day partitions are sorted by date for data skipping; daily partitions are written unsorted.
    Retained rows are copied without a shuffle until their partition exceeds ``FILES_PER_PERIOD`` files and is compacted.
    """

    keys: tuple[str, ...]
    dated_by: str
    grain: str = "month"
    partition_by: str = PERIOD

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days, pruning all other partitions."""
        return self.read_periods(days).filter(
            is_in_dates(self._day(self.dated_by), days)
        )

    def read_periods(self, days: Collection[date]) -> DataFrame:
        """Read all rows from the partitions that contain the given days."""
        return self._read_periods(self._periods_of(days))

    def replace_periods(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions containing ``days`` with their rows from ``df``, truncating those with none."""
        if periods := self._periods_of(days):
            self.replace_partitions(df.filter(self._partition.isin(*periods)), periods)

    def changes(
        self,
        updates: DataFrame,
        update_condition: Column,
        *,
        retract: Column | None = None,
        keep: Sequence[ColumnOrName] = (),
        keys_at_stake: DataFrame | None = None,
        rivals: DataFrame | None = None,
    ) -> DataFrame:
        """Compute the change set from merging ``updates``, for use with :meth:`apply` and :func:`affected_days`.

        An update replaces an existing row only if ``update_condition`` holds. Existing rows that match ``retract``
        are deleted whether or not an update replaces them. These conditions, and the extra output columns in
        ``keep``, refer to the source as ``new`` and the target as ``old``.

        ``keys_at_stake`` is a cheap-to-compute superset of the keys that can change. If small enough, it is broadcast
        to prefilter the existing rows, which avoids shuffling the table's keys. ``rivals`` restricts the existing
        rows to match against, and defaults to the whole table.
        """
        rivals = self.read() if rivals is None else rivals
        if (
            keys_at_stake is not None
            and self.exists()
            and is_broadcastable(keys := keys_at_stake.select(*self.keys))
        ):
            rivals = rivals.join(F.broadcast(keys), list(self.keys), "left_semi")
        in_source, in_target = (
            F.isnotnull(f"{side}.{self.dated_by}") for side in ("new", "old")
        )
        is_change = in_source & (~in_target | update_condition)
        if retract is not None:
            is_change |= retract
        join_type = "left" if retract is None else "full"
        joined_df = (
            updates.alias("new")
            .join(rivals.alias("old"), list(self.keys), join_type)
            .filter(is_change)
        )
        value_columns = [
            f"new.{name}" for name in updates.columns if name not in self.keys
        ]
        day_columns = [
            self._day(f"{side}.{self.dated_by}").alias(f"_{side}_day")
            for side in ("new", "old")
        ]
        return materialize(
            joined_df.select(*self.keys, *value_columns, *day_columns, *keep)
        )

    def swapping(self, removed: DataFrame, added: DataFrame) -> DataFrame:
        """Build a change set for :meth:`apply` that deletes ``removed`` and inserts ``added``."""
        day = self._day(self.dated_by)
        return union_by_name(
            [removed.withColumn("_old_day", day), added.withColumn("_new_day", day)]
        )

    def apply(self, changes: DataFrame) -> None:
        """Apply a change set, which must be stored or checkpointed because it is read several times.

        Partitions left empty are truncated first, and insert-only partitions are appended to last. This ensures that
        retrying a merge interrupted between these writes encounters no duplicate keys.
        """
        new_period, old_period = (self._period(day) for day in ("_new_day", "_old_day"))
        summary_expr = F.struct(
            F.collect_set(new_period).alias("gaining"),
            F.collect_set(old_period).alias("losing"),
            total_bytes(self.keys, "_old_day IS NOT NULL").alias("leaving_bytes"),
        )
        summary = compute_aggregate(changes, summary_expr)
        insert_periods = set(summary.gaining)
        delete_periods = set(summary.losing)

        def get_inserts(periods: Collection[str]) -> DataFrame:
            return changes.filter(new_period.isin(*periods)).selectExpr(
                *self.struct.names
            )

        if delete_periods:
            filter_retained = _build_anti_join_filter(
                changes.filter("_old_day IS NOT NULL").select(*self.keys),
                summary.leaving_bytes,
            )
            self._rewrite(
                delete_periods,
                filter_retained,
                get_inserts(delete_periods),
                insert_periods,
            )
        if insert_periods - delete_periods:
            self.append(get_inserts(insert_periods - delete_periods))

    def purge(
        self, label: Column, delete_keys: DataFrame, replacements: DataFrame
    ) -> None:
        """Delete rows whose ``label`` appears in the single column of ``delete_keys``, and insert ``replacements``.

        Both DataFrames must be stored or checkpointed. No data from the deleted rows is written anywhere.
        """
        (join_key,) = delete_keys.columns
        size_in_bytes = measure_bytes(delete_keys)
        existing_df = self.read().withColumn(join_key, label)
        deletes_df = existing_df.join(
            broadcast_if_small(delete_keys, size_in_bytes), join_key, "left_semi"
        )
        delete_periods = self._periods_in(deletes_df)
        insert_periods = self._periods_in(replacements)
        filter_retained = _build_anti_join_filter(delete_keys, size_in_bytes)
        self._rewrite(
            delete_periods | insert_periods,
            lambda df: filter_retained(df.withColumn(join_key, label)),
            replacements,
            insert_periods,
        )

    def _rewrite(
        self,
        periods: set[str],
        filter_retained: RetainedRowsFilter,
        inserts_df: DataFrame,
        insert_periods: set[str],
    ) -> None:
        if empty_periods := periods - insert_periods:
            empty_periods -= self._periods_in(
                union_by_name(filter_retained(self._read_periods(empty_periods)))
            )
        for period in empty_periods:
            self._empty_partition(period)
        if not (rewrite_periods := periods - empty_periods):
            return
        existing_df = self._scan()
        file_counts = Counter(
            path.rsplit("/", 2)[1] for path in existing_df.inputFiles()
        )
        fragmented_periods = {
            period
            for period in rewrite_periods
            if file_counts[f"{PERIOD}={period}"] > FILES_PER_PERIOD
        }
        unshuffled_df, *shuffled_dfs = filter_retained(
            existing_df.filter(
                F.col(PERIOD).isin(*rewrite_periods - fragmented_periods)
            )
        )
        if fragmented_periods:
            shuffled_dfs += filter_retained(
                existing_df.filter(F.col(PERIOD).isin(*fragmented_periods))
            )
        output_df = self._gathered(
            union_by_name([inserts_df, *shuffled_dfs])
        ).unionByName(unshuffled_df.select(*self.struct.names, PERIOD))
        writer = partitioned_writer(output_df, PERIOD).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")

    def _periods_in(self, df: DataFrame) -> set[str]:
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def _day(self, column: str) -> Column:
        return (
            F.col(column)
            if self.struct[self.dated_by].dataType == DateType()
            else utc_day(column)
        )

    def _period(self, day: ColumnOrName) -> Column:
        return (
            as_column(day) if self.grain == "day" else F.trunc(day, self.grain)
        ).cast("string")

    def _periods_of(self, days: Collection[date]) -> set[str]:
        return {period_start(day, self.grain).isoformat() for day in days}

    @property
    def _partition(self) -> Column:
        return self._period(self._day(self.dated_by))

    def _read_periods(self, periods: Collection[str]) -> DataFrame:
        if not self.exists():
            return self.empty()
        return self._scan().filter(F.col(PERIOD).isin(*periods)).drop(PERIOD)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {PERIOD} string").parquet(
            self.path
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return partitioned_writer(self._gathered(df), PERIOD)

    def _gathered(self, df: DataFrame) -> DataFrame:
        rebalanced_df = (
            df.to(self.struct)
            .withColumn(PERIOD, self._partition)
            .hint("rebalance", PERIOD)
        )
        return (
            rebalanced_df
            if self.grain == "day"
            else rebalanced_df.sortWithinPartitions(self.dated_by)
        )


def _build_anti_join_filter(
    delete_keys: DataFrame, size_in_bytes: int
) -> RetainedRowsFilter:
    """Build an anti-join on ``delete_keys``: broadcast if small, else Bloom-filtered to shuffle only likely matches."""
    if is_broadcastable(delete_keys, size_in_bytes):
        return lambda df: [
            df.join(F.broadcast(delete_keys), delete_keys.columns, "left_anti")
        ]
    split_by_bloom_filter = build_bloom_splitter(delete_keys)

    def filter_retained(df: DataFrame) -> list[DataFrame]:
        unmatched_df, candidates_df = split_by_bloom_filter(df)
        return [
            unmatched_df,
            candidates_df.join(delete_keys, delete_keys.columns, "left_anti"),
        ]

    return filter_retained


def affected_days(changes: DataFrame) -> DataFrame:
    """Return each distinct ``day`` affected by a change set from :meth:`DatedTable.changes`."""
    return (
        changes.select(F.explode(F.array("_new_day", "_old_day")).alias("day"))
        .dropna()
        .distinct()
    )
