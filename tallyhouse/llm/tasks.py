"""Helpers for processing size-bounded Arrow batches and groups on Python workers."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import SLICE_BYTES, bounded_slices, list_lengths
from tallyhouse.session import materialize_as_parquet, distribute_library

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20
GROUPS_PER_TASK = 32


def configure_workers(spark: SparkSession) -> None:
    """Distribute the library to workers and cap the Arrow batch size, unless the session already sets a limit."""
    distribute_library(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def make_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a UDF that applies ``func`` to batches of whole texts or lists, about ``slice_size`` bytes or items each."""
    configure_workers(spark)

    @F.arrow_udf(return_type)
    def apply_in_slices(values: pa.Array) -> pa.Array:
        is_list = pa.types.is_list(values.type)
        sizes = (
            list_lengths(values)
            if is_list
            else pc.fill_null(pc.binary_length(values), 0).to_numpy()
        )
        return pa.concat_arrays(
            [
                func(values[batch_slice])
                for batch_slice in bounded_slices(sizes, slice_size)
            ]
        )

    return apply_in_slices


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    names = rows.select(struct).schema[0].dataType.names
    return rows.withColumn(names[0], struct).withColumns(
        {name: F.col(names[0])[name] for name in names}
    )


def dealt(rows: DataFrame, *keys: str, n_groups: int) -> GroupedData:
    """Group by ``keys`` with an explicit partition count, so AQE does not coalesce small but compute-heavy partitions.

    Uses the shuffle partition count, or more if needed to average at most ``GROUPS_PER_TASK`` groups per task.
    """
    spark = rows.sparkSession
    configure_workers(spark)
    n_partitions = max(
        get_shuffle_partitions(spark), required_partitions(n_groups, GROUPS_PER_TASK)
    )
    return rows.repartition(n_partitions, *keys).groupBy(*keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_sample(rows: DataFrame, column: str, sample_size: int) -> DataFrame:
    """Materialize up to ``sample_size`` distinct rows by hash of ``column``. Prefiltering keeps the shuffle small."""
    normalized_hash = F.xxhash64(column) / 2.0**64 + 0.5
    n_distinct = rows.agg(F.approx_count_distinct(column)).first()[0]
    candidates = rows.filter(
        normalized_hash * n_distinct <= 2 * sample_size + 100
    ).distinct()
    return materialize_as_parquet(
        candidates.orderBy(normalized_hash).limit(sample_size)
    )


def apply_to_groups(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Wrap ``applyInArrow`` for methods and partials, whose extra parameters Spark would mistake for the grouping key."""
    return groups.applyInArrow(lambda rows: func(rows), schema)


def apply_to_cogroups(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` and apply ``func`` to each pair of groups. See :func:`apply_to_groups`."""
    return left.cogroup(right).applyInArrow(
        lambda left_rows, right_rows: func(left_rows, right_rows), schema
    )


def required_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))
