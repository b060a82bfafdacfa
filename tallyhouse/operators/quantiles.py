"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import floor_divide


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    percentiles: Mapping[str, int],
    bucket_width: int = 4_096,
) -> DataFrame:
    """Compute each named percentile ``p`` per group as the value at ascending rank ``ceil(n * p / 100)``.

    ``histogram`` holds the frequency (``weight_column``) of each integer in ``value_column``, and is read twice.
    Nulls are ignored, and groups with no values are omitted.

    To avoid sorting a whole group in one task, values are counted in range buckets of ``bucket_width``.
    Only the buckets that contain a target rank are sorted.
    """
    bucketed = histogram.filter(F.isnotnull(value_column)).withColumn(
        "_band", floor_divide(F.col(value_column), bucket_width)
    )
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum(weight_column).alias("_size"))
        .withColumn(
            "_below",
            F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size"),
        )
        .withColumn("_count", F.sum("_size").over(group_window))
        .withColumn("_percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn(
            "_rank", F.expr("greatest((_count * _percent + 99) div 100, 1) - _below")
        )
        .filter("_rank BETWEEN 1 AND _size")
    )
    cumulative_weight = F.sum(weight_column).over(
        Window.partitionBy(*keys, "_band", "_percent").orderBy(value_column)
    )
    return (
        bucketed.join(target_buckets, [*keys, "_band"])
        .withColumn("_reached", cumulative_weight)
        .filter("_reached >= _rank")
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("_percent") == p, F.col(value_column))).alias(name)
                for name, p in percentiles.items()
            )
        )
    )
