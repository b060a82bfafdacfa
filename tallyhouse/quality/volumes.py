"""Detect missing, truncated or duplicated drops, which row-level validation cannot catch."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import BATCH_ID, LATE_DROP_SUFFIX
from tallyhouse.functions.periods import drop_date
from tallyhouse.operators.frames import union_by_name


def volume_alerts(
    raw_feeds: Mapping[str, DataFrame],
    lookback: int = 4,
    factor: float = 2.0,
    cadence_days: int = 7,
) -> DataFrame:
    """Compare each feed's row count per regular drop with the median of the previous ``lookback`` drops.

    ``alert`` is 'low' or 'high' when the count differs from that baseline by more than a factor of ``factor``, and
    null when it is in range or there is no baseline. A feed absent from a drop counts as 0 rows. If the gap between
    two dated drops rounds to two or more periods of ``cadence_days``, the drops expected in between are reported as
    'missing'. Late drops are excluded because they are inherently irregular.
    """
    feed_names = list(raw_feeds)
    batch_date = drop_date("batch_id")
    feed_window = Window.partitionBy("entity").orderBy("batch_id")
    periods_to_next = F.round(
        F.date_diff(F.lead(batch_date).over(feed_window), batch_date) / cadence_days
    ).cast("int")
    counts = (
        union_by_name(
            df.select(F.col(BATCH_ID).alias("batch_id"), F.lit(1).alias(name))
            for name, df in raw_feeds.items()
        )
        .filter(~F.col("batch_id").endswith(LATE_DROP_SUFFIX))
        .groupBy("batch_id")
        .agg(*(F.count(name).alias(name) for name in feed_names))
        .unpivot("batch_id", feed_names, "entity", "row_count")
        .withColumn("slots", F.greatest(periods_to_next, F.lit(1)))
        .withColumn("slot", F.expr("explode(sequence(0, slots - 1))"))
    )
    is_missing = F.col("slot") > 0
    gap_fill_values = {
        "batch_id": F.when(
            is_missing,
            F.date_add(batch_date, F.col("slot") * cadence_days).cast("string"),
        ),
        "row_count": F.when(is_missing, 0),
    }
    counts = counts.withColumns(
        {name: F.coalesce(value, name) for name, value in gap_fill_values.items()}
    )
    row_count = F.col("row_count")
    baseline = F.percentile(F.when(~is_missing, row_count), 0.5).over(
        feed_window.rowsBetween(-lookback, -1)
    )
    alert = (
        F.when(is_missing, "missing")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
    )
    return counts.select(
        "entity",
        "batch_id",
        row_count,
        baseline.alias("usual_rows"),
        alert.alias("alert"),
    )
