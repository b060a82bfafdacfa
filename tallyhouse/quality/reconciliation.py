"""Reconcile loaded row counts with published metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import BATCH_ID, POSITION_COLUMNS
from tallyhouse.functions.numbers import total
from tallyhouse.functions.periods import utc_day


def is_within_tolerance(actual: Column, expected: Column, tolerance: int = 0) -> Column:
    return F.abs(actual - expected) <= tolerance


def reconcile_publishes(valid_events: DataFrame, tolerance: int = 0) -> DataFrame:
    """Compare bronze publish rows with current publish events per day, breaking down the difference by cause.

    Each extra row was either corrected to another date or event name, or duplicates a current event. Duplicates
    are pre-aggregated, so the window that finds each event's current state processes only a few rows per drop.
    """
    event_states = valid_events.groupBy(
        "event_id",
        BATCH_ID,
        F.when(F.col("event_name") == "publish", utc_day("event_ts")).alias(
            "metric_date"
        ),
    ).agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*POSITION_COLUMNS)).alias("position"),
    )
    latest_first_window = Window.partitionBy("event_id").orderBy(
        F.desc(BATCH_ID), "position"
    )
    daily_totals = (
        event_states.withColumns(
            {
                "is_current": F.row_number().over(latest_first_window) == 1,
                "stands": F.equal_null(
                    "metric_date", F.first("metric_date").over(latest_first_window)
                ),
            }
        )
        .filter("metric_date IS NOT NULL")
        .groupBy("metric_date")
        .agg(
            F.sum("copies").alias("bronze_total"),
            F.count_if("is_current").alias("gold_total"),
            total(F.when(~F.col("stands"), F.col("copies"))).alias("corrected_rows"),
        )
    )
    bronze_total = F.col("bronze_total")
    gold_total = F.col("gold_total")
    return daily_totals.select(
        "metric_date",
        bronze_total,
        gold_total,
        (bronze_total - gold_total).alias("difference"),
        is_within_tolerance(bronze_total, gold_total, tolerance).alias("reconciled"),
        "corrected_rows",
        (bronze_total - gold_total - F.col("corrected_rows")).alias("repeated_rows"),
    )
