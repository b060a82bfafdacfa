"""Fill gaps in daily, weekly and monthly series. Inputs are per-period totals, so the date range bounds their size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import materialize


def carry_forward(totals: DataFrame, period_col: str, grain: str) -> DataFrame:
    """Repeat each row for every ``grain`` (day, week or month) from its own period through the latest in ``totals``.

    ``age`` is the number of periods since the row's original period. When grouped by period, summing all rows gives
    a running total, and summing a single age gives the period's own value (age 0) or a lagged value.
    """
    totals = materialize(totals)
    with_last_period = totals.withColumn(
        "_last", totals.agg(F.max(period_col)).scalar()
    )
    periods = F.posexplode(
        F.sequence(period_col, "_last", F.expr(f"INTERVAL 1 {grain}"))
    )
    return with_last_period.select(
        periods.alias("age", period_col),
        *(name for name in totals.columns if name != period_col),
    )
