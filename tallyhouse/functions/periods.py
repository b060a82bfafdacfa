"""UTC calendar buckets, computed from epoch seconds so they are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.casts import converted, matches_type_format
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.numbers import floor_divide

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def time_bucket(instant: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide bucket containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_day(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY))


def utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month. Group by this, and apply :func:`month_label` last."""
    return F.trunc(utc_day(instant), "month")


def period_start(day: date, grain: str) -> date:
    """Truncate a date to the given grain (day, week, month or year)."""
    day_offsets = {
        "day": 0,
        "week": day.weekday(),
        "month": day.day - 1,
        "year": day.timetuple().tm_yday - 1,
    }
    return day - timedelta(day_offsets[grain])


def is_in_dates(day: ColumnOrName, dates: Collection[date]) -> Column:
    return F.unix_date(day).isin([(d - date(1970, 1, 1)).days for d in dates])


def month_label(day: ColumnOrName) -> Column:
    return F.date_format(day, "yyyy-MM")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return F.year(day) * 12 + F.month(day)


def add_seconds(instant: ColumnOrName, seconds: int | Column) -> Column:
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded down."""
    return floor_divide(micros_between(start, end), MICROS_PER_SECOND)


def drop_date(batch_id: ColumnOrName) -> Column:
    """Parse the date prefix of a batch ID, returning null if it is not a valid date."""
    prefix = F.substring(batch_id, 1, 10)
    return F.when(matches_type_format(prefix, "date"), converted(prefix, "date"))
