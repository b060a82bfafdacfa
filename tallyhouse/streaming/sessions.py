"""Streaming sessionization in which a late event can extend a session or merge two sessions.

Spark's session windows only emit sessions closed by a watermark, and these sessions never close. The job instead
stores sessions and event timestamps, and recomputes only the sessions within the idle gap of new events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.feeds import EVENTS
from tallyhouse.functions.columns import ColumnOrName, any_of
from tallyhouse.functions.periods import is_in_dates, add_seconds, utc_month
from tallyhouse.operators import skew
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.validation import get_valid_rows
from tallyhouse.session import materialize
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.table import DatedTable
from tallyhouse.streaming.runner import checkpointed_writer
from tallyhouse.usage.sessions import IDLE_SECONDS, with_sessions, with_sessions_by_user

_SEEN_EVENTS_SCHEMA = "user_id string, event_ts timestamp, event_id string, month date"
_SPAN_SCHEMA = "user_id string, since timestamp, until timestamp, _epoch bigint"


def sessions_table(lake: Lake) -> DatedTable:
    schema = "user_id string, session_start timestamp, session_end timestamp, event_count bigint"
    path = lake.path("gold", "user_sessions")
    return DatedTable(
        lake.spark,
        path,
        schema,
        keys=("user_id", "session_start"),
        dated_by="session_start",
    )


def sessions_job(
    raw_events: DataFrame, lake: Lake, idle_seconds: int = IDLE_SECONDS
) -> DataStreamWriter:
    """Incrementally update each user's sessions and their distinct event counts."""
    sessions = sessions_table(lake)
    event_log = lake.table(
        "silver", "event_times", _SEEN_EVENTS_SCHEMA, partition_by="month"
    )
    span_log = lake.table("ops", "reopened_spans", _SPAN_SCHEMA, partition_by="_epoch")

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        new_events = materialize(batch_df)
        # A retried micro-batch appends its rows again. Like other duplicates, they don't affect the result.
        event_log.append(new_events.withColumn("month", utc_month("event_ts")))
        # Log the spans before deleting any session, so a retry also recomputes sessions that were already deleted.
        span_log.append(
            _spans_to_recompute(new_events, sessions.read(), idle_seconds).withColumn(
                "_epoch", F.lit(epoch)
            )
        )
        spans = (
            span_log.read()
            .filter(F.col("_epoch") == epoch)
            .withColumnRenamed("user_id", "owner")
        )
        span_months = F.explode(
            F.sequence(
                utc_month("since"), utc_month("until"), F.expr("INTERVAL 1 MONTH")
            )
        )
        months = [row[0] for row in spans.select(span_months).distinct().collect()]
        events = event_log.read().filter(is_in_dates("month", months)).drop("month")
        counts = events.groupBy(F.col("user_id").alias("owner")).count()
        hot_users = skew.broadcast_if_small(
            materialize(counts.filter(F.col("count") > skew.HOT_ROWS).select("owner"))
        )
        hot_spans = skew.broadcast_if_small(spans.join(hot_users, "owner", "left_semi"))

        def filter_to_spans(
            df: DataFrame, time_col: str
        ) -> tuple[DataFrame, DataFrame]:
            """Return in-span rows for regular and hot users separately; hot users are never shuffled by user alone."""
            same_user = F.col("user_id") == F.col("owner")
            in_span = same_user & F.col(time_col).between(
                F.col("since"), F.col("until")
            )
            regular_df = df.join(hot_users, same_user, "left_anti")
            return regular_df.join(spans, in_span, "left_semi"), df.join(
                hot_spans, in_span, "left_semi"
            )

        stale_sessions = union_by_name(
            filter_to_spans(sessions.read_periods(months), "session_start")
        )
        recomputed_sessions = _sessionize(
            *filter_to_spans(events, "event_ts"), idle_seconds
        )
        sessions.apply(
            materialize(
                sessions.swapping(
                    stale_sessions.select(*sessions.keys), recomputed_sessions
                )
            )
        )

    valid_events = get_valid_rows(raw_events, EVENTS).select(
        "user_id", "event_ts", "event_id"
    )
    return checkpointed_writer(
        valid_events, lake, "user_sessions", sessions, event_log
    ).foreachBatch(process_batch)


def _sessionize(
    regular_events: DataFrame, hot_events: DataFrame, idle_seconds: int
) -> DataFrame:
    """Sessionize regular and hot users' events. Only regular users have few enough event IDs for ``collect_set``."""
    branches = (
        (
            with_sessions_by_user(regular_events, idle_seconds),
            F.size(F.collect_set("event_id")).cast("bigint"),
        ),
        (with_sessions(hot_events, idle_seconds), F.count_distinct("event_id")),
    )
    end = F.max("event_ts").alias("session_end")
    return union_by_name(
        df.groupBy("user_id", "session_start").agg(end, count.alias("event_count"))
        for df, count in branches
    )


def _spans_to_recompute(
    new_events: DataFrame, sessions: DataFrame, idle_seconds: int
) -> DataFrame:
    """Return the time range of new events per user and month, extended to cover sessions within the idle gap.

    Sessions beyond the idle gap of every month's range are pruned using file statistics.
    """
    first_ts = F.min("event_ts").alias("first")
    last_ts = F.max("event_ts").alias("last")
    ranges = (
        new_events.groupBy(utc_month("event_ts"))
        .agg(F.unix_micros(first_ts), F.unix_micros(last_ts))
        .collect()
    )

    def is_within_gap(start: ColumnOrName, end: ColumnOrName) -> Column:
        ends_after = F.col("session_end") >= add_seconds(start, -idle_seconds)
        return ends_after & (F.col("session_start") <= add_seconds(end, idle_seconds))

    is_candidate = any_of(
        is_within_gap(*(F.timestamp_micros(F.lit(micros)) for micros in bounds))
        for _, *bounds in ranges
    )
    candidates = sessions.filter(is_candidate).withColumnRenamed("user_id", "owner")
    return (
        new_events.groupBy("user_id", utc_month("event_ts").alias("month"))
        .agg(first_ts, last_ts)
        .join(
            candidates,
            (F.col("user_id") == F.col("owner")) & is_within_gap("first", "last"),
            "left",
        )
        .groupBy("user_id", "month")
        .agg(
            F.min(F.least("first", "session_start")).alias("since"),
            F.max(F.greatest("last", "session_end")).alias("until"),
        )
    )
