"""Tests for streaming jobs handling late corrections and crashes partway through a micro-batch."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.feeds import ASSIGNMENTS, EVENTS, TICKETS
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.table import DatedTable, Table
from tallyhouse.streaming import layers, live, runner, sessions
from tallyhouse.streaming.replay import run_until_caught_up, watch
from tallyhouse.support.providers import ProviderClassifier
from tests.rows import make_event, exported, make_ticket, tuples, write_drop


class StreamInputDir:
    """A file stream source directory that tests write input records to."""

    def __init__(self, spark, folder, feed):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.feed = feed
        self.stream = watch(spark, self.folder, feed)

    def deliver(self, job, *records):
        exported(self.spark, self.feed, *records).write.parquet(
            self.folder, mode="append"
        )
        run_until_caught_up(self.spark, [job])


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "events", EVENTS)


@pytest.fixture
def crash_and_restart(spark, inbox, monkeypatch):
    """Return a helper that writes records, crashes the job right after a given method completes, and restarts it."""

    def run_with_crash(job, target, method_name, *records):
        original_method = getattr(target, method_name)

        def call_then_fail(*args):
            original_method(*args)
            raise OSError("The application was lost.")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="was lost"
        ):
            patch.setattr(target, method_name, call_then_fail)
            inbox.deliver(job, *records)
        run_until_caught_up(spark, [job])

    return run_with_crash


def test_silver_deduplicates_and_quarantines_exactly_once_after_crash(
    lake, inbox, crash_and_restart
):
    job = layers.silver_job(inbox.stream, lake)
    event_ts = "2026-03-02T12:00:00Z"
    invalid_event = make_event("E1", "never", batch_id="9", line_no=7)
    inbox.deliver(
        job,
        make_event("E1", event_ts, "publish", batch_id="2", line_no=5),
        invalid_event,
    )
    duplicates = make_event("E1", event_ts, batch_id="1", line_no=1), make_event(
        "E1", event_ts, batch_id="2", line_no=6
    )
    crash_and_restart(
        job, DatedTable, "apply", *duplicates, make_event("E2", event_ts), invalid_event
    )
    assert tuples(lake.current(EVENTS), "event_id", "event_name") == [
        ("E1", "publish"),
        ("E2", "login"),
    ]
    assert (
        tuples(lake.quarantine(EVENTS).read(), "_validation_errors")
        == [("invalid_type:event_ts=never",)] * 2
    )


def test_day_emptied_by_correction_is_deleted_despite_crash_after_merge(
    lake, inbox, crash_and_restart
):
    job = layers.daily_activity_job(inbox.stream, lake)
    inbox.deliver(
        job,
        make_event("E1", "2026-03-02T12:00:00Z", "publish"),
        make_event("E2", "2026-01-05T12:00:00Z"),
    )
    crash_and_restart(
        job, DatedTable, "apply", make_event("E1", "2019-06-01T12:00:00Z", batch_id="b")
    )
    assert tuples(layers.DAILY_ACTIVITY.table(lake).read()) == [
        ("2019-06-01", 1, 1, 0),
        ("2026-01-05", 1, 1, 0),
    ]


def test_late_event_merges_two_sessions(lake, inbox, crash_and_restart):
    def read_sessions():
        rows = tuples(sessions.sessions_table(lake).read().drop("user_id"))
        return [
            (f"{start:%m-%d %H:%M}", f"{end:%m-%d %H:%M}", count)
            for start, end, count in rows
        ]

    job = sessions.sessions_job(inbox.stream, lake)
    timestamps = [
        "2026-01-31T23:00:00",
        "2026-01-31T23:30:00",
        "2026-02-01T00:30:00",
        "2026-02-09T10:00:00",
    ]
    inbox.deliver(job, *(make_event(ts, ts) for ts in timestamps))
    assert len(read_sessions()) == 3
    crash_and_restart(
        job, DatedTable, "apply", make_event(timestamps[0], "2026-02-01T00:00:00")
    )
    assert read_sessions() == [
        ("01-31 23:00", "02-01 00:30", 3),
        ("02-09 10:00", "02-09 10:00", 1),
    ]


def test_session_is_recovered_after_crash_between_delete_and_rewrite(
    lake, inbox, crash_and_restart
):
    job = sessions.sessions_job(inbox.stream, lake)
    inbox.deliver(
        job,
        *(
            make_event(time, f"2026-02-01T{time}:00")
            for time in ("00:10", "00:40", "01:10")
        ),
    )
    crash_and_restart(
        job, Table, "_empty_partition", make_event("late", "2026-01-31T23:50:00")
    )
    assert tuples(sessions.sessions_table(lake).read(), "event_count") == [(4,)]


def test_late_event_backdates_milestone_and_emits_only_changed_workspaces(
    lake, inbox, crash_and_restart
):
    job = live.milestones_job(inbox.stream, lake)
    inbox.deliver(
        job,
        *(
            make_event(name, "2026-03-02T12:00:00Z", "signup", workspace=name)
            for name in ("W1", "W2")
        ),
    )
    crash_and_restart(
        job,
        Table,
        "replace_partitions",
        make_event("E", "2020-01-01T00:00:00Z", "signup"),
    )
    assert tuples(live.milestones_log(lake).read(), "_epoch", "workspace_id") == [
        (0, "W1"),
        (0, "W2"),
        (1, "W1"),
    ]
    first_row = tuples(
        live.milestones(lake), "workspace_id", "signup_at", "stages_reached"
    )[0]
    assert first_row == ("W1", datetime.fromisoformat("2020-01-01T00:00:00Z"), 1)


def test_duplicate_event_counts_once_per_hour_after_crash(
    lake, inbox, crash_and_restart
):
    job = live.hourly_counts_job(inbox.stream, lake)
    original = make_event("E1", "2026-03-02T12:59:59Z")
    inbox.deliver(job, original, original)
    corrected = make_event("E1", "2026-03-02T13:00:00Z")
    crash_and_restart(
        job,
        Table,
        "replace_partitions",
        original,
        corrected,
        make_event("E2", "2026-03-02T12:00:00Z"),
    )
    assert [
        (start.hour, count) for start, _, _, count in tuples(live.hourly_counts(lake))
    ] == [(12, 2), (13, 1)]


def test_conversions_join_late_arriving_assignment(spark, lake, inbox, tmp_path):
    assignments = StreamInputDir(spark, tmp_path / "assignments", ASSIGNMENTS)
    job = live.conversions_job(assignments.stream, inbox.stream, lake)
    times = {
        "early": "02T11:59:59",
        "first": "02T12:00:00",
        "last": "09T11:59:59.999999",
        "late": "09T12:00:00",
    }
    inbox.deliver(
        job,
        *(
            make_event(event_id, f"2026-03-{time}", "publish")
            for event_id, time in times.items()
        ),
    )
    values = ["X", "W1", "U1", "Tour", "control", "2026-03-02T13:00:00+01:00"]
    assignments.deliver(job, *[dict(zip(ASSIGNMENTS.columns, values))] * 2)
    assert tuples(live.conversions_table(lake).read(), "event_id") == [
        ("first",),
        ("last",),
    ]
    assert not any(spark.conf.get(key, None) for key in runner.STATE_SETTINGS)


def test_running_job_ingests_new_csv_drops(spark, lake, tmp_path):
    write_drop(
        tmp_path / "landing", "1", {EVENTS: [make_event("E1", "2026-03-02T12:00:00Z")]}
    )
    write_drop(
        tmp_path, "2", {EVENTS: [make_event("E1", "2026-03-03T12:00:00Z", "publish")]}
    )
    events_df = Landing(spark, str(tmp_path / "landing")).read_stream(EVENTS)
    query = runner.start(
        spark, layers.daily_activity_job(events_df, lake), every="1 second"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "2").rename(tmp_path / "landing" / "2")
        # The first call may return based on a directory listing that started before the drop arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert tuples(layers.DAILY_ACTIVITY.table(lake).read()) == [("2026-03-03", 1, 1, 1)]


def test_conversions_are_emitted_once_despite_duplicates_and_hot_key(
    spark, lake, inbox, tmp_path
):
    assignments = StreamInputDir(spark, tmp_path / "assignments", ASSIGNMENTS)
    values = [
        ["X", workspace, "U1", "Tour", "control", "2026-03-02T00:00:00Z"]
        for workspace in ("W1", "W2")
    ]
    records = [dict(zip(ASSIGNMENTS.columns, row)) for row in values]
    exported(spark, ASSIGNMENTS, *records).write.parquet(
        assignments.folder, mode="append"
    )
    hot_key_events = [
        make_event(f"E{i}", "2026-03-02T12:00:00Z", "publish") for i in range(100)
    ]
    job = live.conversions_job(assignments.stream, inbox.stream, lake)
    inbox.deliver(
        job,
        *hot_key_events,
        *hot_key_events[:1] * 500,
        hot_key_events[0] | {"workspace_id": "W2"},
    )
    assert live.conversions_table(lake).read().count() == 100


def test_superseded_tickets_are_not_classified(spark, lake, tmp_path):
    inbox = StreamInputDir(spark, tmp_path / "tickets", TICKETS)
    classifier = ProviderClassifier(
        "picky", lambda request: '{"topic": "any"}' if "newer" in request else 1 / 0
    )
    job = layers.topic_trends_job(inbox.stream, lake, classifier)
    inbox.deliver(job, make_ticket("T1", "newer", batch_id="2"))
    inbox.deliver(job, make_ticket("T1", "older", batch_id="1"))
    assert tuples(lake.enriched_tickets.read(), "feedback_text", "topic") == [
        ("newer", "any")
    ]
