"""Test streaming sessionization for regular and hot-key users. All records are synthetic."""

from tallyhouse.feeds import EVENTS
from tallyhouse.operators import skew
from tallyhouse.streaming import sessions
from tests.costs import measure_job_metrics
from tests.rows import at, make_event, tuples
from tests.test_streaming import StreamInputDir


def test_unskewed_events_are_shuffled_once(spark, lake, tmp_path):
    source = StreamInputDir(spark, tmp_path / "events", EVENTS)
    events = [
        make_event(f"E{n}", at(n // 4 * 1_800).isoformat(), user=f"U{n % 4}")
        for n in range(2_000)
    ]
    metrics = measure_job_metrics(
        spark,
        lambda: source.deliver(sessions.sessions_job(source.stream, lake), *events),
    )
    assert tuples(sessions.sessions_table(lake).read(), "event_count") == [(500,)] * 4
    assert metrics.shuffled_rows < 1.5 * len(events)


def test_hot_key_and_regular_users_get_identical_sessions(
    spark, lake, tmp_path, monkeypatch
):
    def make_events(*times):
        users = ["ordinary", *["busy"] * 4]
        return [
            make_event(f"E{time}", at(time).isoformat(), user=user)
            for time in times
            for user in users
        ]

    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    source = StreamInputDir(spark, tmp_path / "events", EVENTS)
    job = sessions.sessions_job(source.stream, lake)
    source.deliver(job, *make_events(0, 3_600, 5_400.5))
    source.deliver(job, *make_events(1_800))
    spans = [(at(0), at(3_600), 3), (at(5_400.5), at(5_400.5), 1)]
    expected = [(user, *span) for user in ("busy", "ordinary") for span in spans]
    assert tuples(sessions.sessions_table(lake).read()) == expected
