"""Test shuffle cost and match deduplication when joining two streams. All records are synthetic."""

from tallyhouse.feeds import ASSIGNMENTS, EVENTS
from tallyhouse.streaming import live
from tests.costs import measure_job_metrics
from tests.rows import make_event, tuples
from tests.test_streaming import StreamInputDir

NOON = "2026-03-02T12:00:00Z"


def make_assignment(user: str, workspace: str = "W1") -> dict:
    return dict(
        zip(ASSIGNMENTS.columns, ["X", workspace, user, "Tour", "control", NOON])
    )


def test_join_does_not_replicate_inactive_users_and_deduplicates_across_batches(
    spark, lake, tmp_path
):
    assignments = StreamInputDir(spark, tmp_path / "assignments", ASSIGNMENTS)
    events = StreamInputDir(spark, tmp_path / "events", EVENTS)
    job = live.conversions_job(assignments.stream, events.stream, lake)
    metrics = measure_job_metrics(
        spark,
        lambda: assignments.deliver(
            job, *(make_assignment(f"U{n}") for n in range(500))
        ),
    )
    events.deliver(
        job,
        *(make_event("E1", NOON, "publish", workspace=name) for name in ("W1", "W2")),
    )
    assignments.deliver(job, make_assignment("U1"), make_assignment("U1", "W2"))
    assert tuples(live.conversions_table(lake).read(), "user_id", "event_id") == [
        ("U1", "E1")
    ]
    assert metrics.shuffled_rows < 5 * 500
