"""Test splitting historical data into batches for streaming replay."""

from tallyhouse.feeds import EVENTS
from tallyhouse.sources.dataset import Dataset
from tallyhouse.streaming import live
from tallyhouse.streaming.replay import Replay
from tests import awkward_data
from tests.costs import measure_job_metrics
from tests.rows import at, make_event, tuples


def test_replay_splits_history_without_buffering_or_shuffling(spark, awkward):
    replay = Replay(Dataset(spark.newSession(), awkward))
    metrics = measure_job_metrics(spark, lambda: replay.stream(EVENTS))
    assert (metrics.task_memory, metrics.shuffled_rows) == (0, 0)


def test_hourly_counts_are_complete_for_unsorted_batches(spark, lake, tmp_path):
    # Synthetic events, each sent three times.
    events = [
        make_event(f"E{n % 40}", at(n % 2 * 3_600).isoformat(), batch_id="a", line_no=n)
        for n in range(120)
    ]
    replay = Replay(Dataset(spark, awkward_data.write({EVENTS.name: events}, tmp_path)))
    streams = []
    assert (
        measure_job_metrics(
            spark, lambda: streams.append(replay.stream(EVENTS))
        ).task_memory
        == 0
    )
    replay.run(live.hourly_counts_job(streams[0], lake))
    assert tuples(live.hourly_counts(lake), "window_start", "event_count") == [
        (at(0), 20),
        (at(3_600), 20),
    ]
