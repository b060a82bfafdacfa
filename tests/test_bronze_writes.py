"""Tests for loading multiple batches into bronze at once. All records are synthetic."""

from tallyhouse.feeds import BATCH_ID, EVENTS
from tallyhouse.plans import bronze
from tests.costs import measure_job_metrics
from tests.rows import make_event, raw, tuples


def history(spark, num_batches: int):
    events = (
        make_event(f"E{n}", "2026-03-02T12:00:00Z", batch_id=f"drop {n % num_batches}")
        for n in range(5 * num_batches)
    )
    return raw(spark, EVENTS, *events).coalesce(1)


def test_interleaved_batches_load_without_buffering_in_memory(spark, lake):
    metrics = measure_job_metrics(
        spark, lambda: bronze.load(lake, EVENTS, history(spark, 4))
    )
    assert tuples(lake.raw(EVENTS).groupBy(BATCH_ID).count(), "count") == [(5,)] * 4
    assert metrics.task_memory == 0


def test_replay_avoids_sort_when_existing_batches_exceed_open_file_limit(spark, lake):
    bronze.load(lake, EVENTS, history(spark, 60))
    metrics = measure_job_metrics(
        spark, lambda: bronze.load(lake, EVENTS, history(spark, 2))
    )
    assert tuples(lake.raw(EVENTS).groupBy(BATCH_ID).count(), "count") == [(5,)] * 60
    assert metrics.task_memory == 0
