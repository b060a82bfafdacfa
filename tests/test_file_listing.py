"""Tests for file listing during streaming ingestion. All records are synthetic."""

from tallyhouse.feeds import EVENTS
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import Landing
from tallyhouse.streaming import layers
from tallyhouse.streaming.replay import run_until_caught_up
from tests.costs import measure_job_metrics


def test_file_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "4")
    feed_dir = tmp_path / "landing" / "1" / EVENTS.name
    feed_dir.mkdir(parents=True)
    for n in range(10 * num_cores):
        (feed_dir / f"{n}.csv").write_text(f"event_id\nE{n}\n")
    lake = Lake(session, str(tmp_path / "lake"))
    job = layers.bronze_job(Landing(session, str(tmp_path / "landing")), lake, EVENTS)
    assert (
        measure_job_metrics(
            spark, lambda: run_until_caught_up(session, [job])
        ).widest_stage
        <= 3 * num_cores
    )
    assert lake.raw(EVENTS).count() == 10 * num_cores
