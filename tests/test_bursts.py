"""Tests for time-series burst detection with a fixed number of counters."""

import pytest

from tallyhouse.operators import asof, skew
from tests.costs import measure_job_metrics


@pytest.mark.parametrize("burst", [0, 3_000])
def test_sparse_time_buckets_are_not_counted_individually(spark, monkeypatch, burst):
    monkeypatch.setattr(asof, "BURST_COUNTERS", 64, raising=False)
    monkeypatch.setattr(skew, "HOT_ROWS", 1_000)
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        f"greatest(id, {burst}) AS key", "timestamp_millis(id) AS at"
    )
    results = []
    metrics = measure_job_metrics(
        spark,
        lambda: results.append(
            asof.with_bounded_time_buckets(df, ["key"], "at", 3_600)
        ),
    )
    assert results[0].groupBy("key", "_slot").count().filter("count > 1001").isEmpty()
    assert metrics.shuffled_rows < 1_000
