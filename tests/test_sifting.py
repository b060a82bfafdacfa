"""Tests that silver rebuilds and upserts avoid shuffling rows with unique keys. All records are synthetic."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.feeds import EVENTS, Feed, Field
from tallyhouse.operators import skew
from tallyhouse.plans import silver
from tallyhouse.sources.table import DatedTable
from tests.costs import measure_job_metrics
from tests.rows import make_event, raw, tuples


@pytest.mark.parametrize("words, most", [(1, 3_000), (2**20, 1_010)])
def test_bloom_splitter_preserves_rows_and_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    unmatched, candidates = map(
        tuples, skew.build_bloom_splitter(spark.range(1_000))(spark.range(3_000))
    )
    assert sorted(unmatched + candidates) == tuples(spark.range(3_000))
    assert candidates[:1_000] == tuples(spark.range(1_000))
    assert len(candidates) <= most


def test_rebuild_shuffles_full_rows_only_once(spark, lake):
    padding = F.concat(
        *(F.sha2(F.concat("event_id", F.lit(salt)), 512) for salt in "abcdefgh")
    )
    events_df = raw(
        spark,
        EVENTS,
        *(make_event(f"E{i % 990}", "2026-03-02T12:00:00Z") for i in range(1_000)),
    )
    metrics = measure_job_metrics(
        spark,
        lambda: silver.rebuild(
            lake, EVENTS, events_df.withColumn("project_id", padding)
        ),
    )
    assert tuples(lake.current(EVENTS), "_line_no") == tuples(spark.range(990))
    assert metrics.shuffled_bytes < 1.5 * 1_000 * 1_024


def test_rebuild_deduplicates_keys_after_casting(spark, lake):
    invoices = Feed(
        "invoices",
        ("number",),
        (Field("number", "bigint"), Field("due", "date")),
        dated_by="due",
    )
    records = [
        {"number": "07", "due": "2026-01-01"},
        {"number": " 7", "due": "2026-02-01", "batch_id": "b"},
    ]
    silver.rebuild(
        lake,
        invoices,
        raw(spark, invoices, *records, {"number": "seven", "due": "2026-03-01"}),
    )
    assert tuples(lake.current(invoices), "number", "due") == [(7, "2026-02-01")]


def test_duplicate_detection_parallelism_scales_with_key_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "HASHES_PER_TASK", 100, raising=False)
    keys_df = spark.range(4_000, numPartitions=1).selectExpr("id % 3990 AS id")
    splitters = []
    metrics = measure_job_metrics(
        spark, lambda: splitters.append(skew.build_duplicate_key_splitter(keys_df))
    )
    unique_rows, duplicate_rows = map(tuples, splitters[0](keys_df))
    assert (unique_rows, duplicate_rows) == (
        tuples(spark.range(10, 3_990)),
        sorted(tuples(spark.range(10)) * 2),
    )
    assert metrics.widest_stage >= 40


def test_hot_key_duplicates_are_detected_without_shuffling_them(spark, monkeypatch):
    monkeypatch.setattr(skew, "HASHES_PER_TASK", 20_000, raising=False)
    keys_df = spark.range(100_000).selectExpr("least(id, 100) AS id")
    splitters = []
    metrics = measure_job_metrics(
        spark, lambda: splitters.append(skew.build_duplicate_key_splitter(keys_df))
    )
    unique_df, duplicates_df = splitters[0](keys_df)
    assert (tuples(unique_df), duplicates_df.count()) == (
        tuples(spark.range(100)),
        99_900,
    )
    assert metrics.shuffled_rows < 200


def test_replaying_drop_above_broadcast_threshold_does_not_shuffle_other_drops(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    event_ts = "2026-03-02T12:00:00Z"
    older = [make_event(f"E{i}", event_ts, batch_id="a") for i in range(3_000)]
    newer = [
        make_event(f"E{i}", event_ts, "publish", batch_id="b")
        for i in range(2_995, 3_005)
    ]
    silver.rebuild(lake, EVENTS, raw(spark, EVENTS, *older, *newer))
    replayed_df = raw(spark, EVENTS, *older, *newer[1:-1])
    candidate_counts = []
    original_changes = DatedTable.changes

    def spy_changes(*args, **kwargs):
        candidate_counts.append(kwargs["rivals"].count())
        return original_changes(*args, **kwargs)

    monkeypatch.setattr(DatedTable, "changes", spy_changes)
    silver.upsert_drops(lake, EVENTS, replayed_df, ["b"], 1)
    assert tuples(lake.current(EVENTS).groupBy("event_name").count()) == [
        ("login", 2_996),
        ("publish", 8),
    ]
    assert candidate_counts == [10]


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_upsert_matches_keys_after_casting(spark, lake, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    invoices = Feed(
        "invoices",
        ("number",),
        (Field("number", "bigint"), Field("due", "date")),
        dated_by="due",
    )
    initial_record = {"number": "07", "due": "2026-01-01", "batch_id": "a"}
    updates = [
        {"number": number, "due": "2026-02-01", "batch_id": "b"}
        for number in (" 7", "seven")
    ]
    silver.rebuild(lake, invoices, raw(spark, invoices, initial_record))
    silver.upsert_drops(
        lake, invoices, raw(spark, invoices, initial_record, *updates), ["b"], 1
    )
    assert tuples(lake.current(invoices), "number", "due") == [(7, "2026-02-01")]
