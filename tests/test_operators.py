"""Test generic operators against brute-force reference results."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import frames, merge, skew
from tallyhouse.operators.asof import aggregate_as_of, with_bounded_time_buckets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.quantiles import exact_percentiles
from tests.rows import at, make_df, tuples


def test_upsert_replaces_whole_rows_and_never_matches_null_keys(spark):
    schema = "a string, b int, value string"
    target_df = make_df(
        spark, schema, ("x", 1, "old"), ("x", 2, "old"), ("x", None, "old")
    )
    updates_df = make_df(
        spark, schema, ("x", 1, None), ("y", 1, "new"), ("x", None, "new")
    )
    assert tuples(merge.upsert(target_df, updates_df, ["a", "b"])) == [
        ("x", None, "new", "inserted"),
        ("x", None, "old", "kept"),
        ("x", 1, None, "updated"),
        ("x", 2, "old", "kept"),
        ("y", 1, "new", "inserted"),
    ]


def test_diff_snapshots_uses_null_safe_equality(spark):
    before_df = make_df(spark, "id int, value int", (1, None), (2, None), (3, 1))
    after_df = make_df(spark, "id int, value int", (1, None), (2, 5), (4, None))
    changes = tuples(merge.diff_snapshots(before_df, after_df, ["id"]), "id", "change")
    assert changes == [
        (1, "unchanged"),
        (2, "updated"),
        (3, "removed"),
        (4, "inserted"),
    ]


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("slot_seconds", [1, 7, 1_000])
def test_as_of_aggregates_are_independent_of_bucket_size(
    spark, monkeypatch, ahead, slot_seconds
):
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    rng = Random(3)
    facts = [
        (rng.choice("aab"), rng.randrange(40), rng.randrange(-9, 10)) for _ in range(80)
    ]
    probes = [(rng.choice("abc"), rng.randrange(-2, 43)) for _ in range(60)]
    rows = [(key, at(time), None, value, value, value) for key, time, value in facts]
    rows += [
        (key, at(time), probe_id, None, None, None)
        for probe_id, (key, time) in enumerate(probes)
    ]
    timeline_df = make_df(
        spark,
        "key string, at timestamp, probe int, total bigint, low int, high int",
        *rows,
    )
    measures = {"sums": ["total"], "minima": ["low"], "maxima": ["high"]}
    result_df = aggregate_as_of(
        timeline_df,
        ["key"],
        "at",
        F.isnotnull("probe"),
        **measures,
        ahead=ahead,
        slot_seconds=slot_seconds,
    )

    expected = []
    for probe_id, (key, time) in enumerate(probes):
        values = [
            value
            for k, t, value in facts
            if k == key and (t >= time if ahead else t <= time)
        ]
        expected.append(
            (
                probe_id,
                sum(values),
                min(values, default=None),
                max(values, default=None),
            )
        )
    assert tuples(result_df, "probe", "total", "low", "high") == expected


@pytest.mark.parametrize("band_width", [1, 16, 4_096])
def test_percentiles_are_exact(spark, band_width):
    rng = Random(5)
    groups = {
        size: sorted(rng.randrange(-50, 200) for _ in range(size))
        for size in (1, 2, 10, 333)
    }
    rows = [
        (size, value, count)
        for size, values in groups.items()
        for value, count in Counter(values).items()
    ]
    histogram_df = make_df(
        spark,
        "size int, value bigint, weight bigint",
        *rows,
        (10, None, 4),
        (0, None, 1),
    )
    percentiles = {"p50": 50, "p90": 90, "p100": 100}
    expected = [
        (n, *(values[math.ceil(n * p / 100) - 1] for p in percentiles.values()))
        for n, values in groups.items()
    ]
    assert (
        tuples(
            exact_percentiles(
                histogram_df, ["size"], "value", "weight", percentiles, band_width
            )
        )
        == expected
    )


@pytest.mark.parametrize("last_edges", [0, 40])
def test_connected_components_of_long_chain_star_and_pair(spark, last_edges):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    star = [(f"star{n}", "star") for n in range(200)]
    edges_df = make_df(
        spark,
        "a string, b string",
        *chain,
        *star,
        ("pair1", "pair2"),
        ("pair2", "pair1"),
        ("loop", "loop"),
    )
    members = {}
    for node, component in connected_components(edges_df, last_edges).collect():
        members.setdefault(component, []).append(node[:4])
    assert sorted(members.values()) == [["chai"] * 301, ["pair"] * 2, ["star"] * 201]


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_skew_joins_match_plain_join_above_and_below_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    df = make_df(spark, "key string, n int", *zip("aaaabbc", range(7)))
    sizes_df = make_df(spark, "key string, size int", ("a", 4), ("b", 2))
    expected = tuples(df.join(sizes_df, "key"))
    assert (
        tuples(skew.make_lookup_join(sizes_df, "key", "size", hot_rows=3)(df))
        == expected
    )
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    facts_df, dimension_df = skew.salted(df, sizes_df, "key", spread_by="n")
    assert tuples(dimension_df, "key") == list(zip("ab" if broadcast_bytes else "aab"))
    assert (
        tuples(facts_df.join(dimension_df, ["key", skew.SALT]).drop(skew.SALT))
        == expected
    )


def test_observed_aggregate_is_available_when_optimized_away(spark):
    df, get_count = frames.observe_aggregate(spark.range(5).filter("id > 9"))
    df.groupBy("id").count().join(spark.range(3), "id").write.format("noop").mode(
        "append"
    ).save()
    assert get_count() == 0


def test_observed_aggregate_is_computed_directly_after_timeout(spark, monkeypatch):
    monkeypatch.setattr(frames, "OBSERVATION_WAIT_SECONDS", 0.1)
    df, get_max_id = frames.observe_aggregate(spark.range(5), "max(id)")
    assert get_max_id() == 4
    df.collect()


def test_oversized_time_bucket_is_split(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    df = make_df(
        spark,
        "key string, at timestamp",
        *(("hot", at(n / 7)) for n in range(100)),
        ("calm", at(1)),
    )
    bucket_counts_df = (
        with_bounded_time_buckets(df, ["key"], "at", 3_600)
        .groupBy("key", "_slot")
        .count()
    )
    assert max(tuples(bucket_counts_df, "count")) <= (11,)
