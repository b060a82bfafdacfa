"""Tests comparing sketches, bootstrap intervals and Markov chain attribution with exact computations."""

import math
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.experiments.queries import experiment_bootstrap_interval
from tallyhouse.quality.lateness import QUANTILES
from tallyhouse.quality.queries import approx_lateness_quantiles
from tallyhouse.usage import queries, sketches
from tallyhouse.usage.attribution import removal_effects
from tests.comparison import expected_result
from tests.rows import make_df, tuples


@pytest.fixture(params=["awkward", "sample", "empty"])
def tables(request):
    return request.param


def assert_close(estimate: int, exact: int, scale: int | None = None) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_active_users_from_daily_sketches(spark, folder):
    events = expected_result("silver_app_events", folder).to_pandas()
    estimates = {
        row[:2]: row[2:] for row in queries.approx_active_users(spark, folder).collect()
    }
    for grain, frequency in (("day", "D"), ("week", "W"), ("month", "M")):
        for period, rows in events.groupby(events.event_ts.dt.to_period(frequency)):
            event_count, approx_users, approx_workspaces = estimates.pop(
                (grain, period.start_time.date())
            )
            assert event_count == len(rows)
            assert_close(approx_users, rows.user_id.nunique())
            assert_close(approx_workspaces, rows.workspace_id.nunique())
    assert not estimates


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "timestamp_seconds(id div 200000 * 86400) AS event_ts",
        "string(id % 300000) AS user_id",
        "'W' AS workspace_id",
    )
    sketches_df = sketches.daily_sketches(events_df)
    assert sketches_df.agg(F.max(F.length("users"))).first()[0] < 17_000
    assert_close(
        sketches.estimate_active_counts(sketches_df)
        .where("grain = 'month'")
        .first()
        .approx_users,
        300_000,
    )


def test_feature_overlap(spark, folder):
    events = expected_result("silver_app_events", folder).to_pandas()
    estimates = {
        row[:3]: row[3:]
        for row in queries.approx_feature_overlap(spark, folder).collect()
    }
    for month, rows in events.groupby(events.event_ts.dt.strftime("%Y-%m")):
        users = rows.groupby("event_name").user_id.agg(set)
        for a, b in combinations(sorted(users.index), 2):
            union_size, intersection_size = estimates.pop((month, a, b))
            assert 0 <= intersection_size <= union_size
            assert_close(union_size, len(users[a] | users[b]))
            assert_close(
                intersection_size,
                len(users[a] & users[b]),
                scale=len(users[a] | users[b]),
            )
    assert not estimates


def test_lateness_quantiles_are_within_rank_error_bounds(spark, folder):
    events = expected_result("valid_events", folder).to_pandas()
    first_arrivals = events.sort_values(["batch_id", "line_no"]).drop_duplicates(
        "event_id"
    )
    load_times = (
        pd.read_parquet(f"{folder}/drop_loads.parquet")
        .dropna()
        .groupby("batch_id")
        .loaded_at.min()
    )
    loaded_events = first_arrivals.join(load_times, on="batch_id", how="inner")
    delays = (
        loaded_events.loaded_at.dt.tz_localize(None) - loaded_events.event_ts
    ) // pd.Timedelta(seconds=1)
    delays_by_month = {
        month: sorted(group)
        for month, group in delays.groupby(loaded_events.event_ts.dt.strftime("%Y-%m"))
    }
    delays_by_month |= {"ALL": sorted(delays)} if delays_by_month else {}

    for row in approx_lateness_quantiles(spark, folder).collect():
        sorted_delays = delays_by_month.pop(row.activity_month)
        count = len(sorted_delays)
        assert row.event_count == count
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert (
                sorted_delays[min_rank - 1] <= row[name] <= sorted_delays[max_rank - 1]
            )
    assert not delays_by_month


def test_bootstrap_matches_cluster_robust_formula(spark, sample):
    assignments = expected_result("silver_experiments", sample).to_pandas()
    flags = assignments.merge(
        expected_result("experiment_user_flags", sample).to_pandas()
    )
    result = experiment_bootstrap_interval(spark, sample).collect()
    intervals = {row[:2]: row for row in result}
    num_large_arms = 0
    for arm, rows in flags.groupby(["experiment_id", "variant"]):
        row, published = intervals.pop(arm), rows.published_after_assignment
        assert (row.assigned_users, row.workspaces) == (
            len(rows),
            rows.workspace_id.nunique(),
        )
        assert row.conversion_rate == pytest.approx(published.mean())
        assert 0 <= row.ci_low <= row.ci_high <= 1
        if row.workspaces >= 30 and min(published.sum(), (1 - published).sum()) >= 20:
            num_large_arms += 1
            std_error = math.hypot(
                *(published - published.mean()).groupby(rows.workspace_id).sum()
            ) / len(rows)
            assert row.std_error == pytest.approx(std_error, rel=0.2)
            assert row.ci_low == pytest.approx(
                published.mean() - 1.96 * std_error, abs=std_error
            )
            assert row.ci_high == pytest.approx(
                published.mean() + 1.96 * std_error, abs=std_error
            )
    assert num_large_arms and not intervals
    assert sorted(experiment_bootstrap_interval(spark, sample).collect()) == sorted(
        result
    )


def test_attribution_matches_iterative_markov_chain_solution(spark, folder):
    transitions = (
        expected_result("event_transitions", folder)
        .select(["from_event", "to_event", "probability"])
        .to_pandas()
        .values
    )

    def compute_conversion_probs(removed_event=None):
        probs = {}
        for _ in range(2_000):
            previous_probs = probs | {"publish": 1.0, removed_event: 0.0}
            probs = {}
            for source, target, probability in transitions:
                probs[source] = probs.get(
                    source, 0.0
                ) + probability * previous_probs.get(target, 0.0)
        return probs

    baseline = compute_conversion_probs()
    rows = queries.publish_path_attribution(spark, folder).collect()
    assert {row.event_name for row in rows} == baseline.keys() - {"start", "publish"}
    for name, *metrics in rows:
        prob_without_event = compute_conversion_probs(name)["start"]
        assert metrics == pytest.approx(
            [
                baseline["start"],
                baseline[name],
                prob_without_event,
                1 - prob_without_event / baseline["start"],
            ]
        )


def test_removal_effect_is_null_without_publish_events(spark):
    transitions = [
        ("start", "login", 1.0),
        ("login", "login", 0.3),
        ("login", "end", 0.7),
    ]
    transitions_df = make_df(
        spark, "from_event string, to_event string, probability double", *transitions
    )
    assert tuples(removal_effects(transitions_df)) == [("login", 0.0, 0.0, 0.0, None)]
