"""Test boundary conditions of metrics and data quality checks on small, easily verified inputs."""

from datetime import date, timedelta
from random import Random

import pytest

from tallyhouse.experiments import conversions
from tallyhouse.functions.periods import SECONDS_PER_DAY
from tallyhouse.quality.checks import run_standard_checks
from tallyhouse.quality.queries import reconcile_totals
from tallyhouse.support.trends import detect_topic_spikes
from tallyhouse.usage import funnels, sessions
from tests.rows import at, make_df, tuples

EVENTS_SCHEMA = (
    "workspace_id string, user_id string, event_name string, event_ts timestamp"
)


@pytest.mark.parametrize("slot_seconds", [1, 4, 100])
def test_ordered_funnel_matches_brute_force(spark, slot_seconds):
    rng, names = Random(7), list(funnels.STAGES)
    journeys = [
        [(rng.choice(names), rng.randrange(12)) for _ in range(16)] for _ in range(150)
    ]
    stage_counts = [0] * len(names)
    for journey in journeys:
        previous_time = 0
        for stage, name in enumerate(names):
            if not (
                times := [
                    time
                    for event, time in journey
                    if event == name and time >= previous_time
                ]
            ):
                break
            previous_time = min(times)
            stage_counts[stage] += 1
    rows = [
        (str(n), "U", name, at(time))
        for n, journey in enumerate(journeys)
        for name, time in journey
    ]
    assert len(set(stage_counts)) == len(names)
    funnel_df = funnels.ordered_funnel(
        make_df(spark, EVENTS_SCHEMA, *rows), slot_seconds=slot_seconds
    )
    assert tuples(funnel_df) == [("2026-03-02", *stage_counts)]


def test_gap_equal_to_timeout_keeps_session_open(spark):
    times = [-900, 900, 2_700, 4_500.000001]
    rows = [("W", "U", "login", at(time), str(time), None) for time in times]
    sessions_df = sessions.user_sessions(
        make_df(spark, f"{EVENTS_SCHEMA}, event_id string, project_id string", *rows)
    )
    assert tuples(sessions_df, "session_start", "event_count") == [
        (at(-900), 3),
        (at(times[-1]), 1),
    ]


def test_conversions_count_from_assignment_time_within_assigned_workspace(spark):
    users = ("before", "exactly", "guest", "idle")
    assignments_df = make_df(
        spark,
        "experiment_id string, variant string, workspace_id string, user_id string, assigned_at timestamp",
        *(("X", "control", "W", user, at(0)) for user in users),
    )
    publishes = [
        ("W", "before", -1e-6),
        ("W", "before", -14 * SECONDS_PER_DAY),
        ("W", "exactly", 0),
        ("W", "exactly", 14 * SECONDS_PER_DAY),
    ]
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        *(
            (w, user, "publish", at(t))
            for w, user, t in [*publishes, ("other", "guest", 5)]
        ),
    )

    def get_converted_users(join_keys):
        return tuples(
            conversions.with_conversions(assignments_df, events_df, join_keys).filter(
                "published"
            ),
            "user_id",
        )

    assert get_converted_users(conversions.USER_WORKSPACE_KEYS) == [("exactly",)]
    assert get_converted_users(conversions.USER_KEYS) == [("exactly",), ("guest",)]
    publish_counts = tuples(
        conversions.count_pre_post_publishes(assignments_df, events_df),
        "user_id",
        "before",
        "after",
    )
    assert publish_counts == [
        ("before", 2, 0),
        ("exactly", 0, 1),
        ("guest", 0, 0),
        ("idle", 0, 0),
    ]


def test_count_equal_to_threshold_is_not_a_spike(spark):
    start_date = date(2026, 1, 1)
    # Four tickets every other day give a mean of 2 and a standard deviation of 2, so the threshold is 8.
    rows = [
        (start_date + timedelta(day), topic, 4)
        for topic in "ab"
        for day in range(0, 28, 2)
    ]
    rows += [(start_date + timedelta(28), "a", 8), (start_date + timedelta(28), "b", 9)]
    flagged_df = detect_topic_spikes(
        make_df(spark, "feedback_date date, topic string, ticket_count bigint", *rows)
    )
    assert tuples(
        flagged_df.filter("baseline_mean IS NOT NULL OR is_spike").drop("feedback_date")
    ) == [
        ("a", 8, 2.0, 2.0, False),
        ("b", 9, 2.0, 2.0, True),
    ]


def test_every_standard_check_detects_violations(spark):
    results_df = run_standard_checks(
        users=make_df(
            spark, "user_id string", *zip(["U1", "U1", "U1", None, None, "U2"])
        ),
        subscriptions=make_df(
            spark, "plan_tier string", *zip(["trial", "pro", " trial", None])
        ),
        events=make_df(spark, "event_name string", *zip(["publish", "login"])),
        rejected_events=spark.range(4),
        daily_metrics=make_df(spark, "publish_events bigint"),
        enriched_tickets=make_df(
            spark,
            "summary string, topic string, sentiment string",
            ("\t", None, "neutral"),
        ),
    )
    assert tuples(results_df, "check_name", "status", "observed_value") == [
        ("invalid_event_name", "WARN", "4"),
        ("null_summary_fields", "FAIL", "{'summary': 1, 'topic': 1, 'sentiment': 0}"),
        ("plan_tier_enum", "FAIL", "3"),
        ("primary_key_uniqueness", "FAIL", "2"),
        ("publish_metric_reconciliation", "FAIL", "silver=1,gold=0"),
    ]


def test_reconciliation_tolerance_is_inclusive(spark, sample):
    reconciled_by_diff = dict(
        tuples(reconcile_totals(spark, sample, tolerance=1), "difference", "reconciled")
    )
    assert (reconciled_by_diff[0], reconciled_by_diff[1], reconciled_by_diff[2]) == (
        True,
        True,
        False,
    )
