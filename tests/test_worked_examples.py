"""Entry point tests on tables small enough to verify by hand, with a row on each side of every boundary.

All people, IDs and replies are synthetic.
"""

from datetime import UTC, datetime

import pytest
from pytest import approx

from tallyhouse.__main__ import discover_entry_points
from tests import awkward_data
from tests.rows import make_event, make_ticket, tuples


@pytest.fixture
def run(spark, tmp_path):
    """Run an entry point on the given tables. Records are numbered in order and default to a single batch_id."""

    def run_entry_point(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        input_tables = {
            table: [
                {"batch_id": "2026-01-07", "line_no": line_no} | record
                for line_no, record in enumerate(records)
            ]
            for table, records in tables.items()
        }
        return tuples(
            discover_entry_points()[name](
                spark, awkward_data.write(input_tables, tmp_path)
            ),
            *columns,
        )

    return run_entry_point


def plan(
    batch_id: str, subscription_id: str, workspace: str, revenue: int, **overrides
) -> dict:
    terms = {
        "plan_tier": "starter",
        "status": "active",
        "seats": "2",
        "monthly_recurring_revenue": str(revenue),
    }
    dates = {"start_date": "2025-01-01", "renewal_date": batch_id}
    return (
        {
            "batch_id": batch_id,
            "subscription_id": subscription_id,
            "workspace_id": workspace,
        }
        | terms
        | dates
        | overrides
    )


def assigned(
    user: str, variant: str, assigned_at: str = "2027-03-01T12:00:00Z", **overrides
) -> dict:
    defaults = {"experiment_id": "X", "experiment_name": "Tour", "workspace_id": "W1"}
    return (
        defaults
        | {"user_id": user, "variant": variant, "assigned_at": assigned_at}
        | overrides
    )


def person(user: str, **overrides) -> dict:
    identity = {
        "email": "a@example.org",
        "full_name": "A B",
        "workspace_id": "W1",
        "workspace_name": "Studio",
    }
    attributes = {
        "role": "admin",
        "region": "NA",
        "acquisition_channel": "Ads",
        "signup_date": "2025-12-31",
    }
    return {"user_id": user} | identity | attributes | overrides


def active(**days_by_id: str) -> list[dict]:
    """Build login events on each ID's space-separated dates, using the ID as both user and workspace."""
    pairs = [(user, day) for user, days in days_by_id.items() for day in days.split()]
    return [
        make_event(f"{user}{day}", f"{day}T00:00:00Z", user=user, workspace=user)
        for user, day in pairs
    ]


SUBSCRIPTION_VERSIONS = [
    plan("2026-01-30", "S1", "A", 100),
    plan("2026-01-31", "S1", "A", 100),
    plan("2026-01-31", "S2", "B", 50),
    plan("2026-02-01", "S1", "A", 160),
    plan("2026-02-01", "S1", "A", 999),
    plan("2026-02-02", "S2", "B", 50, status="past_due"),
    plan("2026-02-02", "S1", "A", 7, status="unheard of"),
    plan("2026-04-01", "S1", "A", 100),
    plan("2026-04-01", "S3", "B", 30, plan_tier="enterprise"),
    plan("2026-04-01", "S4", "C", 0),
]
MONTHLY_ACTIVITY = active(
    A="2025-12-31 2026-01-01 2026-02-01",
    B="2025-12-01 2026-02-28",
    C="2025-12-15",
    D="2026-01-31",
)


def test_reverted_subscription_terms_start_new_history_period(run):
    columns = (
        "subscription_id",
        "from_batch_id",
        "to_batch_id",
        "monthly_recurring_revenue",
        "versions",
    )
    assert run("subscription_history", *columns, subscriptions=SUBSCRIPTION_VERSIONS)[
        :3
    ] == [
        ("S1", "2026-01-30", "2026-02-01", 100, 2),
        ("S1", "2026-02-01", "2026-04-01", 160, 1),
        ("S1", "2026-04-01", None, 100, 1),
    ]


def test_revenue_changes_take_effect_on_drop_date(run):
    daily_rows = run("daily_revenue_as_of", subscriptions=SUBSCRIPTION_VERSIONS)
    assert [row[1:] for row in daily_rows] == [
        (1, 100),
        (2, 150),
        (2, 210),
        *[(1, 160)] * 58,
        (2, 130),
    ]


def test_revenue_movements(run):
    assert run("revenue_movements", subscriptions=SUBSCRIPTION_VERSIONS) == [
        ("2026-01", 0, 150, 0, 0, 0, 0, 150),
        ("2026-02", 150, 0, 0, 60, 0, 50, 160),
        ("2026-03", 160, 0, 0, 0, 0, 0, 160),
        ("2026-04", 160, 0, 30, 0, 60, 0, 130),
    ]


def test_net_revenue_retention(run):
    monthly_rows = run("net_revenue_retention", subscriptions=SUBSCRIPTION_VERSIONS)
    assert [row[2:] for row in monthly_rows] == [
        (2, 150, 1.0),
        (1, 160, 1.0667),
        (1, 160, 1.0667),
        (2, 130, 0.8667),
    ]


def test_revenue_by_plan(run):
    expected = [
        ("ALL", 4, 2, 4, 130, 50),
        ("enterprise", 1, 1, 2, 30, 0),
        ("starter", 3, 1, 2, 100, 50),
    ]
    assert run("revenue_by_plan", subscriptions=SUBSCRIPTION_VERSIONS) == expected


def test_events_are_attributed_to_plan_as_of_event_date(run):
    events = active(B="2026-01-30 2026-01-31 2026-02-01 2026-02-02 2026-04-01")
    assert [
        row[:2]
        for row in run(
            "adoption_by_plan_as_of",
            subscriptions=SUBSCRIPTION_VERSIONS,
            app_events=events,
        )
    ] == [
        *(("2026-01", "none"), ("2026-01", "starter")),
        *(("2026-02", "none"), ("2026-02", "starter")),
        ("2026-04", "enterprise"),
    ]


def test_retention_uses_cohort_size_as_denominator(run):
    assert run("workspace_retention", app_events=MONTHLY_ACTIVITY) == [
        ("2025-12", "2025-12", 3, 3, 1.0),
        ("2025-12", "2026-01", 1, 3, 0.3333),
        ("2025-12", "2026-02", 2, 3, 0.6667),
        ("2026-01", "2026-01", 1, 1, 1.0),
    ]


def test_activity_streak_spans_year_boundary_and_ends_at_gap(run):
    cohorts = run("workspace_cohorts", app_events=MONTHLY_ACTIVITY)
    assert [row[2:] for row in cohorts[:2]] == [
        ("2025-12", "2026-02", 3, 3),
        ("2025-12", "2026-02", 2, 1),
    ]


def test_channel_cohorts_include_users_with_no_activity(run):
    users = [
        person("A"),
        person("Z", acquisition_channel=" ADS "),
        person("B", signup_date="2026-01-01"),
    ]
    assert run(
        "user_retention_by_channel", app_events=MONTHLY_ACTIVITY, users_workspaces=users
    ) == [
        *(("ads", "2025-12", month_offset, 1, 2, 0.5) for month_offset in range(3)),
        ("ads", "2026-01", 1, 1, 1, 1.0),
    ]


def test_rolling_windows_cover_7_and_28_days(run):
    events = active(A="2026-03-01", B="2026-03-07 2026-03-08 2026-03-28 2026-03-29")
    rows = run("rolling_active_users", app_events=events)
    assert [row[1:] for row in rows] == [
        (1, 1, 1, 1),
        (1, 2, 2, 0.5),
        (1, 1, 2, 0.5),
        (1, 1, 2, 0.5),
        (1, 1, 1, 1),
    ]


def test_weeks_start_on_monday(run):
    events = active(A="2026-03-01 2026-03-02", B="2026-03-08 2026-03-16")
    assert run("workspace_growth_accounting", app_events=events) == [
        ("2026-02-23", 1, 1, 0, 0, 0),
        ("2026-03-02", 2, 1, 1, 0, 0),
        ("2026-03-09", 0, 0, 0, 0, 2),
        ("2026-03-16", 1, 0, 0, 1, 0),
    ]


def test_segments_include_subtotals_and_unknown_users(run):
    events = [
        make_event(str(i), "2026-03-01T00:00:00Z", user=user, event_value="5")
        for i, user in enumerate("AAB")
    ]
    rows = run("adoption_by_segment", app_events=events, users_workspaces=[person("A")])
    segments = {row[1:4]: row[4:] for row in rows}
    assert len(segments) == 14
    assert (
        segments["ALL", "ALL", "ALL"]
        == segments["ALL", "ALL", "unknown"]
        == (3, 2, 1, 15)
    )
    assert segments["NA", "admin", "unknown"] == (2, 1, 1, 10)


def test_workspace_outside_top_ten_is_omitted_but_counts_in_share_denominator(run):
    events = active(
        **dict.fromkeys("ABCDEFGHIJ", "2026-03-01"), K="2026-03-01 2026-03-31"
    )
    top_rows = run(
        "top_workspaces_by_feature",
        "place",
        "workspace_id",
        "event_share",
        app_events=events,
    )
    assert top_rows == [
        (1, "K", 2 / 12),
        *((rank, workspace, 1 / 12) for rank, workspace in enumerate("ABCDEFGHI", 2)),
    ]


def test_ticket_lookback_window_excludes_start_and_includes_end(run):
    times = {
        "a": "01T10:00:00",
        "b": "01T10:00:01",
        "c": "02T10:00:00",
        "d": "02T10:00:00",
        "e": "02T10:00:01",
    }
    events = [
        make_event(event_id, f"2026-03-{time}") for event_id, time in times.items()
    ]
    events.append(make_event("f", "2026-03-02T10:00:00", user="U2"))
    columns = ("last_event_id", "user_events_24h", "workspace_events_24h")
    context = run(
        "ticket_activity_context",
        *columns,
        app_events=events,
        support_feedback=[make_ticket("T1", "Hello")],
    )
    assert context == [("d", 3, 4)]


def test_eight_vs_two_conversions_out_of_ten_is_significant(run):
    users = [
        assigned(str(user), "control" if user < 10 else "variant_a")
        for user in range(20)
    ]
    events = [
        make_event(str(user), "2027-03-01T12:00:00Z", "publish", str(user))
        for user in range(8, 18)
    ]
    ((*_, lift, ci_low, ci_high, z, significant),) = run(
        "experiment_significance", experiments=users, app_events=events
    )
    assert (lift, ci_low, ci_high, z) == approx((0.6, 0.2494, 0.9506, 2.6833), abs=1e-4)
    assert significant


@pytest.mark.parametrize(
    "controls, chi_square, uneven", [(13, 144 / 14, False), (14, 169 / 15, True)]
)
def test_detects_sample_ratio_mismatch(run, controls, chi_square, uneven):
    users = [assigned(str(user), "control") for user in range(controls + 1)]
    users.append(assigned("0", "variant_a", batch_id="2026-01-14"))
    health = run("experiment_assignment_health", experiments=users)
    assert health == [("X", controls + 1, 2, approx(chi_square), uneven, 1, 1)]


def test_conversion_curves_cover_every_variant_and_day_in_any_year(run):
    users = [assigned(user, "variant_a") for user in "AB"] + [assigned("C", "control")]
    users += [
        assigned("D", "variant_a", "2027-03-03T00:00:00Z"),
        assigned("E", "variant_a", "2027-03-04T00:00:00Z"),
    ]
    events = [
        make_event("1", "2027-03-02T12:00:00Z", "publish", "A"),
        make_event("2", "2027-03-04T12:00:00Z", "publish", "B"),
    ]
    assert [
        row[1:]
        for row in run(
            "experiment_conversion_curve", experiments=users, app_events=events
        )
    ] == [
        *(("control", day, 0, 1, 0) for day in range(4)),
        ("variant_a", 0, 0, 4, 0),
        ("variant_a", 1, 1, 3, approx(1 / 3)),
        ("variant_a", 2, 0, 1, approx(1 / 3)),
        ("variant_a", 3, 1, 1, 1),
    ]


def test_volume_alerts_flag_missing_drop_but_tolerate_one_day_delay(run):
    sizes = {
        "2026-01-07": 4,
        "2026-01-21": 8,
        "2026-01-29": 2,
        "2026-01-30_late_arrivals": 1,
    }
    events = [
        make_event("E", "", batch_id=batch_id)
        for batch_id, size in sizes.items()
        for _ in range(size)
    ]
    assert [
        row[1:]
        for row in run("drop_volume_alerts", app_events=events)
        if row[0] == "app_events"
    ] == [
        ("2026-01-07", 4, None, None),
        ("2026-01-14", 0, 4, "missing"),
        ("2026-01-21", 8, 4, None),
        ("2026-01-29", 2, 6, "low"),
    ]


def test_reply_decode_classifies_each_failure_mode(run):
    responses = [
        (None, "{}"),
        (500, "{}"),
        (200, "{} thanks"),
        (200, "[{}]"),
        (200, '{"topic": 1, "confidence": 1}'),
    ]
    replies = [
        {"reply_id": i, "http_status": status, "body": body}
        for i, (status, body) in enumerate(responses)
    ]
    decoded = run(
        "provider_reply_decode",
        "reply_id",
        "outcome",
        "topic",
        "confidence",
        provider_replies=replies * 2,
    )
    assert [row[1] for row in decoded] == [
        "no_reply",
        "http_error",
        "malformed",
        "malformed",
        "ok",
    ]
    assert decoded[-1][2:] == (None, 1.0)


@pytest.mark.parametrize(
    "confidences, mean", [((1e13, 0.5), 5e12 + 0.25), ((1.5e308, 1.5e308), 1.5e308)]
)
def test_mean_confidence_includes_large_values_without_overflow(run, confidences, mean):
    tickets = [make_ticket(str(i), "Hello") for i in range(2)]
    replies = [
        {
            "reply_id": i,
            "ticket_id": str(i),
            "http_status": 200,
            "body": f'{{"confidence": {confidence}}}',
        }
        for i, confidence in enumerate(confidences)
    ]
    means = run(
        "provider_topic_trends",
        "avg_confidence",
        support_feedback=tickets,
        provider_replies=replies,
    )
    assert means == [(mean,)]


def test_reloaded_older_drop_takes_precedence(run):
    users = [
        assigned(user, "control", batch_id=batch_id)
        for user, batch_id in ("Aa", "Ab", "Bb", "Bc", "Cd", "Cc")
    ]
    loads = [
        {"batch_id": batch_id, "loaded_at": datetime(2026, 1, day, tzinfo=UTC)}
        for day, batch_id in enumerate("aba", 1)
    ]
    latest_rows = run(
        "latest_by_load_time",
        "user_id",
        "batch_id",
        experiments=users,
        drop_loads=loads,
    )
    assert latest_rows == [("A", "a"), ("B", "b"), ("C", "c")]


def test_normalization_recovers_some_rejected_subscriptions(run):
    raw_values = [(" PRO ", "Active"), ("trial", "past  due"), (None, "active")]
    plans = [
        plan("2026-01-07", "S", "A", 1, plan_tier=tier, status=status)
        for tier, status in raw_values
    ]
    assert [row[3:] for row in run("normalize_subscriptions", subscriptions=plans)] == [
        ("professional", "active", False, True),
        ("trial", "past due", False, False),
        ("", "active", False, False),
    ]


def test_null_and_empty_keys_form_separate_duplicate_groups(run):
    events = [
        make_event(key, "", batch_id=batch_id)
        for key, batch_id in zip([None, None, "", "", " "], "abaaa")
    ]
    assert [row[1:] for row in run("duplicate_keys", app_events=events)] == [
        (None, "", 2, 2),
        ("", "", 2, 1),
    ]


def test_counts_quarantined_records_by_outcome(run):
    valid_events = [
        make_event(key, "2026-03-01T00:00:00Z", batch_id=batch_id)
        for key, batch_id in ("Sa", "Rb", "Lc")
    ]
    invalid_events = [make_event(key, "never", batch_id="b") for key in "SRLM "]
    assert run("quarantine_outcomes", app_events=valid_events + invalid_events) == [
        ("app_events", "b", 5, 2, 1, 1, 1)
    ]
