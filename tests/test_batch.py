"""End-to-end batch job tests, from CSV to gold, on a synthetic scenario small enough to verify by hand."""

from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.__main__ import main
from tallyhouse.feeds import ASSIGNMENTS, EVENTS, FEEDS, SUBSCRIPTIONS, TICKETS, USERS
from tallyhouse.plans import gold, silver
from tallyhouse.plans.audit import StepResult, Run, StepFailedError
from tallyhouse.plans.batch import BatchJob
from tallyhouse.revenue.queries import revenue_snapshot
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import Landing
from tallyhouse.support.providers import ProviderClassifier
from tests.rows import make_event, make_ticket, tuples, write_drop

SEED = "2026-03-01"
INCREMENT = "2026-03-05"
LATE = "2026-03-07_late_arrivals"
WORKSPACE_BY_USER = {1: 1, 2: 1, 3: 2, 4: 3, 5: 3, 6: 4, 7: 4}


def ids(user: int) -> dict:
    return {"user_id": f"P{user}", "workspace_id": f"team-{WORKSPACE_BY_USER[user]}"}


def make_user_events(user: int, day: int, *event_names: str) -> list[dict]:
    return [
        make_event(
            f"{user}-{day}-{name}", f"2026-03-0{day}T12:00:00Z", name, **ids(user)
        )
        for name in event_names
    ]


def person(user: int, role: str = "editor") -> dict:
    identity = {
        "email": f"secret{user}@example.org",
        "full_name": "Secret Name",
        "workspace_name": "Studio",
    }
    return (
        ids(user)
        | identity
        | {
            "role": role,
            "region": "NA",
            "acquisition_channel": "Ads",
            "signup_date": SEED,
        }
    )


def plan(workspace: int, revenue: int) -> dict:
    terms = {
        "plan_tier": "starter",
        "status": "active",
        "seats": 3,
        "monthly_recurring_revenue": revenue,
    }
    dates = {"start_date": SEED, "renewal_date": "2026-04-01"}
    return (
        {"subscription_id": f"plan-{workspace}", "workspace_id": f"team-{workspace}"}
        | terms
        | dates
    )


def assigned(user: int, experiment: str, variant: str, day: int = 1) -> dict:
    experiment_fields = {
        "experiment_id": experiment,
        "experiment_name": experiment.title(),
        "variant": variant,
    }
    return ids(user) | experiment_fields | {"assigned_at": f"2026-03-0{day}T08:00:00Z"}


SCENARIO_DROPS = {
    SEED: {
        EVENTS: [
            *make_user_events(
                1, 1, "signup", "create_project", "upload_asset", "generate_asset"
            ),
            *make_user_events(2, 1, "signup", "create_project", "upload_asset"),
            *make_user_events(3, 1, "signup", "create_project", "invite_collaborator"),
            *make_user_events(4, 1, "signup", "create_project"),
            *make_user_events(4, 2, "upload_asset", "publish"),
            *make_user_events(5, 1, "login"),
        ],
        USERS: [person(user) for user in range(1, 6)],
        SUBSCRIPTIONS: [plan(1, 299), plan(2, 0), plan(3, 4_500)],
        ASSIGNMENTS: [
            *(
                assigned(1, "a", "control"),
                assigned(2, "a", "variant_a"),
                assigned(3, "a", "variant_a"),
            ),
            *(assigned(4, "b", "control"), assigned(5, "b", "variant_b")),
        ],
        TICKETS: [
            make_ticket("case-1", "Saving is slow"),
            make_ticket("case-2", "My card was declined"),
        ],
    },
    INCREMENT: {
        EVENTS: [
            *make_user_events(3, 5, "upload_asset", "generate_asset", "publish"),
            *make_user_events(6, 5, "signup", "create_project", "upload_asset"),
            *make_user_events(
                7,
                5,
                "signup",
                "create_project",
                "generate_asset",
                "generate_asset",
                "print",
            ),
        ],
        USERS: [person(3, "owner"), person(6), person(7), person(7, "intern")],
        SUBSCRIPTIONS: [plan(2, 799), plan(4, 299)],
        ASSIGNMENTS: [
            assigned(3, "a", "variant_a", 5),
            assigned(6, "c", "control"),
            assigned(7, "c", "variant_a"),
        ],
        TICKETS: [
            make_ticket("case-3", "Nice colours", created_at="2026-03-05T09:00:00Z")
        ],
    },
    LATE: {
        EVENTS: make_user_events(5, 3, "generate_asset", "publish"),
        TICKETS: [
            make_ticket("case-2", "My card was declined", resolution_status="resolved")
        ],
    },
}


def snapshot_tables(lake: Lake) -> dict[str, list]:
    tables = [
        table
        for feed in FEEDS
        for table in (lake.bronze(feed), lake.silver(feed), lake.quarantine(feed))
    ]
    tables += [lake.enriched_tickets, *(mart.table(lake) for mart in gold.MARTS)]
    return {
        table.path.removeprefix(lake.root): tuples(table.read().drop("_extra_columns"))
        for table in tables
    }


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory) -> BatchJob:
    """Return a BatchJob that has processed all three scenario batches."""
    base_dir = tmp_path_factory.mktemp("story")
    lake = Lake(
        spark, str(base_dir / "lake"), clock=lambda: datetime(2026, 3, 8, tzinfo=UTC)
    )
    job = BatchJob(lake, Landing(spark, str(base_dir / "landing")))
    for batch_id, records in SCENARIO_DROPS.items():
        write_drop(base_dir / "landing", batch_id, records)
        job.run(batch_id)
    return job


def test_gold_tables(job):
    def read_mart(mart):
        return tuples(mart.table(job.lake).read())

    assert read_mart(gold.DAILY_PRODUCT_METRICS) == [
        ("2026-03-01", 5, 3, 0, 4, 5_897),
        ("2026-03-02", 1, 1, 1, 4, 5_897),
        ("2026-03-03", 1, 1, 1, 4, 5_897),
        ("2026-03-05", 3, 2, 1, 4, 5_897),
    ]
    assert read_mart(gold.ACTIVATION_FUNNEL) == [
        ("2026-03-01", 3, 3, 1, 1, 0),
        ("2026-03-02", 0, 0, 1, 0, 1),
        ("2026-03-03", 0, 0, 0, 1, 1),
        ("2026-03-05", 1, 1, 2, 2, 1),
    ]
    assert read_mart(gold.WORKSPACE_RETENTION) == [("2026-03", "2026-03", 4, 4, 1.0)]
    assert read_mart(gold.EXPERIMENT_READOUT) == [
        ("a", "A", "control", 1, 1, 0, 0.0),
        ("a", "A", "variant_a", 2, 1, 1, 0.5),
        ("b", "B", "control", 1, 0, 1, 1.0),
        ("b", "B", "variant_b", 1, 1, 1, 1.0),
        ("c", "C", "control", 1, 0, 0, 0.0),
        ("c", "C", "variant_a", 1, 1, 0, 0.0),
    ]
    assert read_mart(gold.SUPPORT_TOPIC_TRENDS) == [
        ("2026-03-02", "billing", 1, 1, 0.9),
        ("2026-03-02", "performance", 1, 1, 0.92),
        ("2026-03-05", "general_product_feedback", 1, 0, 0.73),
    ]


def test_last_batch_writes_quality_summary_and_audit_logs(job):
    def read_last_run_log(log, *columns):
        return tuples(log.read().filter("run_no = 3"), *columns)

    assert read_last_run_log(
        job.lake.quality_log, "check_name", "status", "observed_value"
    ) == [
        ("invalid_event_name", "WARN", "1"),
        ("null_summary_fields", "PASS", "{'summary': 0, 'topic': 0, 'sentiment': 0}"),
        ("plan_tier_enum", "PASS", "0"),
        ("primary_key_uniqueness", "PASS", "0"),
        ("publish_metric_reconciliation", "PASS", "silver=3,gold=3"),
    ]
    row_counts = dict(
        read_last_run_log(job.lake.summary_log, "asset_name", "row_count")
    )
    assert [row_counts[mart.name] for mart in gold.MARTS] == [4, 4, 15, 1, 6, 3]
    steps = read_last_run_log(
        job.lake.audit_log,
        "step_name",
        "status",
        "input_count",
        "output_count",
        "rejected_count",
    )
    assert len(steps) == 19
    assert {
        ("silver_app_events", "SUCCESS", 28, 26, 1),
        ("bronze_subscriptions", "SKIPPED", 0, 5, 0),
    } <= set(steps)


def test_late_batch_restates_one_day_and_updates_ticket(job):
    assert silver.days_touched_by(job.lake, EVENTS, 3) == [date(2026, 3, 3)]
    assert ("case-2", "resolved") in tuples(
        job.lake.enriched_tickets.read(), "ticket_id", "resolution_status"
    )


def test_queries_read_from_silver_tables(spark, job):
    snapshot_df = revenue_snapshot(spark, job.lake.root)
    assert tuples(snapshot_df) == [(4, 5_897)]
    assert all("/silver/" in path for path in snapshot_df.inputFiles())


def test_pii_is_stored_only_in_bronze(job):
    root = Path(job.lake.root)
    pii_files = [
        path
        for path in root.rglob("*.parquet")
        if "secret" in str(pq.ParquetFile(path).read()).lower()
    ]
    assert {path.relative_to(root).parts[0] for path in pii_files} == {"bronze"}


def test_batch_replay_is_idempotent_and_does_not_rewrite_silver_files(job):
    before = snapshot_tables(job.lake)
    silver_files = set(Path(job.lake.root, "silver").rglob("*.parquet"))
    job.run(SEED)
    assert snapshot_tables(job.lake) == before
    assert set(Path(job.lake.root, "silver").rglob("*.parquet")) == silver_files


def test_redelivered_batch_removes_omitted_records(spark, lake, tmp_path):
    job = BatchJob(lake, Landing(spark, str(tmp_path)), catalog_prefix="product")
    deliveries = [
        ("1", [make_event("E1", "2026-01-10T10:00:00Z")], [make_ticket("T1", "slow")]),
        (
            "2",
            [
                make_event("E1", "2026-02-10T10:00:00Z"),
                make_event("E2", "2026-03-10T10:00:00Z"),
                make_event("E3", "never"),
            ],
            [
                make_ticket("T1", "a bug"),
                make_ticket("T2", "invoice", created_at="2026-04-01T00:00:00Z"),
            ],
        ),
        ("2", [make_event("E3", "2026-01-11T10:00:00Z")], [make_ticket("T3", "hello")]),
    ]
    for batch_id, events, tickets in deliveries:
        write_drop(tmp_path, batch_id, {EVENTS: events, TICKETS: tickets})
        job.run(batch_id)

    for events in (lake.current(EVENTS), spark.table("product_silver.app_events")):
        assert tuples(events, "event_id", "_batch_id") == [("E1", "1"), ("E3", "2")]
    for adoption_df in (
        gold.FEATURE_ADOPTION.table(lake).read(),
        spark.table("product_gold.gold_feature_adoption"),
    ):
        assert tuples(adoption_df, "metric_date") == [("2026-01-10",), ("2026-01-11",)]
    assert tuples(lake.enriched_tickets.read(), "ticket_id", "summary") == [
        ("T1", "slow"),
        ("T3", "hello"),
    ]
    incremental_snapshot = snapshot_tables(lake)
    job.run("2", rebuild=True)
    assert snapshot_tables(lake) == incremental_snapshot


def test_run_resumes_from_failed_step_after_task_failure(spark, lake, tmp_path):
    def raise_timeout(request: str) -> str:
        raise TimeoutError

    write_drop(tmp_path, SEED, SCENARIO_DROPS[SEED])
    job = BatchJob(lake, Landing(spark, str(tmp_path)))
    with pytest.raises(StepFailedError, match="llm_enrichment"):
        replace(job, classifier=ProviderClassifier("unreachable", raise_timeout)).run(
            SEED
        )
    assert lake.summary_log.read().isEmpty()

    run = job.resume()
    assert tuples(
        run.entries(lake.audit_log).filter("attempt = 2 OR status = 'FAILED'"),
        "attempt",
        "step_name",
    ) == [
        (1, "llm_enrichment"),
        (2, "export_summary"),
        (2, "llm_enrichment"),
        (2, "quality_validation"),
    ]
    baseline_lake = replace(lake, root=str(tmp_path / "undisturbed"))
    replace(job, lake=baseline_lake).run(SEED)
    assert snapshot_tables(lake) == snapshot_tables(baseline_lake)


def test_next_run_processes_backlog_from_failed_run(spark, lake, tmp_path, monkeypatch):
    job = BatchJob(lake, Landing(spark, str(tmp_path)))
    for day in "123":
        write_drop(
            tmp_path, day, {EVENTS: [make_event(day, f"2026-03-0{day}T10:00:00Z")]}
        )
    job.run("1")
    with monkeypatch.context() as patch, pytest.raises(StepFailedError):
        patch.setattr(silver, "upsert_drops", None)
        job.run("2")
    job.run("3")
    assert gold.ACTIVATION_FUNNEL.table(lake).read().count() == 3


def test_durations_are_whole_seconds_and_never_negative(lake):
    start = lake.clock()
    timestamps = (start + timedelta(seconds=seconds) for seconds in (0, 2.9, 60, 0))
    run = Run.start(replace(lake, clock=lambda: next(timestamps)))
    run.stage({"forward": StepResult})
    run.stage({"clock_set_back": StepResult})
    assert tuples(lake.audit_log.read(), "step_name", "duration_seconds") == [
        ("clock_set_back", 0),
        ("forward", 2),
    ]


def test_resume_raises_without_previous_run(lake):
    with pytest.raises(ValueError, match="No run"):
        Run.resume(lake)


def test_command_line(spark, awkward, tmp_path, capsys):
    lake_args = ["--lake", str(tmp_path / "lake")]
    output_path = str(tmp_path / "result")
    write_drop(tmp_path, SEED, SCENARIO_DROPS[SEED])
    main(["import", *lake_args, "--data", awkward])
    main(["run", *lake_args, "--landing", str(tmp_path), SEED])
    main(["tables", *lake_args])
    assert (
        "gold: gold_activation_funnel, gold_daily_product_metrics"
        in capsys.readouterr().out
    )
    main(["query", "revenue_snapshot", "--data", awkward, "--output", output_path])
    assert spark.read.parquet(output_path).count() == 1
