"""Test lake sharing, single-step runs, custom feeds, rule changes and user erasure. All records are synthetic."""

from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.__main__ import main
from tallyhouse.feeds import EVENTS, FEEDS, TICKETS, Feed, Field
from tallyhouse.plans import bronze, enrichment, gold, queries, silver
from tallyhouse.plans.audit import StepFailedError
from tallyhouse.plans.batch import BatchJob
from tallyhouse.plans.erasure import erase_users
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.lake import LakeInUseError
from tallyhouse.sources.landing import Landing
from tallyhouse.streaming import layers
from tallyhouse.streaming.replay import run_until_caught_up
from tallyhouse.support.providers import ProviderClassifier
from tests import awkward_data
from tests.comparison import expected_result
from tests.rows import make_event, make_df, make_ticket, tuples, write_drop

NOON = "2026-03-02T12:00:00Z"


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def get_audit_messages(run) -> dict[str, str]:
    return dict(
        run.entries(run.lake.audit_log)
        .orderBy("attempt")
        .select("step_name", "message")
        .collect()
    )


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    for batch_id, user in ("1A", "2B"):
        records = {
            EVENTS: [make_event(batch_id, NOON, user=user)],
            TICKETS: [make_ticket(batch_id, f"slow {user}", user_id=user)],
        }
        write_drop(tmp_path / "landing", batch_id, records)
    return Landing(spark, str(tmp_path / "landing"))


def test_batch_owned_lake_rejects_streaming_jobs_and_stays_usable(lake, landing):
    job = BatchJob(lake, landing, feeds=(TICKETS,))
    job.run("1")
    paths_before = set(Path(lake.root).rglob("*"))
    with pytest.raises(LakeInUseError, match="batch job"):
        layers.bronze_job(landing, lake, TICKETS)
    with pytest.raises(LakeInUseError, match="batch job"):
        layers.silver_job(landing.read_stream(EVENTS), lake)
    assert set(Path(lake.root).rglob("*")) == paths_before
    job.run("2")
    assert tuples(gold.SUPPORT_TOPIC_TRENDS.table(lake).read(), "ticket_count") == [
        (2,)
    ]


def test_streams_share_lake_only_with_streams_writing_other_tables(
    spark, lake, landing
):
    event_stream = landing.read_stream(EVENTS)
    run_until_caught_up(
        spark,
        [
            layers.bronze_job(landing, lake, EVENTS),
            layers.daily_activity_job(event_stream, lake),
        ],
    )
    with pytest.raises(LakeInUseError, match="the stream"):
        layers.silver_job(event_stream, lake)
    with pytest.raises(LakeInUseError, match="streaming jobs"):
        BatchJob(lake, landing).run("1")
    run_until_caught_up(spark, [layers.daily_activity_job(event_stream, lake)])
    assert lake.raw(EVENTS).count() == 2
    assert tuples(layers.DAILY_ACTIVITY.table(lake).read()) == [("2026-03-02", 2, 1, 0)]


def test_enrichment_runs_standalone_and_counts_classification_failures(lake, landing):
    job = BatchJob(lake, landing, feeds=(TICKETS,))
    run = replace(
        job, classifier=ProviderClassifier("mute", lambda request: "not JSON")
    ).run("1")
    main(["step", "--lake", lake.root, "--landing", landing.root, enrichment.STEP_NAME])
    audit_df = run.entries(lake.audit_log).filter(
        f"attempt = 2 OR step_name = '{enrichment.STEP_NAME}'"
    )
    assert tuples(audit_df, "attempt", "output_count", "rejected_count") == [
        (1, 1, 1),
        (2, 1, 0),
    ]
    assert tuples(gold.SUPPORT_TOPIC_TRENDS.table(lake).read(), "topic") == [
        ("performance",)
    ]
    assert (
        get_audit_messages(job.run("2"))["silver_support_feedback"] == silver.UPSERTED
    )
    with pytest.raises(ValueError, match="Unknown step"):
        job.run_step("tea break")


def test_unstarted_steps_stay_incremental_on_resume(lake, landing, monkeypatch):
    job = BatchJob(lake, landing, feeds=(EVENTS,))
    job.run("1")
    with monkeypatch.context() as patch, pytest.raises(StepFailedError):
        patch.setattr(bronze, "load", None)
        job.run("2")
    messages = get_audit_messages(job.resume())
    assert messages["silver_app_events"] == silver.UPSERTED
    assert messages["gold_feature_adoption"] == "Restated the touched days"
    assert tuples(gold.FEATURE_ADOPTION.table(lake).read(), "unique_users") == [(2,)]


def test_custom_feed_preserves_load_times_and_unknown_columns(spark, lake, tmp_path):
    fields = (Field("invoice_id"), Field("due", "date"), Field("amount", "bigint"))
    invoices = Feed(
        "invoices", ("invoice_id",), fields, dated_by="due", keeps_unknown_columns=True
    )
    drops = {
        "1": "invoice_id,due,amount\nA,2026-01-01,5\nB,2026-01-01,6\n",
        "2": "invoice_id,due,amount,note\n",
    }
    drops["2"] += "A,2026-02-01,7,raised\nB,2026-02-01,lots,typo\n"
    for day, (batch_id, content) in enumerate([*drops.items(), ("2", drops["2"])], 1):
        (tmp_path / batch_id).mkdir(exist_ok=True)
        (tmp_path / batch_id / "invoices.csv").write_text(content)
        fixed_clock_lake = replace(
            lake, clock=lambda day=day: datetime(2026, 5, day, tzinfo=UTC)
        )
        BatchJob(
            fixed_clock_lake, Landing(spark, str(tmp_path)), feeds=(invoices,)
        ).run(batch_id)
    current = tuples(
        lake.current(invoices), "invoice_id", "amount", "_extra_columns", "_loaded_at"
    )
    assert [(*row[:3], row[3].day) for row in current] == [
        ("A", 7, {"note": "raised"}, 2),
        ("B", 6, {}, 1),
    ]
    quarantined = tuples(
        lake.quarantine(invoices).read(), "_validation_errors", "_extra_columns"
    )
    assert quarantined == [("invalid_type:amount=lots", {"note": "typo"})]


def test_queries_read_imported_tables_and_load_times_from_lake(
    spark, lake, landing, awkward, tmp_path
):
    main(["import", "--lake", lake.root, "--data", awkward])
    bronze.load(lake, EVENTS, landing.read(EVENTS, "1"))
    lake_data = Dataset(spark, lake.root)
    exported_data = Dataset(spark, awkward)
    assert tuples(lake_data.table("ticket_labels")) == tuples(
        exported_data.table("ticket_labels")
    )
    assert tuples(lake_data.table("drop_loads")) == [
        (None, "1", lake.clock()),
        *tuples(exported_data.table("drop_loads")),
    ]
    output = str(tmp_path / "result")
    main(
        [
            "query",
            "reconcile_totals",
            "--data",
            lake.root,
            "--set",
            "tolerance=1000000",
            "--output",
            output,
        ]
    )
    assert (
        spark.read.parquet(output).count()
        == expected_result("reconcile_totals", awkward).num_rows
    )
    with pytest.raises(SystemExit, match="tolerance"):
        main(["query", "reconcile_totals", "--data", lake.root, "--set", "colour=red"])


def test_erasure_removes_user_rows_from_all_lake_files(spark, lake, tmp_path):
    events = [
        make_event("E1", NOON, user="Kept"),
        make_event("E1", NOON, user=" GONE "),
        make_event("E2", "never", user="gone"),
    ]
    write_drop(
        tmp_path,
        "1",
        {EVENTS: [events[0], make_event("E2", NOON, user="", project_id="gone too")]},
    )
    write_drop(
        tmp_path,
        "2",
        {
            EVENTS: events[1:],
            TICKETS: [make_ticket("T1", "gone as well", user_id="Gone")],
        },
    )
    job = BatchJob(lake, Landing(spark, str(tmp_path)), feeds=(EVENTS, TICKETS))
    bronze.load(lake, EVENTS, job.source.read(EVENTS, "1"))
    job.run("2")
    erase_users(
        lake, make_df(spark, "user_id string", ("gone",), (None,)), job.classifier
    )
    assert not [
        path
        for path in list_parquet_files(lake.root)
        if "gone" in str(pq.ParquetFile(path).read()).lower()
    ]
    assert tuples(lake.current(EVENTS), "user_id") == [("Kept",)]
    assert gold.SUPPORT_TOPIC_TRENDS.table(lake).read().isEmpty()


@pytest.mark.parametrize("tables", ["sample", "empty"])
@pytest.mark.parametrize("name", ["user_erasure"])
def test_erasure_matches_full_rebuild_from_remaining_records(result, folder, tmp_path):
    def get_user_key(row):
        return (row["user_id"] or "").strip().lower()

    before = awkward_data.read(folder)
    erased_users = {
        get_user_key(row)
        for row in before["users_workspaces"]
        if (row["role"] or "").strip() == "deactivated"
    } - {""}
    after = dict(before)
    link_columns = {
        "app_events": "event_id",
        "support_feedback": "ticket_id",
        "users_workspaces": "email",
    }
    for name in (*link_columns, "experiments"):
        erased_keys = {
            row.get(link_columns.get(name))
            for row in before[name]
            if get_user_key(row) in erased_users
        }
        erased_keys = {value for value in erased_keys if value and value.strip()}
        retained = [
            row for row in before[name] if get_user_key(row) not in erased_users
        ]
        after[name] = [
            row
            for row in retained
            if get_user_key(row) or row.get(link_columns.get(name)) not in erased_keys
        ]
    remaining_dir = awkward_data.write(after, tmp_path)
    actual = {row[0]: row[1:] for row in tuples(result)}
    assert len(actual) == 19
    for name in (*link_columns, "experiments"):
        assert actual[f"bronze_{name}"] == (len(before[name]), len(after[name]), None)
        assert (
            actual[f"silver_{name}"][1]
            == expected_result(f"silver_{name}", remaining_dir).num_rows
        )
    for mart in gold.MARTS:
        snapshots = (
            expected_result(mart.name.removeprefix("gold_"), path).to_pylist()
            for path in (folder, remaining_dir)
        )
        old, new = (
            {tuple(row[key] for key in mart.keys): row for row in rows}
            for rows in snapshots
        )
        assert actual[mart.name] == (
            len(old),
            len(new),
            sum(old[key] != new[key] for key in old.keys() & new.keys()),
        )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", ["record_provenance"])
def test_provenance_traces_every_record_to_its_source_file(result, folder, tmp_path):
    files = sorted(
        awkward_data.read(folder)["drop_files"], key=lambda file: file["file_id"]
    )
    batch_ids = sorted({file["batch_id"] for file in files})
    loaded = {}
    provenance = Counter()
    for feed in FEEDS:
        feed_files = [file for file in files if file["entity"] == feed.name]
        file_records = [
            (f, record)
            for f in feed_files
            for record in awkward_data.parse_csv_records(f["content"])
        ]
        loaded[feed.name] = [
            record | {"batch_id": f["batch_id"], "line_no": n}
            for n, (f, record) in enumerate(file_records)
        ]
        for file, record in file_records:
            extras = ";".join(
                f"{name}={record[name]}"
                for name in sorted(record.keys() - feed.columns)
                if record[name]
            )
            loaded_at = datetime(2026, 4, 11, tzinfo=UTC) + timedelta(
                hours=batch_ids.index(file["batch_id"])
            )
            keys = (*map(record.get, feed.key), "")[:2]
            provenance[
                feed.name, *keys, file["batch_id"], file["file_name"], loaded_at, extras
            ] += 1
    rows = tuples(result)
    totals = expected_result(
        "silver_conform", awkward_data.write(loaded, tmp_path)
    ).to_pydict()
    assert Counter(row[1:] for row in rows) <= provenance
    expected = Counter(
        silver=sum(totals["output_count"]), quarantine=sum(totals["quarantined_rows"])
    )
    assert Counter(row[0] for row in rows) == expected


def test_rule_change_backfill_inserts_removes_and_updates_events(spark, tmp_path):
    history = [
        make_event("released", NOON, "archive_board", event_value="1", batch_id="1"),
        make_event("rejected", NOON, batch_id="1"),
        make_event("replaced", NOON, "publish", event_value="1", batch_id="1"),
        make_event("replaced", NOON, batch_id="2"),
        make_event("same", NOON, event_value="1", batch_id="2"),
    ]
    folder = awkward_data.write(
        {EVENTS.name: [row | {"line_no": n} for n, row in enumerate(history)]}, tmp_path
    )
    assert [row[:6] for row in tuples(queries.rule_change_backfill(spark, folder))] == [
        ("rejected", "removed", "1", "login", None, None),
        ("released", "inserted", None, None, "1", "archive_board"),
        ("replaced", "updated", "2", "login", "1", "publish"),
    ]
