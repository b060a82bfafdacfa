"""Test incremental ingestion entry points against a full rebuild of each snapshot."""

import shutil

import pytest

from tallyhouse.feeds import ASSIGNMENTS, FEEDS
from tallyhouse.plans import gold, silver
from tallyhouse.plans.audit import Run
from tallyhouse.sources.dataset import Dataset
from tests import awkward_data
from tests.comparison import assert_same_rows, expected_result
from tests.rows import tuples


def iter_drop_snapshots(folder):
    """Yield the batch ID, record count per feed and post-load state of all tables for each pending drop."""
    tables = awkward_data.read(folder)
    files = sorted(tables["drop_files"], key=lambda file: file["file_id"])
    for batch_id in sorted({file["batch_id"] for file in files}):
        counts = {}
        for feed in FEEDS:
            feed_files = [
                file
                for file in files
                if (file["batch_id"], file["entity"]) == (batch_id, feed.name)
            ]
            records = [
                record
                for file in feed_files
                for record in awkward_data.parse_csv_records(file["content"])
            ]
            counts[feed.name] = len(records)
            if records:
                tables[feed.name] = [
                    row for row in tables[feed.name] if row["batch_id"] != batch_id
                ]
                tables[feed.name] += [
                    row | {"batch_id": batch_id, "line_no": n}
                    for n, row in enumerate(records)
                ]
        yield batch_id, counts, tables


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", ["bronze_ingest"])
def test_bronze_ingest(result, folder):
    expected = [
        (
            batch_id,
            f"bronze_{name}",
            "SUCCESS" if count else "SKIPPED",
            count,
            len(snapshot[name]),
        )
        for batch_id, counts, snapshot in iter_drop_snapshots(folder)
        for name, count in counts.items()
    ]
    assert tuples(result) == sorted(expected)


@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("name", ["full_batch_run"])
def test_full_batch_run(result, folder, tmp_path):
    expected = [
        (batch_id, row["asset_name"], row["row_count"])
        for batch_id, _, snapshot in iter_drop_snapshots(folder)
        for row in expected_result(
            "run_summary", awkward_data.write(snapshot, tmp_path)
        ).to_pylist()
    ]
    assert tuples(result) == sorted(expected)


@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("name", ["gold_refresh"])
def test_gold_refresh(result, folder, tmp_path):
    history = awkward_data.read(folder)
    baseline = {
        feed.name: [row for row in history[feed.name] if row["batch_id"] < "2026-04-01"]
        for feed in FEEDS
    }
    snapshots = (awkward_data.write(baseline, tmp_path), folder)

    expected = []
    for mart in gold.EVENT_MARTS:
        mart_rows = (
            expected_result(mart.name.removeprefix("gold_"), path).to_pylist()
            for path in snapshots
        )
        before, after = (
            {tuple(row[key] for key in mart.keys): row for row in rows}
            for rows in mart_rows
        )
        matches = [before[key] == after[key] for key in before.keys() & after.keys()]
        inserted = len(after) - len(matches)
        removed = len(before) - len(matches)
        expected.append(
            (
                mart.name,
                inserted,
                matches.count(False),
                removed,
                matches.count(True),
                len(after),
            )
        )
    assert tuples(result) == sorted(expected)


def test_silver_upsert_is_idempotent_and_skips_missing_feeds(
    spark, lake, awkward, tmp_path
):
    shutil.copy(f"{awkward}/experiments.parquet", tmp_path)
    for _ in range(2):
        run = Run.start(lake)
        run.stage(silver.steps(run, Dataset(spark, str(tmp_path))))
        stored_df = lake.current(ASSIGNMENTS).select(*ASSIGNMENTS.columns, "_batch_id")
        assert_same_rows(stored_df, expected_result("silver_experiments", awkward))
    audit_df = lake.audit_log.read()
    first, second = tuples(
        audit_df.filter("status = 'SUCCESS'"),
        "message",
        "output_count",
        "rejected_count",
    )
    assert second == ("Upserted by key", *first[1:])
    assert audit_df.filter("status = 'SKIPPED'").count() == 8
