"""Tests for CSV ingestion, using Python's CSV reader as the reference. The edge-case files are synthetic."""

import random
from collections import Counter

import pytest

from tallyhouse.feeds import EVENTS, FEEDS, POSITION_COLUMNS, TICKETS
from tallyhouse.plans.queries import ingest_lineage
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.queries import csv_drop_scan, drop_schema_drift
from tallyhouse.streaming.layers import bronze_job
from tallyhouse.streaming.queries import stream_bronze_ingest
from tallyhouse.streaming.replay import run_until_caught_up
from tests.awkward_data import parse_csv_rows, parse_csv_records, read
from tests.rows import make_ticket, tuples, write_drop

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


@pytest.fixture(params=["awkward", "sample", "empty"])
def tables(request):
    return request.param


def records_of(folder, feed):
    files = [file for file in read(folder)["drop_files"] if file["entity"] == feed.name]
    return [
        (file, record)
        for file in files
        for record in parse_csv_records(file["content"])
    ]


def test_ticket_files_are_read_exactly_as_written(spark, folder):
    expected = [
        (file["file_id"], *map(record.get, TICKETS.columns))
        for file, record in records_of(folder, TICKETS)
    ]
    assert Counter(tuples(csv_drop_scan(spark, folder))) == Counter(expected)


def test_ingestion_preserves_lineage_and_extra_columns(spark, folder):
    expected = []
    for file, record in records_of(folder, EVENTS):
        extras = ";".join(
            f"{name}={record[name]}"
            for name in sorted(record.keys() - EVENTS.columns)
            if record[name]
        )
        expected.append(
            (
                *map(record.get, EVENTS.columns),
                extras,
                file["batch_id"],
                file["file_name"],
            )
        )
    actual = tuples(ingest_lineage(spark, folder))
    assert Counter(row[:-1] for row in actual) == Counter(expected)
    assert {row[-1].isoformat() for row in actual} <= {"2026-04-11T00:00:00+00:00"}


def test_streamed_files_are_loaded_exactly_once(spark, folder):
    record_counts = Counter()
    missing_key_counts = Counter()
    for feed in FEEDS:
        for file, record in records_of(folder, feed):
            source = (feed.name, file["batch_id"], file["file_name"])
            record_counts[source] += 1
            missing_key_counts[source] += any(
                not (record.get(key) or "").strip() for key in feed.key
            )
    expected = sorted(
        (*source, count, missing_key_counts[source])
        for source, count in record_counts.items()
    )
    assert tuples(stream_bronze_ingest(spark, folder)) == expected


def test_schema_drift_is_reported_per_file(spark, folder):
    expected = []
    for file in read(folder)["drop_files"]:
        if feed := FEEDS_BY_NAME.get(file["entity"]):
            header, *records = parse_csv_rows(file["content"]) or [[]]
            missing_fields = [
                field for field in feed.fields if field.name not in header
            ]
            known_columns = [name for name in header if name in feed.columns]
            expected.append(
                (
                    *(file[name] for name in ("file_id", "batch_id", "entity")),
                    ",".join(field.name for field in missing_fields if field.required),
                    ",".join(
                        field.name for field in missing_fields if not field.required
                    ),
                    ",".join(name for name in header if name not in known_columns),
                    known_columns != sorted(known_columns, key=feed.columns.index),
                    len(records),
                    sum(len(record) != len(header) for record in records),
                )
            )
    assert tuples(drop_schema_drift(spark, folder)) == sorted(expected)


def test_parses_long_quoted_fields_bare_carriage_returns_and_unescaped_quotes(
    spark, tmp_path
):
    long_text = 'log "line",\r\n' * 20_000
    escaped_text = long_text.replace('"', '""')
    (tmp_path / "d1").mkdir()
    content = f'feedback_text,ticket_id\r\n"{escaped_text}",T1\r\na\rb,T2\n5" disk,T3\n \nlast,"T4\r"'
    (tmp_path / "d1" / "support_feedback.csv").write_bytes(content.encode())
    assert tuples(
        Landing(spark, str(tmp_path)).read(TICKETS, "d1"),
        "_line_no",
        "ticket_id",
        "feedback_text",
    ) == [
        (1, "T1", long_text),
        (2, "T2", "a\rb"),
        (3, "T3", '5" disk'),
        (4, None, " "),
        (5, "T4\r", "last"),
    ]


def test_feed_can_be_single_file_directory_or_missing(spark, tmp_path):
    for path in (
        "d1/app_events.csv",
        "d2/app_events/part.csv",
        "d2/app_events/12~app_events.csv",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("event_id\nE1\n")
    landing = Landing(spark, str(tmp_path))
    lineage_columns = ("_batch_id", "_file_id", "_source_file")
    second_batch_rows = [("d2", 0, "part.csv"), ("d2", 12, "app_events.csv")]
    assert tuples(landing.read(EVENTS), *lineage_columns) == [
        ("d1", 0, "app_events.csv"),
        *second_batch_rows,
    ]
    assert tuples(landing.read(EVENTS, "d2"), *lineage_columns) == second_batch_rows
    assert landing.read(EVENTS, "d*").isEmpty()
    assert landing.read(TICKETS).isEmpty()


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    (tmp_path / "d1").mkdir()
    (tmp_path / "d1" / "app_events.csv").write_text(
        '"event_id"\nE1\n', encoding="utf-8-sig"
    )
    for whole_file_bytes in (1, 1_000):
        assert tuples(
            Landing(spark, str(tmp_path), whole_file_bytes).read(EVENTS), "event_id"
        ) == [("E1",)]


@pytest.mark.parametrize("feed", [EVENTS, TICKETS])
def test_split_read_matches_whole_file_read(spark, awkward, tmp_path, feed):
    def read_sorted(landing):
        return landing.read(feed).orderBy(*POSITION_COLUMNS).drop("_line_no").collect()

    whole_file_landing = Landing(spark, str(tmp_path / "a b")).deliver(
        Dataset(spark, awkward).table("drop_files")
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 150)
    assert read_sorted(
        Landing(small_split_session, whole_file_landing.root, whole_file_bytes=700)
    ) == read_sorted(whole_file_landing)


def test_record_can_span_multiple_splits(spark, tmp_path):
    records = [
        make_ticket("T1", "short"),
        make_ticket("T2", 'a ""\n\n"b",\r\n' * 40),
        make_ticket("T3", "x\ny", user_comment="\n"),
    ]
    write_drop(tmp_path, "d1", {TICKETS: records})
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 50)
    actual = (
        Landing(small_split_session, str(tmp_path), whole_file_bytes=1)
        .read(TICKETS)
        .orderBy("_line_no")
        .collect()
    )
    assert [row[: len(TICKETS.columns)] for row in actual] == [
        tuple(map(r.get, TICKETS.columns)) for r in records
    ]


def test_delivery_to_hadoop_filesystem_matches_local_delivery(spark, awkward, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./drops", tmp_path.as_uri()
    )
    files_df = Dataset(spark, awkward).table("drop_files")
    local_rows, remote_rows = (
        Landing(spark, root)
        .deliver(files_df)
        .read(TICKETS)
        .orderBy(*POSITION_COLUMNS)
        .collect()
        for root in (str(tmp_path / "mounted"), "viewfs://store/drops/remote")
    )
    assert remote_rows == local_rows != []
    for batch_id in {record._batch_id for record in local_rows}:
        batch_df = Landing(spark, "viewfs://store/drops/remote").read(TICKETS, batch_id)
        assert batch_df.count() == sum(
            record._batch_id == batch_id for record in local_rows
        )


def test_split_read_matches_whole_file_read_with_malformed_quotes(spark, tmp_path):
    rng = random.Random(0)
    feed_dir = tmp_path / "d1" / TICKETS.name
    feed_dir.mkdir(parents=True)
    tokens = [
        '"',
        '"',
        '""',
        ',"',
        '",',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "bc",
        '5" disk',
    ]
    bodies = ["".join(rng.choices(tokens, k=rng.randint(0, 40))) for _ in range(60)]
    bodies += [
        '"a ""b"",\r\nc",T1\r\na\rb,T2\n5" disk,T3\n \nlast,"T4\r"',
        'x,T1\n"never closed,T2\ny,T3\n"",T4\r',
    ]
    for file_id, body in enumerate(bodies):
        header = rng.choice(
            [
                "feedback_text,ticket_id,user_comment\n",
                '\nfeedback_text,"odd\nname",ticket_id\r\n',
            ]
        )
        (feed_dir / f"{file_id}~part.csv").write_bytes((header + body).encode())

    def read_sorted(landing):
        return (
            landing.read(TICKETS).orderBy(*POSITION_COLUMNS).drop("_line_no").collect()
        )

    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 25)
    small_split_session.conf.set("spark.sql.files.maxPartitionNum", 8)
    assert read_sorted(
        Landing(small_split_session, str(tmp_path), whole_file_bytes=1)
    ) == read_sorted(Landing(spark, str(tmp_path)))


def test_streaming_ingestion_splits_large_files(spark, lake, tmp_path):
    write_drop(tmp_path / "a b", "d1", {TICKETS: [make_ticket("T1", "short")]})
    write_drop(
        tmp_path / "a b",
        "d2",
        {TICKETS: [make_ticket(f"T{n}", 'a\n"b"') for n in range(50)]},
    )
    landing = Landing(spark, str(tmp_path / "a b"), whole_file_bytes=500)
    run_until_caught_up(spark, [bronze_job(landing, lake, TICKETS)])
    columns = (*TICKETS.columns, "_batch_id", "_source_file")
    assert tuples(lake.raw(TICKETS), *columns) == tuples(
        Landing(spark, landing.root).read(TICKETS), *columns
    )
