"""Small randomized tables for edge-case testing. All people, text and corrupt values are synthetic.

Values are drawn from small pools to produce duplicate keys, tied timestamps and intervals that end exactly
on boundaries. Keys are skewed: one hot key of each type accounts for about a third of the rows.
"""

import csv
import io
import json
from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.feeds import (
    ASSIGNMENTS,
    EVENTS,
    FEEDS,
    SUBSCRIPTIONS,
    TICKETS,
    USERS,
    Feed,
    Field,
)
from tallyhouse.sources.dataset import SCHEMAS, export_schema

Tables = Mapping[str, list[dict]]

DROPS = [
    "007",
    "2025-11-05",
    "2025-12-24",
    "2025-12-24_late_arrivals",
    "2026-02-11",
    "2026-02-30",
    "2026-03-04",
    "2026-03-20_late_arrivals",
    "2026-04-01",
    "by hand: 50%",
]
PENDING_DROPS = ["2026-03-20_late_arrivals", "2026-04-08", "_second try+1"]
DIRTY_VALUES = [
    *(
        None,
        None,
        "",
        " ",
        "\t",
        "\u00a0\u3000",
        "pro",
        "Active",
        "NA",
        "null",
        "12.5",
        "2026",
        "\x00",
    ),
    *(
        "2026-02-29",
        "2026-01-01T24:00:00Z",
        "2026-01-01 10:00:00",
        "2026-01-01T10:00:00+18:01",
        "٣",
        str(2**63),
    ),
]
PHRASES = [
    *(
        "It is SLOW",
        "a flag",
        "blank page",
        "my card",
        "Invite",
        "so fast",
        "first-run",
        "success\u2003 state",
    ),
    *(
        "upgrading",
        'she said "hi", twice',
        "C:\\temp\\",
        "line\r\nbreak",
        "größer 😠",
        "x" * 95,
        "thanks",
    ),
]
TOPICS = ["performance", "billing", "onboarding"]
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def tables(seed: int) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    sizes = {
        EVENTS: 2_500,
        USERS: 120,
        SUBSCRIPTIONS: 200,
        ASSIGNMENTS: 250,
        TICKETS: 400,
    }
    return {
        feed.name: generator.history(feed, size) for feed, size in sizes.items()
    } | {
        "drop_files": [
            generator.file(file_id)
            for file_id in generator.sample(range(-5, 2_000), 45)
        ],
        "drop_loads": [generator.load(load_id) for load_id in range(14)],
        "provider_replies": generator.with_copies(
            [generator.reply(reply_id) for reply_id in range(300)]
        ),
        "ticket_labels": [generator.label(f"T{number}") for number in range(0, 260, 2)],
    }


def write(rows_by_table: Tables, data_dir: Path) -> str:
    """Write all dataset tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in (
        {feed.name: export_schema(feed) for feed in FEEDS} | SCHEMAS
    ).items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read(data_dir: str) -> dict[str, list[dict]]:
    table_names = [*(feed.name for feed in FEEDS), *SCHEMAS]
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }


def parse_csv_rows(content: str) -> list[list[str]]:
    """Parse the header and data rows with the standard library CSV reader."""
    return [row for row in csv.reader(io.StringIO(content, newline="")) if row]


def parse_csv_records(content: str) -> list[dict]:
    header, *records = parse_csv_rows(content) or [[]]
    return [
        {name: value or None for name, value in zip(header, record)}
        for record in records
    ]


class _DataGenerator(Random):
    def hot(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def instant(self) -> datetime:
        days = self.choice(
            [0, 1, 6, 7, 14, 27, 28, 29, 56, 57, 63, 70, 77, 84, 98, 104]
        )
        seconds = self.choice(
            [0, 0, 0, 1, -1e-6, 1799, 1800, 1800.000001, 3600, 5400, 9000.5, 86399]
        )
        return datetime(2025, 12, 17, tzinfo=UTC) + timedelta(
            days=days, seconds=seconds
        )

    def written(self, timestamp: datetime) -> str:
        offset_iso = timestamp.astimezone(
            timezone(timedelta(minutes=self.choice([330, -480, 1080])))
        ).isoformat()
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        return self.choice([f"{naive_iso}Z", f"{naive_iso}Z", naive_iso, offset_iso])

    def value(self, field: Field, user_idx: int) -> str | None:
        if field.allowed:
            return self.choice(field.allowed)
        factories: dict[str, Callable[[], str | None]] = {
            "timestamp": lambda: self.written(self.instant()),
            "date": lambda: self.choice(["2024-02-29", "2025-12-31", "2026-02-01"]),
            "bigint": lambda: self.choice(["0", "-5", "+7", "007", "40", "3000000000"]),
            "event_id": lambda: self.hot("E", 1_500),
            "user_id": lambda: f"Ü{user_idx}",
            "workspace_id": lambda: (
                f"W{user_idx // 2}" if self.random() < 0.85 else self.hot("W", 25)
            ),
            "subscription_id": lambda: self.hot("S", 30),
            "ticket_id": lambda: self.hot("T", 250),
            "experiment_id": lambda: self.hot("X", 5),
            "project_id": lambda: self.choice(
                [None, f"P{user_idx}", f"P{user_idx + bool(user_idx % 7)}"]
            ),
            "email": lambda: self.choice(
                [
                    "ada@example.org",
                    "@example.org",
                    "😀b@c@example.org",
                    "nobody",
                    " a@B ",
                ]
            ),
            "acquisition_channel": lambda: self.choice(
                ["Paid  Search", "paid search", "CAFÉ"]
            ),
            "feedback_text": lambda: self.choice([" ", "\n\t"]).join(
                self.sample(PHRASES, self.randint(1, 2))
            ),
        }
        return (
            factories.get(field.type)
            or factories.get(field.name)
            or (lambda: self.choice(["One", "Two"]))
        )()

    def record(self, feed: Feed) -> dict:
        user_idx = int(self.hot("", 45))
        record = {field.name: self.value(field, user_idx) for field in feed.fields}
        for name in feed.columns:
            if self.random() < 0.025:
                record[name] = self.choice(DIRTY_VALUES)
            elif self.random() < 0.03:
                record[name] = f"\u2003{record[name]}\r"
        return record

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def history(self, feed: Feed, size: int) -> list[dict]:
        source_positions = (
            {"batch_id": self.choice(DROPS), "line_no": 3 * line - 10}
            for line in range(size)
        )
        return self.with_copies(
            [self.record(feed) | position for position in source_positions]
        )

    def file(self, file_id: int) -> dict:
        feed = self.choice([*FEEDS, EVENTS, TICKETS])
        header = [
            name for name in [*feed.columns, "build", "a, b"] if self.random() < 0.95
        ]
        if self.random() < 0.4:
            self.shuffle(header)
        content = io.StringIO()
        for row_idx in range(self.choice([0, 1, 6, 25, 25])):
            record = self.record(feed)
            fields = (
                [record.get(name, self.choice(["", "v;1"])) for name in header]
                if row_idx
                else header
            )
            if row_idx and self.random() < 0.15:
                fields = self.choice([fields[:-2], [*fields, "stray"], [""]])
            line = io.StringIO()
            csv.writer(
                line, quoting=self.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            ).writerow(fields)
            content.write(
                self.choice(["", "", "\n"])
                + line.getvalue()[:-2]
                + self.choice(["\n", "\r\n", "\r\n\r\n"])
            )
        return {
            "file_id": file_id,
            "batch_id": self.choice(PENDING_DROPS),
            "entity": feed.name if self.random() < 0.9 else "invoices",
            "file_name": self.choice(
                ["part.csv", "_hidden.csv", "a b+c%20[1]:é.csv.gz", f"{file_id}~x.csv"]
            ),
            "content": self.choice(
                [content.getvalue(), content.getvalue().rstrip("\r\n")]
            ),
        }

    def load(self, load_id: int) -> dict:
        timestamps = [
            None,
            datetime(1969, 1, 1, tzinfo=UTC),
            datetime(2026, 4, 2, tzinfo=UTC),
            self.instant(),
        ]
        return {
            "load_id": load_id,
            "batch_id": self.choice(DROPS),
            "loaded_at": self.choice(timestamps),
        }

    def reply(self, reply_id: int) -> dict:
        payload = {
            "topic": self.choice([*TOPICS, "Billing", "", None, 7, ["billing"]]),
            "Topic": "wrong case",
            "summary": self.choice([*PHRASES, {"topic": "nested"}]),
            "sentiment": self.choice(["negative", "Negative", "positive", True]),
            "confidence": self.choice(
                [0.1, 0.2, 0.12345, 1, 0, -0.5, 2.5e-7, "0.9", None, False]
            ),
            "severity_hint": "low",
        }
        body = json.dumps(
            dict(self.sample(list(payload.items()), self.randint(3, 6))),
            indent=self.choice([None, 2]),
        )
        invalid_bodies = [
            None,
            "",
            "null",
            body[:-1],
            f"[{body}]",
            f"Sure: {body}",
            f"{body} Bye",
            body * 2,
            f"{body},1]",
        ]
        return {
            "reply_id": reply_id,
            "ticket_id": self.hot("T", 260),
            "received_at": self.instant(),
            "http_status": self.choice([200] * 8 + [None, 503]),
            "body": (
                f" {body}\n"
                if self.random() < 0.7
                else self.choice([*invalid_bodies, body.replace('"', "'")])
            ),
        }

    def label(self, ticket_id: str) -> dict:
        labels = {
            "topic": self.choice(TOPICS),
            "sentiment": self.choice(["negative", "positive", None]),
        }
        return {"ticket_id": ticket_id, "labelled_at": self.instant(), **labels}
