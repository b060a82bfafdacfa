"""Test column expressions against plain Python equivalents. Email addresses and malformed values are synthetic."""

import hashlib
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import casts, numbers, periods, privacy, text
from tests.rows import make_df


@pytest.fixture
def evaluate(spark):
    def run(function, values, data_type="string"):
        df = make_df(spark, f"value {data_type}", *((value,) for value in values))
        return (
            df.select(function("value").alias("result")).toArrow()["result"].to_pylist()
        )

    return run


def test_whitespace_handling_matches_python(evaluate):
    characters = [chr(code) for code in range(0x3100)]
    padded = [f"{c}a{c}{c}b{c}" for c in characters]
    assert evaluate(text.is_blank, characters) == [c.isspace() for c in characters]
    assert evaluate(text.trimmed, padded) == [value.strip() for value in padded]
    assert evaluate(text.cleaned, padded) == [
        " ".join(value.split()) for value in padded
    ]


def test_null_is_blank_but_zero_and_false_are_not(evaluate):
    assert evaluate(text.is_blank, [None, "", "NA"]) == [True, True, False]
    assert evaluate(text.is_blank, [0, None], "int") == [False, True]
    assert evaluate(text.is_blank, [False], "boolean") == [False]
    assert evaluate(text.cleaned, [None]) == [""]


def test_fingerprint_hashes_full_text(evaluate):
    values = [None, "", "größer 😠", "x" * 50_000 + "a", "x" * 50_000 + "b"]
    assert evaluate(text.fingerprint, values) == [
        hashlib.sha256((v or "").encode()).hexdigest()[:16] for v in values
    ]


def test_truncate_text_counts_code_points(evaluate):
    assert evaluate(
        lambda value: text.truncate_text(value, 96), ["😠" * 96, "😠" * 97]
    ) == ["😠" * 96, "😠" * 93 + "..."]


def test_masks_emails_and_pseudonymizes_user_ids(evaluate):
    emails = {
        "Ada@Example.org": "A***@Example.org",
        "@example.org": "u***@example.org",
        "😀b@c@example.org": "😀***@c@example.org",
        " a@b ": " ***@b ",
        "nobody": "",
        None: "",
    }
    assert evaluate(privacy.masked_email, emails) == list(emails.values())
    assert evaluate(privacy.pseudonym, ["U7", " ", "", None]) == [
        "user_u7",
        "user_ ",
        *["anonymous_user"] * 2,
    ]


def test_date_format_matches_only_valid_calendar_dates(evaluate):
    def is_valid_date(value):
        try:
            return bool(date.fromisoformat(value))
        except ValueError:
            return False

    values = [f"{year:04}-02-29" for year in range(10_000)]
    values += [
        f"{year:04}-{month:02}-{day:02}"
        for year in (0, 2025)
        for month in range(14)
        for day in range(33)
    ]
    assert evaluate(
        lambda value: casts.matches_type_format(value, "date"), values
    ) == list(map(is_valid_date, values))


def test_timestamp_parsing_applies_offsets_and_defaults_to_utc(evaluate):
    values = [
        "2026-03-08T02:30:00",
        "2026-03-08T02:30:00Z",
        " 2026-03-08T08:00:00+05:30\t",
        "2026-03-07T08:30:00.000000-18:00",
    ]
    assert all(
        evaluate(lambda value: casts.matches_type_format(value, "timestamp"), values)
    )
    epoch_seconds = evaluate(
        lambda value: F.unix_seconds(casts.converted(value, "timestamp")), values
    )
    assert set(epoch_seconds) == {datetime(2026, 3, 8, 2, 30, tzinfo=UTC).timestamp()}


@pytest.mark.parametrize(
    ("kind", "malformed"),
    [
        (
            "timestamp",
            [
                "2026",
                "12:30",
                "2026-01-01",
                "2026-01-01 10:00:00",
                "2026-01-01T23:59:60Z",
            ],
        ),
        (
            "timestamp",
            [
                "2026-01-01T10:00:00.1234567",
                "2026-01-01T10:00:00+18:01",
                "2026-01-01T10:00:00z",
            ],
        ),
        ("bigint", ["12.50", "1e3", "1,200", "٣", "+", str(2**63), "\x001"]),
        ("date", ["2026-1-1", "2026-01-01T00:00:00", "01/02/2026"]),
    ],
)
def test_rejects_malformed_values_a_lenient_cast_would_accept(
    evaluate, kind, malformed
):
    assert not any(
        evaluate(lambda value: casts.matches_type_format(value, kind), malformed)
    )


def test_bigint_cast_supports_full_64_bit_range(evaluate):
    values = [str(-(2**63)), str(2**63 - 1), " +" + "0" * 30 + "7"]
    assert evaluate(lambda value: casts.converted(value, "bigint"), values) == [
        -(2**63),
        2**63 - 1,
        7,
    ]


def test_ratios_round_half_away_from_zero(spark):
    pairs = [(n, d) for d in (3, 32, 800) for n in range(-d, d + 1)]
    ratios = (
        make_df(spark, "n bigint, d bigint", *pairs, (5, 0))
        .select(numbers.rounded_ratio("n", "d"))
        .collect()
    )
    expected = [
        float((Decimal(n) / d).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for n, d in pairs
    ]
    assert [row[0] for row in ratios] == [*expected, 0.0]


def test_periods_use_utc_before_and_after_epoch(evaluate):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
        datetime(2026, 3, 1, tzinfo=UTC),
    ]
    assert evaluate(periods.utc_day, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2026, 3, 1),
    ]
    assert evaluate(periods.utc_week, timestamps, "timestamp") == [
        date(1969, 12, 29),
        date(2026, 2, 23),
    ]
    months = evaluate(
        lambda value: periods.month_label(periods.utc_month(value)),
        timestamps,
        "timestamp",
    )
    assert months == ["1969-12", "2026-03"]
    epoch = F.timestamp_seconds(F.lit(0))
    assert evaluate(
        lambda value: periods.seconds_between(epoch, value), timestamps[:1], "timestamp"
    ) == [-1]


def test_drop_date_is_null_unless_name_starts_with_valid_date(evaluate):
    names = ["2026-03-07_late_arrivals", "2026-02-30", "2026", "backfill"]
    assert evaluate(periods.drop_date, names) == [date(2026, 3, 7), None, None, None]
