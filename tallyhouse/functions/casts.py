"""Strict parsing of typed values from strings.

Spark's casts are lenient ('2024' and '12:30' both become timestamps), so a value must first match the
format of its type. The patterns accept only valid dates and UTC offsets, which avoids casting twice.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.text import matches_trimmed, trimmed

# Days 1 to 28 of any month, 29 and 30 of all but February, and 31 of the 31-day months.
_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_DATE = rf"(?!0000)(?:\d{{4}}-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29)"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"

TYPE_PATTERNS = {
    "date": _DATE,
    "timestamp": f"{_DATE}T{_TIME}(?:{_ZONE})?",
    "bigint": r"[+-]?\d+",
    "boolean": "true|false",
}


def matches_type_format(text: ColumnOrName, type_name: str) -> Column:
    """Return whether the trimmed string is a well-formed value of the type, or null for null input."""
    well_formed = matches_trimmed(text, TYPE_PATTERNS[type_name])
    return (
        well_formed & F.isnotnull(converted(text, type_name))
        if type_name == "bigint"
        else well_formed
    )


def converted(text: ColumnOrName, type_name: str) -> Column:
    """Cast a string that passes :func:`matches_type_format` to the given type. Blank strings become null.

    A timestamp without an offset is parsed as UTC regardless of the session time zone. Trimming is the
    expensive step, so it is only a fallback for values that can't be cast directly.
    """
    text = as_column(text)
    normalized = trimmed(text)
    if type_name == "timestamp":
        text = F.when(F.endswith(text, F.lit("Z")), text)
        normalized = F.regexp_replace(normalized, r"(T[\d:.]++)\z", "$1Z")
    return F.coalesce(text.try_cast(type_name), normalized.try_cast(type_name))
