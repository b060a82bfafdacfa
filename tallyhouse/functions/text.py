"""Text cleaning functions that handle Unicode whitespace; Spark's built-in ``trim`` only removes U+0020."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, any_of, as_column, null_to_empty

# Unicode separators and whitespace control codes, as a string of characters and as a regex character class.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITE_SPACE_CLASS = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"

FINGERPRINT_DIGITS = 16


def trimmed(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def cleaned(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace to a single space. Null returns ''."""
    return null_to_empty(F.trim(F.regexp_replace(text, f"{WHITE_SPACE_CLASS}+", " ")))


def matches_trimmed(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the trimmed text fully matches a regular expression. Null input returns null."""
    return F.rlike(
        text, F.lit(rf"\A{WHITE_SPACE_CLASS}*+(?:{pattern}){WHITE_SPACE_CLASS}*+\z")
    )


def is_blank(value: ColumnOrName) -> Column:
    """Check whether a value is null, empty or only whitespace. Never returns null; 0 and false are not blank."""
    text = as_column(value).cast("string")
    # Fast path: nearly every value starts with a visible ASCII character, which takes two byte comparisons to check.
    starts_with_visible_ascii = text.between("!", "~")
    return F.isnull(text) | (~starts_with_visible_ascii & matches_trimmed(text, ""))


def fingerprint(text: ColumnOrName) -> Column:
    """Return the leading hex digits of the full text's SHA-256 hash. Null is hashed as ''."""
    return F.substring(F.sha2(null_to_empty(text), 256), 1, FINGERPRINT_DIGITS)


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a substring, so 'flag' matches the keyword 'lag'."""
    return any_of(F.contains(text, F.lit(keyword)) for keyword in keywords)


def truncate_text(text: ColumnOrName, limit: int, ellipsis: str = "...") -> Column:
    """Truncate the text for display to at most ``limit`` code points, ending with an ellipsis if truncated."""
    truncated = F.concat(F.substring(text, 1, limit - len(ellipsis)), F.lit(ellipsis))
    return F.when(F.length(text) > limit, truncated).otherwise(as_column(text))
