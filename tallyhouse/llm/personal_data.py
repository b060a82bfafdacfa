"""Personal data (PII) entity types that can be detected by pattern matching."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.spans import let, find_match_spans

# Matches a number from 0 to 255, with optional leading zeros.
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class EntityType:
    """Detects ``pattern`` matches that pass ``is_valid``. ``may_occur`` is a cheap prefilter that skips most texts."""

    name: str
    pattern: str
    may_occur: Callable[[Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)

    def spans(self, text: Column) -> Column:
        """Return the matching spans in text order, each labelled with its ``kind`` and ``replacement``."""
        valid_spans = F.filter(
            find_match_spans(text, self.pattern),
            lambda span: self.is_valid(span["value"]),
        )
        labelled = F.transform(
            valid_spans,
            lambda span: label_span(span, self.name, F.lit(f"[{self.name.upper()}]")),
        )
        return F.when(self.may_occur(text), labelled).otherwise(F.array())


def label_span(span: Column, kind: str, replacement: Column) -> Column:
    return span.withField("kind", F.lit(kind)).withField("replacement", replacement)


def entity_type_from_phrases(name: str, phrases: Sequence[str]) -> EntityType:
    """Build an entity type that matches the given names or topics as whole words, ignoring case."""
    alternatives = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
    pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?![\p{{L}}\p{{N}}])"
    if not phrases or not all(phrases):
        raise ValueError("Give at least one phrase, and no empty one.")
    return EntityType(name, pattern, lambda text: text.rlike(pattern))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        weighted = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, i: digit.cast("int") * (1 + i % 2),
        )
        return (
            F.aggregate(
                weighted,
                F.lit(0),
                lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n),
            )
            % 10
            == 0
        )

    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(16, 19) & passes_luhn(digits),
    )


# The possessive quantifiers and lookbehinds don't affect matches; they avoid deep stacks and quadratic time on long runs.
EMAIL = EntityType(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda text: text.contains("@"),
)
IP = EntityType(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    lambda text: text.rlike(r"\.[0-9]"),
    lambda value: value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
)
CARD = EntityType(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    lambda text: text.rlike(r"[0-9](?:[ -]?[0-9]){15}"),
    _is_card_number,
)
PHONE = EntityType(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    lambda text: text.contains("+"),
    lambda value: F.length(_extract_digits(value)).between(8, 15),
)
ENTITY_TYPES = (EMAIL, IP, CARD, PHONE)
