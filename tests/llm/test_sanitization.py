"""Tests for PII sanitization. All addresses, numbers and names are synthetic."""

import math
import random
import re

import pytest

from tallyhouse.llm.personal_data import entity_type_from_phrases
from tallyhouse.llm.sanitization import (
    SanitizationPolicy,
    find_revealing_terms,
    sanitize,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, sorted_rows, words

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a1 .-+@_(é😀\n",
    *(
        "jo@example.com",
        "10.0.0.255",
        "256",
        "000",
        "4111111111111111",
        "4111 1111-1111 1112",
        "+1 (202) 555-0100",
    ),
]


def is_valid(kind, value):
    digits = [int(digit) for digit in value if digit.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def reference_masking(text):
    masked, offset = "", 0
    for kind, start, end in sorted(
        reference_spans(text), key=lambda span: (span[1], -span[2], span[0])
    ):
        masked += f"{text[offset:start]}[{kind.upper()}]" if start >= offset else ""
        offset = max(offset, end)
    return text and masked + text[offset:]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where Zorblat and Quixel occur only with one email address and other 'qu' words are common."""
    rng = random.Random(0)
    texts = [
        f"{words(rng, 6)} Dr Zorblat of Quixel: kim@example.org {words(rng, 6)}"
        for _ in range(5)
    ]
    texts += ["Wibbly lee@example.org"] * 5 + [
        f"Dr {words(rng, 30)} of" for _ in range(90)
    ]
    texts[0] = f"é ZORBLAT {' x' * 200} Zorblat of Quixel: Kim@example.org"
    return documents(spark, list(enumerate(texts)))


def test_spans_and_masks_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 10))) for _ in range(2000)
    ]
    rows = [*enumerate([*texts, " é ".join(texts)]), *EDGE_CASE_ROWS]
    docs = documents(spark, rows, spans="old", row=1, edits=2, doc=3)
    result = sanitize(docs, SanitizationPolicy(threshold=2))
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.spans)), row.row, row.doc)
        for row in result.collect()
    ]
    expected = [
        (doc_id, reference_masking(text), reference_spans(text), 1, 3)
        for doc_id, text in rows
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000 + ".1",
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "a@b" + ".c" * 100_000,
    ]
    actual = sorted(sanitize(documents(spark, list(enumerate(texts)))).collect())
    assert [row.text for row in actual] == [*texts[:4], "[EMAIL]"]


def test_disclosure_is_mutual_information_over_information_content(corpus):
    scores = {
        row.term: row.disclosure
        for row in find_revealing_terms(
            corpus, SanitizationPolicy(threshold=0)
        ).collect()
    }
    assert scores["zorblat"] == pytest.approx(1)
    assert scores["of"] == pytest.approx(
        math.log(0.05 / (0.05 * 0.95)) / -math.log(0.05)
    )
    assert "wibbly" not in scores


def test_generalises_or_redacts_revealing_terms_and_preserves_other_documents(corpus):
    before = sorted(corpus.collect())
    after = sorted(sanitize(corpus).collect())
    assert after[0].text == f"é [REMOVED] {' x' * 200} [REMOVED] of qu*: [EMAIL]"
    assert [tuple(span) for span in after[0].spans[:2]] == [
        ("email", 430, 445),
        ("term", 2, 9),
    ]
    assert after[5].text == "Wibbly [EMAIL]"
    assert [row.text for row in after[10:]] == [row.text for row in before[10:]]


def test_masks_custom_named_entities(corpus):
    actual = sorted(
        sanitize(
            corpus,
            SanitizationPolicy(kinds=[entity_type_from_phrases("person", ["zorblat"])]),
        ).collect()
    )
    assert actual[0].text.endswith("[PERSON] of qu*: ki*@example.org")


def test_handles_empty_input(spark):
    assert sanitize(documents(spark, [])).collect() == []
