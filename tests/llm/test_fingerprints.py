import random
from collections import Counter

import pytest

from tallyhouse.llm.fingerprints import (
    DEFAULT_TABLE_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
    reconcile,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, words


@pytest.mark.parametrize("seed", range(20))
def test_reconcile_recovers_exact_paragraph_diff(seed):
    rng = random.Random(seed)
    paragraphs = [words(rng, 5).encode() for _ in range(5 + 20 * seed)]
    old, new = (rng.choices(paragraphs, k=len(paragraphs)) for _ in range(2))
    old_digests, new_digests = (
        set(paragraph_digests(b"\n".join(version))) for version in (old, new)
    )
    diff = reconcile(b"\n".join(old), b"\n".join(new))
    assert (set(diff.removed), set(diff.added)) == (
        old_digests - new_digests,
        new_digests - old_digests,
    )
    assert (
        diff.likeness
        == (Counter(old) & Counter(new)).total() / (Counter(old) | Counter(new)).total()
    )


def test_table_size_scales_with_diff_size_not_text_length():
    lines = [f"line {number}".encode() for number in range(70_000)]
    assert (
        reconcile(b"\n".join(lines), b"\n".join([b"new", *lines[1:]])).n_cells
        == 3 * DEFAULT_TABLE_WIDTH
    )
    assert (
        1000
        < reconcile(b"\n".join(lines[:3000]), b"\n".join(lines[1000:3000])).n_cells
        < 4000
    )


def test_fingerprints_resolve_small_diffs_and_full_texts_resolve_all_diffs(spark):
    long_text = "\n".join(map(str, range(200)))
    pairs = [
        ("a\nb\nc", " c\r\n\nb\nd"),
        (None, " \n"),
        (None, "a"),
        (long_text, f"{long_text}\n0"),
        (long_text, "other"),
    ]
    compared = spark.createDataFrame(pairs, "old string, new string").select(
        compare_versions("old", "new"),
        compare_fingerprints(fingerprint("old"), fingerprint("new")),
    )
    text_diffs, fingerprint_diffs = zip(*compared.collect())
    assert [diff.likeness for diff in text_diffs] == [0.5, 1, 0, 200 / 201, 0]
    assert text_diffs[0][1:3] == (paragraph_digests(b"a"), paragraph_digests(b"d"))
    assert fingerprint_diffs == (*text_diffs[:4], None)


def test_equal_texts_have_equal_fingerprints(spark):
    rows = (
        documents(spark, EDGE_CASE_ROWS, fingerprint=1)
        .withColumn("fingerprint", fingerprint("text"))
        .collect()
    )
    pairs = {((row.text or "").strip(), row.fingerprint) for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})
    assert (
        documents(spark, [])
        .select(fingerprint("text"), compare_versions("text", "text"))
        .collect()
        == []
    )
