import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest

from tallyhouse.llm.suffix_array import longest_previous_factors
from tallyhouse.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.samples import EDGE_CASE_ROWS, documents, sorted_rows, words


def brute_force(rows, length):
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank = {}
    for _, rank, text in texts:
        for start in range(len(text) - length + 1):
            min_rank[text[start : start + length]] = min(
                rank, min_rank.get(text[start : start + length], rank)
            )
    results = []
    for doc_id, rank, text in texts:
        removed = [False] * len(text)
        for start in range(len(text) - length + 1):
            if min_rank[text[start : start + length]] < rank:
                removed[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return sorted_rows(results)


def run_suffix_dedup(docs, **options):
    rows = remove_duplicate_substrings(docs, **options).collect()
    return sorted_rows(
        [
            (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
            for row in rows
        ]
    )


@pytest.mark.parametrize("shortest", [1, 4])
def test_longest_previous_factors_match_brute_force(shortest):
    rng = np.random.default_rng(0)
    prefixes = rng.integers(0, 2, (300, 7), np.uint8) * 255
    positions = rng.integers(0, 60, 300)
    rows = prefixes.tolist()
    expected = [
        max(
            (
                len(commonprefix([row, other]))
                for other, other_pos in zip(rows, positions)
                if other_pos < pos
            ),
            default=0,
        )
        for row, pos in zip(rows, positions)
    ]
    assert longest_previous_factors(prefixes, positions, shortest).tolist() == [
        n * (n >= shortest) for n in expected
    ]


def test_removes_only_matches_of_at_least_50_bytes_from_later_documents(spark):
    passage = words(random.Random(0), 40).encode("ascii", "ignore").decode()
    rows = [(1, passage * 2), (2, f"<{passage[:50]}>"), (3, f"[{passage[60:109]}]")]
    removed = {
        doc_id: spans
        for doc_id, _, spans, _ in run_suffix_dedup(documents(spark, rows))
    }
    assert removed == {1: [], 2: [(1, 51)], 3: []}


@pytest.mark.parametrize(
    "sizes",
    [{}, {"group_bytes": 4000, "bucket_suffixes": 256}],
    ids=["roomy", "salted"],
)
def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(spark, sizes):
    rng = random.Random(1)
    passages = [words(rng, rng.randint(4, 30)) for _ in range(6)]
    duplicate_text = words(rng, 40)
    texts = [
        f"{words(rng, 5)} {rng.choice(passages)}{rng.choice(passages)} {words(rng, 3)}"
        for _ in range(60)
    ]
    texts += [duplicate_text] * 40 + [
        "a" * 49,
        "a" * 50,
        "a" * 500,
        "ab" * 200,
        "ba" * 30,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert run_suffix_dedup(
        documents(spark, rows, group="x", kept=1), **sizes
    ) == brute_force(rows, 50)


def test_matches_brute_force_on_long_texts_with_small_min_length(spark):
    rng = random.Random(2)
    rows = [(doc_id, words(rng, 30_000)) for doc_id in range(2)]
    assert run_suffix_dedup(documents(spark, rows), min_length=9) == brute_force(
        rows, 9
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short")]])
def test_handles_empty_input_and_null_or_short_text(spark, rows):
    assert run_suffix_dedup(documents(spark, rows)) == brute_force(rows, 50)


def test_texts_are_shuffled_once(spark, sample):
    result = remove_duplicate_substrings(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    result.collect()
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
