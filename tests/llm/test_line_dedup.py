import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.line_dedup import drop_common_lines
from tallyhouse.llm.perfect_hash import CountTable, PerfectHash
from tests.llm.samples import EDGE_CASE_ROWS, documents, sorted_rows, words

STRATEGY_OPTIONS = {
    "in_place": {},
    "sharded": {"shard_lines": 8},
    "at_shards": {"shard_lines": 8, "broadcast_bytes": -1},
}


def brute_force(rows, min_documents):
    def dedup_key(line):
        return line.encode().strip().lower()

    counts = Counter(
        line
        for _, text in rows
        for line in {dedup_key(line) for line in (text or "").split("\n")}
        if line
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if counts[dedup_key(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("count", [0, 1, 64, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    index = PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(count))
    assert 64 * len(index.bits) <= 4 * count + 256


def test_count_table_returns_zero_for_missing_keys():
    keys = np.random.default_rng(0).integers(0, 2**64, (2000, 2), np.uint64)
    table = CountTable.build(keys[:1000], np.arange(1, 1001))
    assert table.probe(keys).tolist() == [*range(1, 1001), *[0] * 1000]


def test_threshold_counts_documents_not_occurrences(spark):
    rows = [(n, f" MENU\t\nnine\nnine\n\nÉ\n{n}") for n in range(9)] + [
        (9, "menu\r\né")
    ]
    actual = {
        row.doc_id: row[1:]
        for row in drop_common_lines(documents(spark, rows)).collect()
    }
    assert actual[0] == ("nine\nnine\n\nÉ\n0", 6, 1)
    assert actual[9] == ("é", 2, 1)


@pytest.mark.parametrize(
    "way, min_documents",
    [("in_place", 1), ("in_place", 3), ("sharded", 10), ("at_shards", 3)],
)
def test_matches_brute_force_with_edge_cases_and_column_collisions(
    spark, way, min_documents
):
    rng = random.Random(0)
    lines = [words(rng, 3) for _ in range(60)]
    texts = [
        "\n".join(["Hot line", *rng.choices(lines, k=4), words(rng, 5), ""])
        for _ in range(150)
    ]
    rows = [*enumerate([*texts, "\n".join(lines * 1000)]), *EDGE_CASE_ROWS]
    docs = documents(spark, rows, n_lines="old", row=7, doc=8, common=9)
    actual = drop_common_lines(docs, min_documents, **STRATEGY_OPTIONS[way])
    assert actual.columns == [*docs.columns, "n_dropped"]
    actual = actual.select(
        "doc_id", "text", "n_lines", "n_dropped", "row", "doc", "common"
    )
    assert sorted_rows(actual) == sorted_rows(
        [(*row, 7, 8, 9) for row in brute_force(rows, min_documents)]
    )


@pytest.mark.parametrize("way", ["in_place", "at_shards"])
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, way, rows):
    assert sorted_rows(
        drop_common_lines(documents(spark, rows), **STRATEGY_OPTIONS[way])
    ) == list(brute_force(rows, 10))
