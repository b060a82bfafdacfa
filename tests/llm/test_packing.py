import random
from collections import defaultdict
from itertools import accumulate

import pytest

from tallyhouse.llm.packing import DEFAULT_COSTS, pack_best_fit, pack
from tests.llm.samples import sorted_rows

COSTS = {8: 10, 16: 17, 32: 40}


def test_uses_best_fit_rather_than_first_fit():
    assert pack_best_fit([6, 5, 4, 1], {10: 1}) == (
        [0, 1, 0, 1],
        [0, 0, 6, 5],
        [10, 10],
    )
    assert pack_best_fit([12, 9, 9, 2], {20: 1})[0] == [0, 1, 1, 1]


def test_bins_open_at_lowest_unit_cost_and_are_downsized_after_packing():
    assert pack_best_fit([30, 8, 8, 7, 7, 5], COSTS) == (
        [0, 1, 1, 2, 2, 3],
        [0, 0, 8, 0, 7, 0],
        [32, 16, 16, 8],
    )
    assert pack_best_fit([7, 7, 7], {8: 10, 12: 12})[2] == [8, 8, 8]


def test_mixed_capacities_cost_less_than_max_capacity_only():
    rng = random.Random(0)
    sizes = sorted(
        (min(int(rng.lognormvariate(6.5, 1)), 8192) for _ in range(3000)), reverse=True
    )
    mixed_bins, fixed_bins = (
        pack_best_fit(sizes, costs)[2] for costs in (DEFAULT_COSTS, {8192: 1})
    )
    assert sum(map(DEFAULT_COSTS.get, mixed_bins)) < 0.95 * sum(
        map(DEFAULT_COSTS.get, fixed_bins)
    )
    assert sum(sizes) / sum(mixed_bins) > 0.99


def test_packs_every_token_once_without_gaps(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choices(range(99), k=rng.choice([1, 5, 12, 32, 33, 700])))
        for doc_id in range(100)
    ]
    edge_case_rows = [(-1, None), (-2, []), (None, [7]), (-3, [1, 2]), (-3, [1, 2])]
    docs = spark.createDataFrame(
        rows + edge_case_rows, "doc_id long, token_ids array<int>"
    )
    packed = pack(
        docs.selectExpr("*", "1 AS start", "2 AS tokens"),
        costs=COSTS,
        shard_tokens=3000,
    ).collect()

    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for chunk in sorted(packed, key=lambda chunk: chunk.start):
        tokens_by_doc[chunk.doc_id] += chunk.token_ids or []
    for chunk in packed:
        sequences[chunk.sequence_id, chunk.capacity].append(chunk)
    assert tokens_by_doc == dict(rows) | {-1: [], -2: [], None: [7], -3: [1, 2, 1, 2]}
    assert all(chunk.start % 32 == 0 for chunk in packed)
    assert len(sequences) == len({sequence_id for sequence_id, _ in sequences})
    for (_, capacity), chunks in sequences.items():
        *positions, total_tokens = accumulate(
            (chunk.n_tokens for chunk in chunks), initial=0
        )
        assert [chunk.position for chunk in chunks] == positions
        assert capacity == min(size for size in COSTS if size >= total_tokens)


def test_plan_from_lengths_is_independent_of_partitioning(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "nullif(id % 7 * 6, 12) AS length"
    )
    plans = [
        sorted_rows(pack(docs.repartition(count), "length", COSTS, shard_tokens=2000))
        for count in (1, 5)
    ]
    assert plans[0] == plans[1]
    assert pack(docs.limit(0), "length").collect() == []


def test_capacities_must_be_positive(spark):
    with pytest.raises(ValueError, match="capacity"):
        pack(spark.range(1), "id", {0: 1})
