import random
import re

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.components import find_component_roots
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, sorted_rows, words


def reference_simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return int.from_bytes(unsigned.to_bytes(8), signed=True)


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def near_pairs(simhashes, radius):
    return [
        (a, b)
        for a in simhashes
        for b in simhashes
        if a > b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    originals = [words(rng, 600) for _ in range(8)]
    texts = [
        f"{rng.choice(originals)} {words(rng, rng.randint(0, 6))}" for _ in range(60)
    ]
    return [
        *enumerate([*texts, "ONE  Id", words(rng, 70_000), *[originals[0]] * 30]),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def wanted(rows):
    simhashes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = reference_connected_components(
        near_pairs({value for _, value in simhashes}, 2)
    )
    doc_roots = [
        (doc_id, roots.get(value, value))
        for doc_id, value in simhashes
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                other_id
                for other_id, root in doc_roots
                if root == roots.get(value, value)
            ),
        )
        for doc_id, value in simhashes
    ]


def test_groups_match_brute_force(spark, rows, wanted):
    assert sorted_rows(
        find_near_duplicate_groups(documents(spark, rows, fingerprint="x", root=1))
    ) == sorted_rows(wanted)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, rows, wanted):
    docs = documents(spark, rows, identity="x", row=1)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    assert {row.doc_id for row in deduplicated} == {
        component for _, _, component in wanted
    }
    assert len(deduplicated) == len(
        {reference_simhash(row.text) for row in deduplicated}
    )


@pytest.mark.parametrize("radius, tile_size", [(2, 512), (2, 2), (5, 8)])
def test_tile_pruning_preserves_connected_components(spark, radius, tile_size):
    rng = random.Random(radius)
    simhashes = [0, -1, -(2**63), *(rng.getrandbits(64) - 2**63 for _ in range(300))]
    for _ in range(900):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
        )
        simhashes.append(((rng.choice(simhashes) ^ flip_mask) + 2**63) % 2**64 - 2**63)
    distinct_simhashes = spark.createDataFrame(
        [(value,) for value in set(simhashes)], "fingerprint long"
    )
    actual = find_component_roots(
        build_fingerprint_edges(distinct_simhashes, radius, tile_size)
    )
    assert dict(actual.collect()) == reference_connected_components(
        near_pairs(set(simhashes), radius)
    )


def test_finds_components_when_edges_exceed_task_limit(spark):
    path = random.Random(3).sample(range(1000), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (5000, leaf) for leaf in range(2000, 2040)
    ]
    actual = find_component_roots(
        spark.createDataFrame(edges, "node long, root long"), task_links=40
    )
    assert sorted_rows(actual) == sorted_rows(
        list(reference_connected_components(edges).items())
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
