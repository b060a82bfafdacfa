import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.neighbours import (
    HASH_BITS,
    LshForest,
    measure_recall,
    find_nearest_neighbours,
)

SCHEMA = "vec_id long, embedding array<double>"


def embeddings(spark, matrix):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": matrix.tolist()})
    )


def cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(matrix))


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.standard_normal((count // 20, 32)).repeat(
        20, axis=0
    ) + 0.3 * rng.standard_normal((count, 32))


def test_levels_yield_each_entry_once_at_its_common_prefix_length():
    forest = LshForest(np.arange(200), make_clustered_vectors(200), trees=3, seed=0)
    keys = forest.keys_of(np.ones((1, 32)))[0]
    entries = forest.keys[1:-1]
    visited = [
        (entry, depth)
        for depth, bounds in forest.levels(keys)
        for pair in bounds.T
        for entry in range(*pair)
    ]
    prefix_lengths = [
        HASH_BITS - int(key ^ keys[key >> HASH_BITS]).bit_length() for key in entries
    ]
    assert sorted(visited) == list(enumerate(prefix_lengths))


@pytest.mark.parametrize(
    "matrix",
    [
        make_clustered_vectors(3000),
        np.random.default_rng(1).standard_normal((3000, 64)),
    ],
)
def test_recall_against_brute_force(spark, matrix):
    vectors = embeddings(spark, matrix)
    exact_scores = cosine_similarities(matrix)
    queries = vectors.filter("vec_id % 30 = 0")
    neighbours = find_nearest_neighbours(
        vectors, queries, shard_values=200_000
    ).collect()
    assert len(neighbours) == 500
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id, row.vec_id], abs=1e-12)
        for row in neighbours
    )
    recall = np.mean(
        [
            row.vec_id in np.argsort(-exact_scores[row.query_id])[:5]
            for row in neighbours
        ]
    )
    assert recall >= 0.95
    assert measure_recall(vectors, queries, shard_values=200_000) == pytest.approx(
        recall
    )


def test_handles_duplicate_vectors_and_multiple_query_blocks(spark):
    matrix = make_clustered_vectors(300)
    matrix[::3] = matrix[0]
    vectors = embeddings(spark, matrix)
    neighbours = find_nearest_neighbours(
        vectors, vectors, k=3, shard_values=8000
    ).collect()
    assert len(neighbours) == 900
    assert [(row.rank, row.vec_id) for row in neighbours if row.query_id == 3] == [
        (1, 0),
        (2, 6),
        (3, 9),
    ]


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1.0, 0.0])], SCHEMA
    )
    df = df.selectExpr("*", "1 AS score", "2 AS part")
    neighbours = sorted(find_nearest_neighbours(df, df).collect())
    assert [row[:3] for row in neighbours] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row.score for row in neighbours[:2]] == pytest.approx([0.5**0.5, -1])
    assert (
        find_nearest_neighbours(df.limit(0), df).collect()
        == find_nearest_neighbours(df, df.limit(0)).collect()
        == []
    )
