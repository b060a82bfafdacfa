"""Approximate nearest neighbour search by cosine similarity, using an LSH Forest (Bawa et al., 2005).

Vectors are hash-partitioned by id into shards of bounded size, so identical vectors don't cause skew. Each shard is
indexed as its own forest. Query blocks are replicated to every shard, and the per-shard top-k results are merged.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.tasks import dealt, required_partitions, apply_to_cogroups

HASH_BITS = 55
MAX_TREES = 255
MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    trees: int = 64,
    miss_probability: float = 0.05,
    shard_values: int = 2**21,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and the exact cosine ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``. Each true neighbour is missed with probability at most
    ``miss_probability``, regardless of the data; 0 makes the search exhaustive. Each task holds about
    ``shard_values`` values from each DataFrame.

    A query never matches its own id, and ties go to the smaller id. Rows are skipped if their id is null or their
    vector is null, zero, or has a null or non-finite component. Only vectors of the same dimension are compared. Rows
    that share an id are deduplicated deterministically. Other columns are ignored, and empty input produces empty
    output.
    """
    if not 0 < trees <= MAX_TREES:
        raise ValueError(f"A forest has 1 to {MAX_TREES} trees.")
    (vectors, n_shards), (queries, n_blocks) = (
        _assign_partitions(df, shard_values, trees) for df in (vectors, queries)
    )
    vectors = vectors.withColumn(
        "task",
        F.expr(f"explode(sequence(part * {n_blocks}, (part + 1) * {n_blocks} - 1))"),
    )
    queries = queries.withColumn(
        "task",
        F.expr(f"explode(sequence(part, {n_shards * n_blocks - 1}, {n_blocks}))"),
    )
    search = partial(
        _search_shard, k=k, trees=trees, miss_probability=miss_probability, seed=seed
    )
    grouped_inputs = (
        dealt(df, "task", n_groups=n_shards * n_blocks) for df in (vectors, queries)
    )
    matches = apply_to_cogroups(
        *grouped_inputs, search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(vectors: DataFrame, queries: DataFrame, **options: float) -> float:
    """Return the recall of a search with the given options, using exhaustive search as ground truth."""
    exact = find_nearest_neighbours(
        vectors, queries, **options | {"trees": 1, "miss_probability": 0}
    )
    approximate = find_nearest_neighbours(vectors, queries, **options).selectExpr(
        "query_id", "vec_id", "1 AS found"
    )
    recall = (
        exact.join(approximate, ["query_id", "vec_id"], "left")
        .selectExpr("avg(coalesce(found, 0))")
        .first()[0]
    )
    return 1.0 if recall is None else recall


class LshForest:
    """An LSH index in which each tree holds the vectors sorted by their random-hyperplane hash.

    A key is the tree index followed by the hash bits, so all trees share one sorted array, between two sentinels.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self.ids = ids
        self.vectors = vectors
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], HASH_BITS)
        )
        keys = self.keys_of(vectors).ravel()
        order = np.argsort(keys)
        self.keys = np.concatenate(
            [[MAX_TREES << HASH_BITS], keys[order], [MAX_TREES << HASH_BITS]]
        )
        self.rows = (order // trees).astype(np.int32)

    def keys_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return a matrix of hash keys with one row per vector and one column per tree."""
        bit_values = 1 << np.arange(HASH_BITS)
        keys = [
            tree << HASH_BITS | (vectors @ planes > 0) @ bit_values
            for tree, planes in enumerate(self.planes)
        ]
        return np.column_stack(keys)

    def levels(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Find the longest matching prefix in any tree, then progressively shorten it across all trees at once.

        Yields each prefix length that matches new entries, along with the index ranges of those entries.
        """
        entries = self.keys[1:-1]
        low = high = np.searchsorted(entries, keys)
        while (
            shift := int((keys ^ self.keys[[low, high + 1]]).min()).bit_length()
        ) <= HASH_BITS:
            new_low, new_high = np.searchsorted(
                entries, [keys >> shift << shift, (keys >> shift) + 1 << shift]
            )
            yield HASH_BITS - shift, np.array(
                [np.append(new_low, high), np.append(low, new_high)]
            )
            low, high = new_low, new_high

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        keys: np.ndarray,
        k: int,
        miss_probability: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine scores of the query's top ``k`` candidates.

        Stops once the probability of having missed a vector as close as the k-th best falls below
        ``miss_probability`` (Aumüller et al., 2019).
        """
        unseen = self.ids != query_id
        norm = math.sqrt(vector @ vector)
        ids, scores = self.ids[:0], np.zeros(0)
        for depth, (starts, ends) in self.levels(keys):
            if len(ids) == k and depth < HASH_BITS:
                collision_probability = (
                    1 - math.acos(np.clip(scores[-1], -1, 1)) / math.pi
                )
                if (1 - collision_probability ** (depth + 1)) ** len(
                    keys
                ) < miss_probability:
                    break
            is_candidate = np.zeros(len(unseen), bool)
            is_candidate[self.rows[arrays.concat_ranges(starts, ends - starts)]] = True
            rows = np.flatnonzero(is_candidate & unseen)
            unseen[rows] = False
            ids = np.append(ids, self.ids[rows])
            scores = np.append(
                scores,
                np.einsum("ij,j->i", self.vectors[rows], vector)
                / (self.norms[rows] * norm),
            )
            top_k = (
                np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                if len(ids) > k
                else np.arange(len(ids))
            )
            top_k = top_k[np.lexsort((ids[top_k], -scores[top_k]))[:k]]
            ids, scores = ids[top_k], scores[top_k]
        return ids, scores


def _assign_partitions(
    df: DataFrame, values_per_partition: int, trees: int
) -> tuple[DataFrame, int]:
    """Assign each row a ``part`` by hashing its id, and return the DataFrame and the number of partitions."""
    df = df.filter("vec_id IS NOT NULL AND size(embedding) > 0").select(
        F.col("vec_id").cast("long"), "embedding"
    )
    n_parts = required_partitions(
        df.agg(F.sum(F.size("embedding") + trees)).first()[0], values_per_partition
    )
    return (
        df.withColumns(
            {
                "part": F.pmod(F.xxhash64("vec_id"), n_parts),
                "digest": F.xxhash64("embedding"),
            }
        ),
        n_parts,
    )


def _search_shard(
    vectors: pa.Table,
    queries: pa.Table,
    k: int,
    trees: int,
    miss_probability: float,
    seed: int,
) -> pa.Table:
    vectors_by_dim = _matrices_by_dimension(vectors)
    matches = []
    for dim, (query_ids, query_vectors) in _matrices_by_dimension(queries).items():
        if dim in vectors_by_dim:
            forest = LshForest(*vectors_by_dim[dim], trees, seed)
            for query_id, vector, keys in zip(
                query_ids, query_vectors, forest.keys_of(query_vectors)
            ):
                ids, scores = forest.search(query_id, vector, keys, k, miss_probability)
                matches += [
                    (query_id, vec_id, score) for vec_id, score in zip(ids, scores)
                ]
    return pa.Table.from_struct_array(pa.array(matches, pa.struct(MATCH_SCHEMA)))


def _matrices_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the ids and matrix of valid vectors for each dimension, deduplicated by id.

    Each vector is scaled by a power of two, which preserves cosines and prevents overflow or underflow when squaring.
    """
    table = table.sort_by([("vec_id", "ascending"), ("digest", "ascending")])
    ids = table["vec_id"].to_numpy()
    dims = arrays.list_lengths(table["embedding"])
    values = arrays.flatten_lists(table["embedding"]).astype(np.float64)
    starts = arrays.lengths_to_offsets(dims)[:-1]
    max_abs = np.maximum.reduceat(np.abs(values), starts)
    valid_rows = np.flatnonzero(np.isfinite(max_abs) & (max_abs > 0))
    valid_rows = valid_rows[arrays.run_offsets(ids[valid_rows])[:-1]]
    matrices = {}
    for dim in np.unique(dims[valid_rows]).tolist():
        dim_rows = valid_rows[dims[valid_rows] == dim]
        matrix = values[starts[dim_rows, None] + np.arange(dim)]
        matrices[dim] = ids[dim_rows], np.ldexp(
            matrix, -np.frexp(max_abs[dim_rows, None])[1]
        )
    return matrices
