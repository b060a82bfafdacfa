"""Near-duplicate detection using SimHash and an exact, tiled comparison of fingerprints.

The Hamming distance between two fingerprints is at least the difference of their popcounts, and this bound also holds
when summed over bit segments. Distinct fingerprints are therefore bucketed into cells by per-segment popcount and split
into tiles. Tile pairs whose popcounts differ by more than the radius are pruned; the rest are compared exhaustively with
XOR and popcount. Larger corpora use more segments, so each tile is paired with at most a few hundred others.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.components import (
    STAR_EDGE_SCHEMA,
    find_component_roots,
    contract_edges,
)
from tallyhouse.llm.tasks import make_batch_udf, configure_workers
from tallyhouse.session import materialize_as_parquet

BITS = 64
SEED = 42
MAX_SEGMENTS = 16
MAX_PARTNER_CELLS = 600
SHINGLES_PER_CHUNK = 2**16 - 1


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 512
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Fingerprints (see :func:`simhash`) are connected if their Hamming distance is at most ``radius``. Null and blank
    texts have fingerprint zero and are matched like any other. Long texts are not truncated. Duplicate rows are
    preserved. Null ids are ignored when choosing the component id. Other columns are dropped, and empty input returns
    an empty DataFrame.
    """
    fingerprints, roots = _fingerprints_and_roots(
        docs, shingle_words, radius, tile_size
    )
    component_ids = materialize_as_parquet(
        roots.groupBy("root").agg(F.min("first")["doc_id"].alias("component_id"))
    )
    components = roots.join(component_ids, "root").select("fingerprint", "component_id")
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 512
) -> DataFrame:
    """Keep one row with the minimum id per group from :func:`find_near_duplicate_groups`, preserving all columns."""
    _, roots = _fingerprints_and_roots(docs, shingle_words, radius, tile_size)
    # Cast the join key to a string: structs that differ in nullability would trigger a second shuffle of the rows.
    retained_keys = materialize_as_parquet(
        roots.groupBy("root")
        .agg(F.min("first").cast("string").alias("identity"))
        .drop("root")
    )
    keyed_docs = docs.select(
        _row_key().cast("string").alias("identity"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["identity"])
        .join(retained_keys, "identity")
        .select("row.*")
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed fingerprint in which a bit is set if over half of the shingles' XXH64 hashes have it set.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Build (``node``, ``root``) edges connecting fingerprints within ``radius``. Expects distinct, materialized input."""
    configure_workers(fingerprints.sparkSession)
    n_segments = _choose_segment_count(fingerprints.count(), radius, tile_size)
    bucketed = fingerprints.select("fingerprint", _cell_id(n_segments).alias("cell"))
    cells = materialize_as_parquet(
        bucketed.groupBy("cell").agg(F.ceil(F.count("*") / tile_size).alias("n_tiles"))
    )
    tiles = (
        bucketed.join(cells, "cell")
        .groupBy(
            "cell", F.pmod(F.xxhash64("fingerprint"), F.col("n_tiles")).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    tile_keys = cells.selectExpr("cell", "explode(sequence(0, n_tiles - 1)) AS tile")
    cell_offsets = F.lit(
        np.array(_neighbour_cell_offsets(n_segments, radius), np.int64)
    )
    pairs = (
        tile_keys.withColumn("step", F.explode(cell_offsets))
        .withColumn("other_cell", F.expr("cell + step"))
        .join(tile_keys.toDF("other_cell", "other_tile"), "other_cell")
        .filter("step > 0 OR tile <= other_tile")
        .join(tiles, ["cell", "tile"])
        .join(
            tiles.toDF("other_cell", "other_tile", "other_prints"),
            ["other_cell", "other_tile"],
        )
    )
    return pairs.select("prints", "other_prints").mapInArrow(
        partial(_compare_tiles, radius=radius), STAR_EDGE_SCHEMA
    )


def _fingerprints_and_roots(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and the ``first`` row key and component ``root`` per distinct fingerprint."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                simhash(text or b"", shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )

    simhash_udf = make_batch_udf(docs.sparkSession, fingerprint_batch, "long")
    fingerprints = materialize_as_parquet(
        docs.select(
            _row_key().alias("identity"), simhash_udf("text").alias("fingerprint")
        )
    )
    distinct = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = find_component_roots(
        build_fingerprint_edges(distinct, radius, tile_size)
    ).toDF("fingerprint", "root")
    roots = distinct.join(components, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return fingerprints.select("identity.doc_id", "fingerprint"), roots


def _row_key() -> Column:
    """Build a row key that sorts by id with nulls last and uses a text hash to distinguish rows sharing an id."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    def find_edges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = np.flatnonzero(
            np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
            <= radius
        )
        edges = np.stack([left[matches // len(right)], right[matches % len(right)]])
        return edges[:, edges[0] != edges[1]]

    pairs = (
        pair
        for batch in batches
        for pair in zip(batch["prints"], batch["other_prints"])
    )
    return contract_edges(
        find_edges(left.values.to_numpy(), right.values.to_numpy())
        for left, right in pairs
    )


def _choose_segment_count(n_fingerprints: int, radius: int, tile_size: int) -> int:
    """Choose the fewest segments for which a random fingerprint's cell is expected to fit in one tile."""
    for n_segments in range(1, MAX_SEGMENTS):
        widths = [end - start for start, end in _segment_bounds(n_segments)]
        expected_cell_size = n_fingerprints * math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if (
            expected_cell_size <= tile_size
            or len(_neighbour_cell_offsets(n_segments + 1, radius)) > MAX_PARTNER_CELLS
        ):
            return n_segments
    return MAX_SEGMENTS


def _segment_bounds(n_segments: int) -> list[tuple[int, int]]:
    return list(pairwise(BITS * i // n_segments for i in range(n_segments + 1)))


def _place_values(n_segments: int) -> list[int]:
    return [(BITS // n_segments + 2) ** i for i in range(n_segments)]


def _cell_id(n_segments: int) -> Column:
    """Encode the fingerprint's per-segment popcounts as the digits of a single cell id."""
    masks = [
        np.uint64(2**end - 2**start).view(np.int64)
        for start, end in _segment_bounds(n_segments)
    ]
    popcounts = [
        F.bit_count(F.col("fingerprint").bitwiseAND(int(mask))).cast("long")
        for mask in masks
    ]
    return sum(
        count * value for count, value in zip(popcounts, _place_values(n_segments))
    )


def _neighbour_cell_offsets(n_segments: int, radius: int) -> list[int]:
    """Return the non-negative cell id offsets reachable by flipping up to ``radius`` bits."""
    deltas = [
        0,
        *(sign * value for value in _place_values(n_segments) for sign in (1, -1)),
    ]
    offsets = {0}
    for _ in range(radius):
        offsets = {offset + delta for offset in offsets for delta in deltas}
    return sorted(offset for offset in offsets if offset >= 0)
