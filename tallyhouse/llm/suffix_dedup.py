"""Deduplicate substrings across documents using longest-previous-factor (LPF) arrays.

A corpus-wide suffix array does not fit on one machine, and one row per suffix would shuffle 60x the input size. The
array is therefore built in buckets, such that suffixes with the same first ``min_length`` bytes share a bucket:

1. A suffix's *anchor* is the minimum hash of the short substrings within those bytes (a minimizer). Equal prefixes
   have equal anchors, and consecutive suffixes with the same anchor are shuffled as a single text *fragment*.
2. Anchors are counted across the corpus. A suffix whose anchor appears in no other document cannot match.
3. The remaining fragments are shuffled to their anchor's bucket, which sorts their suffixes and computes the LPF
   array. Matching compares the actual bytes, so a hash collision costs time but never changes the result.
4. Hot anchors are salted across multiple buckets. Their unmatched suffixes are compared again in a second pass,
   bucketed by a hash of the full ``min_length``-byte prefix.

Documents are shuffled once into groups of bounded size, and three of the stages reuse that shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.columns import null_to_empty
from tallyhouse.llm import arrays
from tallyhouse.llm.suffix_array import longest_previous_factors
from tallyhouse.llm.tasks import (
    dealt,
    required_partitions,
    apply_to_groups,
    apply_to_cogroups,
    get_shuffle_partitions,
)

ANCHOR_BYTES = 20
FRAGMENT_SUFFIXES = 32
HASH_CHUNK_SIZE = 2**16
ROW_BYTES = 16
MIN_GROUP_BYTES = 2**18
MAX_DOC_ID = np.iinfo(np.int64).max

ANCHOR_SCHEMA = "address long, keys array<int>, fragments array<int>, several array<boolean>, group long"
SHARED_ANCHOR_SCHEMA = "address long, anchors array<long>, fragments array<long>"
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Text spans: either fragments addressed to a bucket or, when "settled", duplicate spans addressed to their group.
# Each position in "places" packs the group id into the upper 32 bits and the byte offset into the lower 32.
SPAN_SCHEMA = pa.schema(
    {
        "settled": pa.bool_(),
        "address": pa.int64(),
        "places": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "salted": pa.list_(pa.bool_()),
        "bytes": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    group_bytes: int = 8 * 2**20,
    bucket_suffixes: int = 2**19,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (end exclusive) and the
    ``kept`` bytes, which are binary because a range may end inside a character. Matches never span documents and
    are evaluated against the original input. ``group_bytes`` and ``bucket_suffixes`` bound task memory and do not
    affect the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and null ids sort
    last. Long documents are not split. Other columns are ignored, and empty input produces empty output.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2.")
    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text") + ROW_BYTES)).first()[0]
    min_groups = min(
        get_shuffle_partitions(docs.sparkSession),
        required_partitions(total_bytes, MIN_GROUP_BYTES),
    )
    n_groups = max(required_partitions(total_bytes, group_bytes), min_groups)
    stages = _DedupStages(
        min_length,
        anchor_buckets=required_partitions(n_groups, 2),
        suffix_buckets=required_partitions(total_bytes, bucket_suffixes),
        unsalted_fragments=max(2, bucket_suffixes // FRAGMENT_SUFFIXES),
    )
    group_by = partial(dealt, n_groups=n_groups)
    schema = from_arrow_schema(SPAN_SCHEMA)

    groups = group_by(
        texts.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), n_groups)),
        "group",
    )
    anchor_counts = apply_to_groups(groups, stages.count_anchors, ANCHOR_SCHEMA)
    shared_anchors = apply_to_groups(
        group_by(anchor_counts, "address"),
        stages.find_shared_anchors,
        SHARED_ANCHOR_SCHEMA,
    )
    spans = apply_to_cogroups(
        groups, group_by(shared_anchors, "address"), stages.send_fragments, schema
    )
    for _ in range(2):
        spans = apply_to_groups(
            group_by(spans, "settled", "address"), stages.match_suffixes, schema
        )
    return apply_to_cogroups(
        groups, group_by(spans, "address"), _remove_spans, RESULT_SCHEMA
    )


class _DocumentGroup:
    """A group of documents concatenated into one byte buffer in deterministic order."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = docs["doc_id"]
        self.data, self.offsets = arrays.to_byte_buffer(docs["text"])

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def fragments(self, length: int) -> Iterator[np.ndarray]:
        """Yield arrays of shape (4, n) holding each fragment's start offset, suffix count, document index and anchor."""
        yield np.zeros((4, 0), np.int64)
        for base in range(0, len(self.data) - length + 1, HASH_CHUNK_SIZE):
            anchors = _compute_anchors(
                self.data[base : base + HASH_CHUNK_SIZE + length - 1], length
            )
            edges = np.concatenate([self.offsets, self.offsets - length + 1]) - base
            splits = np.sort(
                np.concatenate(
                    [
                        arrays.run_offsets(anchors),
                        edges[(edges > 0) & (edges < len(anchors))],
                    ]
                )
            )
            n_fragments = -(-np.diff(splits) // FRAGMENT_SUFFIXES)
            starts = np.repeat(
                splits[:-1], n_fragments
            ) + FRAGMENT_SUFFIXES * arrays.concat_ranges(0, n_fragments)
            rows = self.rows_at(base + starts)
            candidates = np.stack(
                [
                    base + starts,
                    np.diff(starts, append=len(anchors)),
                    rows,
                    anchors[starts],
                ]
            )
            yield candidates[:, base + starts + length <= self.offsets[rows + 1]]


@dataclass(frozen=True)
class _DedupStages:
    length: int
    anchor_buckets: int
    suffix_buckets: int
    unsalted_fragments: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Count a group's fragments per anchor, and flag anchors that occur in more than one of its documents."""
        _, _, rows, anchors = self._fragments(_DocumentGroup(docs))
        order = np.argsort(anchors)
        runs = arrays.run_offsets(anchors[order])
        anchors = anchors[order[runs[:-1]]]
        rows = rows[order]
        is_multi_doc = np.minimum.reduceat(rows, runs[:-1]) != np.maximum.reduceat(
            rows, runs[:-1]
        )
        anchor_counts = arrays.group_by_address(
            anchors >> 32,
            keys=anchors.astype(np.int32),
            fragments=np.diff(runs).astype(np.int32),
            several=is_multi_doc,
        )
        return pa.table(
            anchor_counts
            | {"group": pa.repeat(docs["group"][0], len(anchor_counts["address"]))}
        )

    def find_shared_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        """Return each group's anchors that occur in more than one document, with corpus-wide fragment counts."""
        keys = arrays.flatten_lists(anchor_counts["keys"]).view(np.uint32)
        order = np.argsort(keys)
        runs = arrays.run_offsets(keys[order])
        n_groups = np.diff(runs)
        totals = np.add.reduceat(
            arrays.flatten_lists(anchor_counts["fragments"])[order],
            runs[:-1],
            dtype=np.int64,
        )
        is_shared = (
            np.repeat(n_groups > 1, n_groups)
            | arrays.flatten_lists(anchor_counts["several"])[order]
        )
        shared_indices = order[is_shared]
        group_ids = np.repeat(
            anchor_counts["group"].to_numpy(),
            arrays.list_lengths(anchor_counts["keys"]),
        )
        anchors = anchor_counts["address"][0].as_py() << 32 | keys[
            shared_indices
        ].astype(np.int64)
        fragment_counts = np.repeat(totals, n_groups)[is_shared]
        return pa.table(
            arrays.group_by_address(
                group_ids[shared_indices], anchors=anchors, fragments=fragment_counts
            )
        )

    def send_fragments(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Assign a group's fragments with shared anchors to buckets, salting hot anchors."""
        group = _DocumentGroup(docs)
        group_id = docs["group"][0].as_py()
        fragments = self._fragments(group)
        matches = pc.index_in(fragments[3], pc.list_flatten(shared_anchors["anchors"]))
        fragments = fragments[:, matches.is_valid().to_numpy(zero_copy_only=False)]
        n_salts = -(
            -arrays.flatten_lists(shared_anchors["fragments"])[
                matches.drop_null().to_numpy()
            ]
            // self.unsalted_fragments
        )
        salts = _hash_to_buckets(group_id << 32 | fragments[0], n_salts)
        buckets = (
            _hash_to_buckets(fragments[3], self.suffix_buckets) + salts
        ) % self.suffix_buckets
        order = np.lexsort((fragments[3], buckets))
        starts, n_suffixes, rows, _ = fragments[:, order]
        lengths = n_suffixes + self.length - 1
        return _group_fragments_by_bucket(
            buckets[order],
            arrays.gather_slices(group.data, starts, lengths),
            lengths=lengths,
            places=group_id << 32 | starts,
            doc_ids=pc.fill_null(group.doc_ids, MAX_DOC_ID).to_numpy()[rows],
            salted=n_salts[order] > 1,
        )

    def match_suffixes(self, bucket: pa.Table) -> pa.Table:
        """Return a bucket's duplicate spans, plus unmatched salted suffixes that may still match in another bucket."""
        if bucket["settled"][0].as_py():
            return bucket
        lengths = arrays.flatten_lists(bucket["lengths"])
        n_suffixes = lengths - self.length + 1
        data, _ = arrays.to_byte_buffer(bucket["bytes"])
        prefixes = sliding_window_view(data, self.length)[
            arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], n_suffixes)
        ]
        positions = arrays.concat_ranges(
            arrays.flatten_lists(bucket["places"]), n_suffixes
        )
        doc_ids = np.repeat(arrays.flatten_lists(bucket["doc_ids"]), n_suffixes)
        is_duplicate = (
            longest_previous_factors(prefixes, doc_ids, shortest=self.length)
            >= self.length
        )
        is_pending = ~is_duplicate & np.repeat(
            arrays.flatten_lists(bucket["salted"]), n_suffixes
        )
        pending_suffixes = self._single_suffixes(
            prefixes[is_pending], positions[is_pending], doc_ids[is_pending]
        )
        return pa.concat_tables(
            [self._repeats(positions[is_duplicate]), pending_suffixes]
        )

    def _fragments(self, group: _DocumentGroup) -> np.ndarray:
        """Return the group's fragments, with each anchor rehashed to a bucket (upper 32 bits) and key (lower 32)."""
        fragments = np.concatenate(list(group.fragments(self.length)), axis=1)
        fragments[3] = _hash_to_buckets(fragments[3], self.anchor_buckets << 32)
        return fragments

    def _repeats(self, positions: np.ndarray) -> pa.Table:
        runs = arrays.run_offsets(positions - np.arange(len(positions)))
        starts = positions[runs[:-1]]
        return _build_span_table(
            True,
            arrays.group_by_address(
                starts >> 32, places=starts, lengths=np.diff(runs) + self.length - 1
            ),
        )

    def _single_suffixes(
        self, prefixes: np.ndarray, positions: np.ndarray, doc_ids: np.ndarray
    ) -> pa.Table:
        hashes = np.zeros(len(positions), np.uint64)
        for column in prefixes.T:
            hashes = hashes * 257 + column
        buckets = _hash_to_buckets(hashes, self.suffix_buckets)
        order = np.argsort(buckets)
        return _group_fragments_by_bucket(
            buckets[order],
            prefixes[order].ravel(),
            lengths=np.full(len(order), self.length),
            places=positions[order],
            doc_ids=doc_ids[order],
            salted=np.zeros(len(order), bool),
        )


def _remove_spans(docs: pa.Table, repeats: pa.Table) -> pa.Table:
    """Merge adjacent or overlapping duplicate spans and remove them from a group's documents."""
    group = _DocumentGroup(docs)
    starts = arrays.flatten_lists(repeats["places"]) & 0xFFFFFFFF
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(
        (starts + arrays.flatten_lists(repeats["lengths"]))[order]
    )
    rows = group.rows_at(starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    rows = rows[is_boundary[:-1]]

    span_offsets = np.searchsorted(rows, np.arange(len(group.offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - group.offsets[rows], ends - group.offsets[rows]], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(group.data)
    )
    kept_bytes = group.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    return pa.table(
        {
            "doc_id": group.doc_ids,
            "n_bytes": np.diff(group.offsets),
            "removed": arrays.list_array(spans, span_offsets),
            "kept": arrays.binary_array(
                kept_bytes,
                group.offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum hash of the ``ANCHOR_BYTES``-byte substrings in each sliding window of ``length`` bytes."""
    width = min(ANCHOR_BYTES, length)
    count = len(data) - width + 1
    words = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,)).copy()
    hashes = np.zeros(count, np.uint64)
    for start in range(0, width, 8):
        hashes ^= hashes >> 29
        hashes += words[start : start + count] & np.uint64(
            256 ** min(8, width - start) - 1
        )
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    min_hashes, window_size = hashes.view(np.int64), 1
    while step := min(window_size, length - width + 1 - window_size):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size = window_size + step
    return min_hashes


def _hash_to_buckets(values: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Hash 64-bit values uniformly into ``range(n_buckets)``."""
    return (arrays.mix64(values.astype(np.uint64)) >> 1).astype(np.int64) % n_buckets


def _group_fragments_by_bucket(
    buckets: np.ndarray, data: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group fragments into one row per bucket. The input must be sorted by bucket."""
    offsets = arrays.lengths_to_offsets(columns["lengths"])[arrays.run_offsets(buckets)]
    return _build_span_table(
        False,
        arrays.group_by_address(buckets, **columns)
        | {"bytes": arrays.binary_array(data, offsets)},
    )


def _build_span_table(is_resolved: bool, columns: dict[str, pa.Array]) -> pa.Table:
    n_rows = len(columns["address"])
    columns = columns | {"settled": pa.repeat(is_resolved, n_rows)}
    return pa.table(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in SPAN_SCHEMA
        ],
        schema=SPAN_SCHEMA,
    )
