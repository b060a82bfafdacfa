"""Vectorized, byte-level feature hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm import arrays

SLOT_BITS = 20
SLOTS = 2**SLOT_BITS
SHAPE_SLOTS = 64
STEM_BYTES = 5
SPACE, WORD, SYMBOL = range(3)

_BYTES = [bytes([byte]) for byte in range(256)]
_BYTE_CLASSES = np.array(
    [
        SPACE if b.isspace() else WORD if b.isalnum() or b >= b"\x80" else SYMBOL
        for b in _BYTES
    ],
    "u1",
)
_BYTE_HASHES = arrays.mix64(
    np.frombuffer(b"".join(_BYTES).lower(), np.uint8).astype(np.uint64) + 1
).astype(np.uint32)
_POSITION_MULTIPLIERS = (
    arrays.mix64(np.arange(257, 513, dtype=np.uint64)).astype(np.uint32) | 1
)


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text, sorted by row."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def extract_hashed_features(texts: pa.Array) -> SparseFeatures:
    """Extract hashed features, weighted as sqrt(feature count / token count). Tokens are words and symbol runs.

    Features are the tokens (ASCII case-insensitive); their prefix stems, which let rare forms of a word share
    learned weights; and language-independent shape features that indicate low-quality text: word and symbol-run
    lengths, uppercase words, and tokens that repeat one of the previous two.
    """
    data, offsets = arrays.to_byte_buffer(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    boundaries = np.ones(len(data) + 1, bool)
    boundaries[1:-1] = byte_classes[1:] != byte_classes[:-1]
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    positions = np.arange(len(data), dtype=np.uint32).astype(np.uint8) - np.repeat(
        starts.astype(np.uint8), lengths
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(
        _BYTE_HASHES.take(data) * _POSITION_MULTIPLIERS.take(positions),
        dtype=np.uint32,
        out=prefix_sums[1:],
    )

    token_idx = np.flatnonzero(byte_classes[starts] != SPACE)
    starts = starts[token_idx]
    lengths = lengths[token_idx]
    n_tokens = np.diff(np.searchsorted(starts, offsets))
    rows = np.repeat(np.arange(len(texts)) << SLOT_BITS, n_tokens)
    keys = rows | _hash_to_slots(prefix_sums[starts + lengths] - prefix_sums[starts])
    long_idx = np.flatnonzero(lengths > STEM_BYTES)
    stems = rows[long_idx] | _hash_to_slots(
        prefix_sums[starts[long_idx] + STEM_BYTES] - prefix_sums[starts[long_idx]],
        family=STEM_BYTES,
    )
    last_bytes = data[starts + lengths - 1]
    is_uppercase = (lengths > 1) & (last_bytes >= ord("A")) & (last_bytes <= ord("Z"))
    shapes = [
        rows | 16 * byte_classes[starts] + np.minimum(lengths, 15),
        rows[is_uppercase],
        rows[1:][keys[1:] == keys[:-1]] | 1,
        rows[2:][keys[2:] == keys[:-2]] | 2,
    ]
    keys = np.sort(np.concatenate([keys, stems, *shapes]))
    runs = arrays.run_offsets(keys)
    rows, slots = np.divmod(keys[runs[:-1]], SLOTS)
    return SparseFeatures(
        rows,
        slots.astype(np.int32),
        np.sqrt(np.diff(runs) / n_tokens[rows]).astype(np.float32),
    )


def _hash_to_slots(hashes: np.ndarray, family: int = 0) -> np.ndarray:
    """Map 32-bit hashes to feature indices. ``family`` is a namespace that separates stems from identical whole words."""
    return SHAPE_SLOTS + (
        arrays.mix64(hashes.astype(np.uint64) | family << 32) % (SLOTS - SHAPE_SLOTS)
    ).astype(np.int64)
