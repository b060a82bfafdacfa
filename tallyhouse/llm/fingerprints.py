"""Document fingerprints for paragraph-level diffs between versions, based on invertible Bloom lookup tables (IBLTs).

Each paragraph's digest is added to three cells. Subtracting two tables cancels any number of shared paragraphs, and
the rest are recovered by peeling cells with a single entry (Goodrich and Mitzenmacher, 2011; Eppstein et al., 2011).

A paragraph is a non-blank line stripped of leading and trailing ASCII whitespace. Paragraph order is ignored, and
each occurrence counts separately. Null texts are treated as empty, and long texts are not truncated. These are column
functions, so IDs, duplicate rows and other columns don't affect the result.
"""

from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_intdigest

from tallyhouse.llm.tasks import make_batch_udf, configure_workers

DEFAULT_TABLE_WIDTH = 8
CELL_BYTES = 14
CELL_MODULUS = 256**CELL_BYTES
DIFF_SCHEMA = "likeness double, removed array<long>, added array<long>, n_cells int"

_DIFF_TYPE = pa.struct(
    {
        "likeness": pa.float64(),
        "removed": pa.list_(pa.int64()),
        "added": pa.list_(pa.int64()),
        "n_cells": pa.int32(),
    }
)


class ParagraphDiff(NamedTuple):
    """The digests of removed and added paragraphs, and the Jaccard similarity (``likeness``) of the two versions."""

    likeness: float
    removed: list[int]
    added: list[int]
    n_cells: int


def fingerprint(text: Column | str, width: int = DEFAULT_TABLE_WIDTH) -> Column:
    """Serialize the paragraph count and an IBLT of ``3 * width`` cells, enough to decode about ``width`` changes."""

    def encode(text: bytes) -> str:
        entries = [_encode_entry(digest) for digest in paragraph_digests(text)]
        cells = b"".join(
            (cell % CELL_MODULUS).to_bytes(CELL_BYTES)
            for cell in _build_iblt(entries, width)
        )
        return f"{len(entries)}:{b64encode(cells).decode()}"

    return make_batch_udf(
        SparkSession.active(),
        lambda texts: pa.array(map(encode, _as_bytes(texts))),
        "string",
    )(text)


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Compute a :class:`ParagraphDiff` from two stored fingerprints, without the original texts.

    Returns null if either fingerprint is null or the tables are too small to decode the diff.
    """
    return _make_pairwise_udf(_compare_stored)(old, new)


def compare_versions(
    old: Column | str, new: Column | str, width: int = DEFAULT_TABLE_WIDTH
) -> Column:
    """Compute the :class:`ParagraphDiff` of two texts, doubling the IBLT width until decoding succeeds."""
    return _make_pairwise_udf(
        lambda old_text, new_text: reconcile(old_text, new_text, width)
    )(old, new)


def reconcile(
    old: bytes, new: bytes, width: int = DEFAULT_TABLE_WIDTH
) -> ParagraphDiff:
    old_entries, new_entries = (
        [_encode_entry(digest) for digest in paragraph_digests(text)]
        for text in (old, new)
    )
    while (
        diff := _decode_iblt_diff(
            _build_iblt(old_entries, width),
            _build_iblt(new_entries, width),
            len(old_entries),
        )
    ) is None:
        width *= 2
    return diff


def paragraph_digests(text: bytes) -> list[int]:
    """Return a 63-bit digest for each paragraph, in order.

    Duplicate paragraphs get distinct digests, because identical entries can't be peeled from an IBLT.
    """
    occurrences, digests = Counter(), []
    for paragraph in filter(None, map(bytes.strip, text.split(b"\n"))):
        digests.append(xxh3_64_intdigest(paragraph, occurrences[paragraph]) >> 1)
        occurrences[paragraph] += 1
    return list(dict.fromkeys(digests))


def _encode_entry(digest: int) -> tuple[int, int, int, int]:
    """Return a digest's packed cell value (checksum, digest and a count of one) and its three cell index hashes."""
    hashed = xxh3_128_intdigest(digest.to_bytes(8))
    value = hashed >> 96 << 80 | digest << 16 | 1
    return (
        value,
        hashed & 0xFFFFFFFF,
        hashed >> 32 & 0xFFFFFFFF,
        hashed >> 64 & 0xFFFFFFFF,
    )


def _build_iblt(entries: list[tuple[int, int, int, int]], width: int) -> list[int]:
    cells = [0] * (3 * width)
    for value, hash1, hash2, hash3 in entries:
        cells[hash1 % width] += value
        cells[hash2 % width + width] += value
        cells[hash3 % width + 2 * width] += value
    return cells


def _decode_iblt_diff(
    old: list[int], new: list[int], n_old: int
) -> ParagraphDiff | None:
    cells = [
        (old_cell - new_cell) % CELL_MODULUS for old_cell, new_cell in zip(old, new)
    ]
    width = len(cells) // 3
    pending = list(range(len(cells)))
    digests_by_sign = {1: [], -1: []}
    while pending:
        cell = cells[pending.pop()]
        if (count := cell & 0xFFFF) not in (1, 0xFFFF):
            continue
        sign = 1 if count == 1 else -1
        value = sign * cell % CELL_MODULUS
        digest = value >> 16 & 2**63 - 1
        expected_value, *hashes = _encode_entry(digest)
        if expected_value == value:
            digests_by_sign[sign].append(digest)
            for row, hashed in enumerate(hashes):
                index = hashed % width + row * width
                cells[index] = (cells[index] - cell) % CELL_MODULUS
                pending.append(index)
    if any(cells):
        return None
    removed = sorted(digests_by_sign[1])
    added = sorted(digests_by_sign[-1])
    union_size = n_old + len(added)
    return ParagraphDiff(
        (n_old - len(removed)) / union_size if union_size else 1.0,
        removed,
        added,
        len(cells),
    )


def _compare_stored(old: bytes, new: bytes) -> ParagraphDiff | None:
    def parse_cells(serialized: bytes) -> list[int]:
        raw = b64decode(serialized.partition(b":")[2])
        return [
            int.from_bytes(raw[start : start + CELL_BYTES])
            for start in range(0, len(raw), CELL_BYTES)
        ]

    if not old or not new:
        return None
    if len(old_cells := parse_cells(old)) != len(new_cells := parse_cells(new)):
        raise ValueError("Fingerprints of different widths can't be compared.")
    return _decode_iblt_diff(old_cells, new_cells, int(old.partition(b":")[0]))


def _make_pairwise_udf(
    compare: Callable[[bytes, bytes], ParagraphDiff | None],
) -> Callable[..., Column]:
    configure_workers(SparkSession.active())

    @F.arrow_udf(DIFF_SCHEMA)
    def compare_batch(old: pa.Array, new: pa.Array) -> pa.Array:
        return pa.array(map(compare, _as_bytes(old), _as_bytes(new)), _DIFF_TYPE)

    return compare_batch


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
