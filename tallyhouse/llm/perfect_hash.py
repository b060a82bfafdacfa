"""Count table for 128-bit keys, stored in flat arrays and indexed by a minimal perfect hash."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import flatten_lists, list_array, mix64, lengths_to_offsets

BITS_PER_KEY = 2
COUNT_TABLE_SCHEMA = (
    "levels array<long>, bits array<long>, fingerprints array<long>, counts array<int>"
)


@dataclass(frozen=True)
class PerfectHash:
    """Minimal perfect hash from n keys to ``range(n)``, using about three bits per key (Limasset et al., 2017).

    Each key is a row of two uint64 words. Keys are hashed into one bit array per level, and colliding keys move on
    to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
    """

    levels: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, distinct_keys: np.ndarray) -> Self:
        keys, levels = distinct_keys, []
        while len(keys):
            size = 64 * -(-BITS_PER_KEY * len(keys) // 64)
            positions = _places(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(np.array([len(level) for level in levels], np.int64), bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.levels), self.levels)
        ):
            word_indices, bit_offsets = np.divmod(
                start + _places(keys[pending], level, size), 64
            )
            bit_mask = np.uint64(1) << bit_offsets.astype(np.uint64)
            is_set = self.bits[word_indices] & bit_mask != 0
            ranks = self._set_before[word_indices] + np.bitwise_count(
                self.bits[word_indices] & (bit_mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bits))


@dataclass(frozen=True)
class CountTable:
    """Key-to-count lookup table. Each key's second word is stored as a fingerprint to detect missing keys."""

    index: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, distinct_keys: np.ndarray, counts: np.ndarray) -> Self:
        """Build the table, capping counts at the int32 maximum."""
        index = PerfectHash.build(distinct_keys)
        slot_order = np.argsort(index.slots(distinct_keys))
        return cls(
            index,
            distinct_keys[slot_order, 1],
            np.minimum(counts[slot_order], 2**31 - 1).astype(np.int32),
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> Self:
        index = PerfectHash(
            flatten_lists(row["levels"]), flatten_lists(row["bits"]).view(np.uint64)
        )
        return cls(
            index,
            flatten_lists(row["fingerprints"]).view(np.uint64),
            flatten_lists(row["counts"]),
        )

    def to_row(self) -> dict[str, pa.Array]:
        """Serialize the table to a single row matching ``COUNT_TABLE_SCHEMA``."""
        columns = {
            "levels": self.index.levels,
            "bits": self.index.bits.view(np.int64),
            "fingerprints": self.fingerprints.view(np.int64),
            "counts": self.counts,
        }
        return {
            name: list_array(values, np.array([0, len(values)]))
            for name, values in columns.items()
        }

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is missing."""
        slots = self.index.slots(keys)
        counts = np.zeros(len(keys), np.int32)
        hits = np.flatnonzero(slots >= 0)
        hits = hits[self.fingerprints[slots[hits]] == keys[hits, 1]]
        counts[hits] = self.counts[slots[hits]]
        return counts


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] + mix64(keys[:, 1] + np.uint64(level))) % np.uint64(size)
    ).astype(np.int64)
