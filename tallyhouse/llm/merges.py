"""Exact BPE merging: apply the lowest-ranked rule, leftmost first, until none applies."""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

from tallyhouse.llm.arrays import gather_slices, lengths_to_offsets

SHORT_WORD_BYTES = 32
WORD_BOUNDARY = -1


class BpeMerger:
    """Applies BPE merge rules to words.

    ``byte_ids`` holds the token ids of the 256 bytes, and ``rules`` lists (left id, right id, merged id) in rank order.
    """

    def __init__(self, byte_ids: Sequence[int], rules: Sequence[tuple[int, int, int]]):
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._merged_ids = np.array([merged for _, _, merged in rules], np.int32)
        self._no_rule = len(rules)
        self._pairs, self._pair_ranks = np.array(
            [*sorted(self._ranks.items()), (2**62, self._no_rule)]
        ).T.copy()
        self._byte_ids = np.array(byte_ids, np.int32)
        self._byte_pair_ranks = self._ranks_of(
            self._byte_ids[:, None], self._byte_ids
        ).astype(np.int32)

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        lengths = np.diff(offsets)
        results = list(self._merge_short(data, offsets))
        for word in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            results.append(
                (
                    [word],
                    np.array(
                        [self._merge_long(data[offsets[word] : offsets[word + 1]])],
                        np.int32,
                    ),
                )
            )
        starts = np.zeros_like(lengths)
        sizes = np.zeros_like(lengths)
        for (word_indices, ids), start in zip(
            results, lengths_to_offsets([ids.size for _, ids in results])
        ):
            starts[word_indices], sizes[word_indices] = (
                start + ids.shape[1] * np.arange(len(ids)),
                ids.shape[1],
            )
        return (
            gather_slices(
                np.concatenate([ids.ravel() for _, ids in results]), starts, sizes
            ),
            sizes,
        )

    def _merge_short(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge short words, yielding batches of word indices and a matrix of their token ids.

        Each merge step is vectorised over all words with the same token count. Every row is padded with
        ``WORD_BOUNDARY`` at both ends, and ``ranks`` has one column per adjacent token pair.
        """
        lengths = np.diff(offsets)
        word_indices = np.zeros(0, np.int64)
        tokens, ranks = (
            np.zeros((0, SHORT_WORD_BYTES + extra), np.int32) for extra in (2, 1)
        )
        for width in range(SHORT_WORD_BYTES, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            word_bytes = data[offsets[new_indices, None] + np.arange(width)]
            padding = ((0, 0), (1, 1))
            initial_ranks = self._byte_pair_ranks[word_bytes[:, :-1], word_bytes[:, 1:]]
            word_indices = np.append(word_indices, new_indices)
            tokens = np.vstack(
                [
                    tokens,
                    np.pad(
                        self._byte_ids[word_bytes],
                        padding,
                        constant_values=WORD_BOUNDARY,
                    ),
                ]
            )
            ranks = np.vstack(
                [ranks, np.pad(initial_ranks, padding, constant_values=self._no_rule)]
            )

            positions = ranks.argmin(axis=1)
            can_merge = positions > 0
            yield word_indices[~can_merge], tokens[~can_merge, 1:-1]
            keep_mask = can_merge[:, None] & (
                np.arange(width + 2) != positions[:, None]
            )
            merged = self._merged_ids[ranks[can_merge, positions[can_merge]]]
            word_indices = word_indices[can_merge]
            positions = positions[can_merge]
            rows = np.arange(len(merged))
            tokens = tokens[keep_mask].reshape(-1, width + 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width)
            tokens[rows, positions] = merged
            ranks[rows, positions - 1] = self._ranks_of(
                tokens[rows, positions - 1], merged
            )
            ranks[rows, positions] = self._ranks_of(merged, tokens[rows, positions + 1])

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Merge a single word using a linked list of tokens and a min-heap of candidate merges."""
        tokens = [WORD_BOUNDARY, *self._byte_ids[word].tolist(), WORD_BOUNDARY]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def rank_at(pos: int) -> int | None:
            return self._ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        candidates = [
            (rank, pos)
            for pos in range(len(tokens) - 1)
            if (rank := rank_at(pos)) is not None
        ]
        heapq.heapify(candidates)
        while candidates:
            rank, pos = heapq.heappop(candidates)
            if rank == rank_at(pos):
                right = next_pos[pos]
                tokens[pos], tokens[right] = int(self._merged_ids[rank]), WORD_BOUNDARY
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    if (rank := rank_at(left)) is not None:
                        heapq.heappush(candidates, (rank, left))
        return [token for token in tokens if token != WORD_BOUNDARY]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._no_rule
        )
