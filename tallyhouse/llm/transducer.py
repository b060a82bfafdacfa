"""A minimal acyclic finite-state transducer (FST) from words to token id sequences, stored as memory-mappable arrays."""

from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple, Self

import numpy as np

from tallyhouse.llm.arrays import gather_slices, lengths_to_offsets

Entry = tuple[bytes, tuple[int, ...]]
NOT_FINAL = -1


class Transducer(NamedTuple):
    """An FST that emits token ids as soon as the input determines them, so words share suffixes as well as prefixes.

    Arc keys are ``state * 256 + byte``, sorted ascending and terminated by a sentinel. The last state is the start
    state. Arcs and final states reference their output by index, and output 0 is empty (Mihov and Maurel, 2001).
    """

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    final_outputs: np.ndarray
    output_offsets: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[Entry]) -> Self:
        """Build an FST from distinct words and their ids, deduplicating states with the same final output and arcs."""
        states: dict[tuple, int] = {}
        outputs: dict[tuple[int, ...], int] = {(): 0}

        def build_state(words: list[Entry], depth: int, n_emitted: int) -> int:
            final_output, arcs = NOT_FINAL, []
            if words and len(words[0][0]) == depth:
                final_output = outputs.setdefault(words[0][1][n_emitted:], len(outputs))
                words = words[1:]
            for byte, branch in groupby(words, lambda entry: entry[0][depth]):
                branch = list(branch)
                prefix_ids = (
                    commonprefix([ids for _, ids in branch])
                    if len(branch) > 1
                    else branch[0][1]
                )
                output = outputs.setdefault(prefix_ids[n_emitted:], len(outputs))
                arcs.append(
                    (byte, build_state(branch, depth + 1, len(prefix_ids)), output)
                )
            return states.setdefault((final_output, *arcs), len(states))

        build_state(sorted(entries), 0, 0)
        arcs = [
            (256 * state + byte, *rest)
            for (_, *state_arcs), state in states.items()
            for byte, *rest in state_arcs
        ]
        return cls(
            *np.array([*arcs, (256 * len(states), 0, 0)], np.int64).T,
            np.array([state[0] for state in states], np.int64),
            lengths_to_offsets(np.array([len(ids) for ids in outputs])),
            np.array([token for ids in outputs for token in ids], np.int64),
        )

    @classmethod
    def mapped(cls, path: str) -> Self:
        """Memory-map a file serialized with :meth:`to_bytes`, so all processes on a machine share its pages."""
        buffer = np.asarray(np.memmap(path, "<i8", "r"))
        n_arrays = len(cls._fields)
        return cls(*np.split(buffer[n_arrays:], np.cumsum(buffer[: n_arrays - 1])))

    def to_bytes(self) -> bytes:
        return (
            np.concatenate([[len(array) for array in self], *self])
            .astype("<i8")
            .tobytes()
        )

    def lookup(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up a batch of words. Return the concatenated token ids and each word's token count (0 if unknown)."""
        lengths = np.diff(offsets)
        word_idx = np.arange(len(lengths))
        states = np.full(len(lengths), len(self.final_outputs) - 1)
        is_known = np.zeros(len(lengths), bool)
        emitted = [np.zeros((2, 0), np.int64)]
        depth = 0
        while len(word_idx):
            at_end = lengths[word_idx] == depth
            final_outputs = self.final_outputs[states[at_end]]
            is_known[word_idx[at_end]] = final_outputs != NOT_FINAL
            emitted.append(np.stack([word_idx[at_end], final_outputs]))
            word_idx = word_idx[~at_end]
            keys = 256 * states[~at_end] + data[offsets[word_idx] + depth]
            arcs = np.searchsorted(self.arc_keys, keys)
            has_arc = self.arc_keys[arcs] == keys
            word_idx, arcs = word_idx[has_arc], arcs[has_arc]
            emitted.append(np.stack([word_idx, self.arc_outputs[arcs]]))
            states, depth = self.arc_targets[arcs], depth + 1

        word_idx, outputs = np.concatenate(emitted, axis=1)
        valid_idx = np.flatnonzero(is_known[word_idx] & (outputs > 0))
        valid_idx = valid_idx[np.argsort(word_idx[valid_idx], kind="stable")]
        starts = self.output_offsets[outputs[valid_idx]]
        sizes = self.output_offsets[outputs[valid_idx] + 1] - starts
        return gather_slices(self.output_ids, starts, sizes), np.bincount(
            word_idx[valid_idx], sizes, len(lengths)
        ).astype(np.int64)
