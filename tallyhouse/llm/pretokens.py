r"""Vectorized pre-tokenization: split a batch of UTF-8 texts into the words that bound byte-level BPE merges.

Equivalent to the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import concat_ranges

# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
UNKNOWN, LETTER, NUMBER, SYMBOL, SPACE = range(5)

_char_class_cache = np.full(0x110000, UNKNOWN, np.uint8)


def word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return each word's starting byte offset, plus the final end offset. A special token counts as one word."""
    raw = data.tobytes()
    code_points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    special_spans = np.searchsorted(
        byte_offsets, _special_spans(raw, text_offsets, special_tokens)
    )
    is_boundary = np.zeros(len(byte_offsets), bool)
    is_boundary[np.searchsorted(byte_offsets, text_offsets)] = is_boundary[
        special_spans.ravel()
    ] = True

    classes = _classify_code_points(code_points)
    is_word_start = is_boundary.copy()
    class_changes = classes[1:] != classes[:-1]
    is_word_start[1:-1] |= class_changes
    last_spaces = np.flatnonzero(
        (classes[:-1] == SPACE) & class_changes & ~is_boundary[1:-1]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + len(suffix) + 1] = (
            False,
            True,
        )

    is_word_start[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    return byte_offsets[np.flatnonzero(is_word_start)]


def _special_spans(
    raw: bytes, text_offsets: np.ndarray, tokens: Collection[bytes]
) -> np.ndarray:
    spans = []
    if any(token in raw for token in tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        )
        spans = [
            match.span()
            for bounds in pairwise(text_offsets.tolist())
            for match in pattern.finditer(raw, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    classes = _char_class_cache.take(code_points)
    if classes.all():
        return classes
    for code_point in np.unique(code_points[classes == UNKNOWN]).tolist():
        _char_class_cache[code_point] = _classify_char(chr(code_point))
    return _char_class_cache.take(code_points)


def _classify_char(char: str) -> int:
    """Classify a character by probing the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for probe, char_class in (("a", LETTER), ("1", NUMBER), ("!", SYMBOL)):
        if len(pre_tokenizer.pre_tokenize_str(probe + char)) == 1:
            return char_class
    return SPACE
