"""Character, word, line and repetition counts for texts. Words are split on ASCII whitespace."""

from collections.abc import Callable
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa

from sensorlens.llm.words import (
    RollingHash,
    TokenizedTexts,
    byte_class,
    row_change_mask,
    span_coverage_mask,
    hash_slices,
    byte_class_mask,
    splitmix64_mix,
    sums,
    encode_utf8,
)

REPEAT_WINDOW = 5


def _count_bytes(table: bytes, texts: pa.Array) -> np.ndarray:
    data, offsets = encode_utf8(texts)
    return sums(byte_class_mask(data, table), offsets)


def _make_byte_counter(pattern: bytes) -> Callable[[pa.Array], np.ndarray]:
    return partial(_count_bytes, byte_class(pattern))


def _group_by_hash(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes from the same text, and a group-start mask."""
    keys = hashes ^ splitmix64_mix(text_indices.astype(np.uint64))
    order = np.argsort(keys)
    return order, row_change_mask(keys[order])


def _count_words(texts: pa.Array) -> np.ndarray:
    return TokenizedTexts.split(texts).counts


def _hash_nonblank_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each non-blank line."""
    words = TokenizedTexts.split(texts)
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.append(0, ends + 1)[:-1]
    is_nonblank = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts = starts[is_nonblank]
    ends = ends[is_nonblank]
    return (
        hash_slices(words.data, starts, ends),
        np.searchsorted(words.bounds, starts, "right") - 1,
    )


def _count_lines(texts: pa.Array) -> np.ndarray:
    return np.bincount(_hash_nonblank_lines(texts)[1], minlength=len(texts))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    hashes, text_indices = _hash_nonblank_lines(texts)
    order, is_group_start = _group_by_hash(hashes, text_indices)
    return np.bincount(text_indices[order[~is_group_start]], minlength=len(texts))


def _count_repeated_words(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts.split(texts)
    text_indices, starts = words.windows(REPEAT_WINDOW)
    order, is_group_start = _group_by_hash(
        RollingHash(words.hashes()).of(starts, REPEAT_WINDOW), text_indices
    )
    repeat_starts = starts[order[~(is_group_start & np.roll(is_group_start, -1))]]
    return sums(
        span_coverage_mask(
            repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)
        ),
        words.offsets,
    )


def _count_consecutive_duplicate_words(texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts.split(texts)
    return sums(~row_change_mask(words.hashes(), words.owners()), words.offsets)


MEASURES: dict[str, Callable[[pa.Array], np.ndarray]] = {
    "n_words": _count_words,
    # Code points in words.
    "word_chars": _make_byte_counter(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": _make_byte_counter(rb"[#*$%&|<>]"),
    "n_punctuation": _make_byte_counter(rb"[.,;:!?]"),
    "n_digits": _make_byte_counter(rb"[0-9]"),
    "n_capitals": _make_byte_counter(rb"[A-Z]"),
    # ASCII letters and all non-ASCII characters.
    "n_letters": _make_byte_counter(rb"[A-Za-z\xC0-\xFF]"),
    # Non-blank lines, and those that duplicate an earlier line.
    "n_lines": _count_lines,
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by 5-grams that occur more than once in the text, including the first occurrence.
    "n_repeat_words": _count_repeated_words,
    # Words identical to the preceding word.
    "n_echo_words": _count_consecutive_duplicate_words,
}


class LazyMeasures(dict[str, np.ndarray]):
    """`MEASURES` for a batch of texts, keyed by name, computed on first access and cached."""

    def __init__(self, texts: pa.Array):
        super().__init__()
        self.texts = texts

    def __missing__(self, name: str) -> np.ndarray:
        self[name] = MEASURES[name](self.texts)
        return self[name]

    def where(self, mask: np.ndarray) -> Self:
        """Return the measures for the texts selected by `mask`, preserving cached values."""
        filtered = type(self)(self.texts.filter(mask))
        filtered.update({name: values[mask] for name, values in self.items()})
        return filtered
