"""Vectorized word tokenization of text batches, and 64-bit hashing of words and n-grams."""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_SLICE_THRESHOLD = 32


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_CONTINUATION = byte_class(rb"[\x80-\xBF]")


def byte_class_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that match a `byte_class` table."""
    return np.frombuffer(data.translate(table), bool)


def encode_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets of the text boundaries."""
    large_strings = texts.cast(pa.large_string())
    _, offsets, values = large_strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_strings) + 1, 8 * large_strings.offset
    )
    return values[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def decode_utf8(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of `encode_utf8`."""
    buffers = pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(bounds) - 1, *buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment of `values`, or 0 for an empty segment."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), np.int64)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return totals


def row_change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` flagging the positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def build_list_array(
    parent_indices: np.ndarray, n_lists: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group `values` into `n_lists` lists. The values must be sorted by parent index."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine columns of equal length into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each slice of `data`. Short slices use a vectorized path, eight bytes at a time."""
    sizes = ends - starts
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = (sizes + (seed << 32)).astype(np.uint64) * _HASH_BASE
    hashes = splitmix64_mix(
        hashes ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_SLICE_THRESHOLD, 8):
        remaining = sizes[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = splitmix64_mix(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), ends[pending].tolist())
    digests = (xxhash.xxh3_64_intdigest(data[start:end], seed) for start, end in spans)
    hashes[pending] = np.fromiter(digests, np.uint64)
    return hashes


class RollingHash:
    """Karp-Rabin rolling hash over a sequence of word hashes, with constant time per window."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(len(hashes) + 1, _INVERSE_HASH_BASE, np.uint64).cumprod()

    def of(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Return the hashes of the windows of `width` words that begin at `starts`."""
        return splitmix64_mix(
            (self._sums[starts + width] - self._sums[starts]) * self._shifts[starts]
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Text `t` is `data[bounds[t]:bounds[t + 1]]`, including an appended newline, and contains words
    `offsets[t]` to `offsets[t + 1]` (exclusive). Word `w` is `data[starts[w]:ends[w]]`.
    """

    data: bytes
    bounds: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_chars: bytes = NON_SPACE) -> Self:
        """Split texts into maximal runs of the byte class `word_chars`. Texts must not be null."""
        data, bounds = encode_utf8(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        edges = np.flatnonzero(
            np.diff(byte_class_mask(data, word_chars), prepend=False)
        )
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(data, bounds, np.searchsorted(starts, bounds), starts, ends)

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Split texts into lowercase words, treating ASCII punctuation as a delimiter."""
        return cls.split(pc.utf8_lower(texts), ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return the hash of each word."""
        return hash_slices(self.data, self.starts, self.ends, seed)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of each `width`-word window within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.offsets[:-1], n_windows
        )

    def spellings(self) -> pa.Array:
        """Return each word as a string."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return decode_utf8(self.data, edges).take(np.arange(0, len(edges) - 1, 2))

    def code_points_before(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within their texts."""
        continuations = np.flatnonzero(byte_class_mask(self.data, _CONTINUATION))
        text_starts = self.bounds[text_indices]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )
