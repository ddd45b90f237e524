"""Shingle sets, MinHash signatures, and the inverted-index join within one bounded-size cell."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sensorlens.llm.words import (
    RollingHash,
    TokenizedTexts,
    row_change_mask,
    build_list_array,
    splitmix64_mix,
    sizes_to_offsets,
    concat_ranges,
    sums,
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity of two matching shingle sets, as a percentage.
        coordinates: Length of the MinHash signature.
        miss_rate: False negative rate for pairs exactly at `percent`. It drops quickly above that.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching coordinates per pair, derived from the binomial CDF."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))


def shingle_sets(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    """Return each text's distinct shingles as sorted hashes, after lowercasing A-Z.

    A text shorter than `shingle_size` words yields one shingle; a text without words yields none.
    """
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_size)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingles = (
        RollingHash(words.hashes()).of(starts, widths[text_indices]).view(np.int64)
    )
    for start, end in pairwise(sizes_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    distinct_mask = row_change_mask(shingles, text_indices)
    return build_list_array(
        text_indices[distinct_mask], len(texts), shingles[distinct_mask]
    )


def minhash_signatures(sets: pa.ListArray, num_permutations: int) -> np.ndarray:
    """Return one signature per non-empty set. Each entry packs its coordinate index and hash."""
    shingles = sets.flatten().to_numpy().view(np.uint64)
    sizes = sets.value_lengths().to_numpy()
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    coordinate_ids = np.arange(num_permutations, dtype=np.uint64)
    # Multiplying by an odd number permutes the 64-bit hashes.
    min_hashes = [
        np.minimum.reduceat(shingles * factor, starts)
        for factor in splitmix64_mix(coordinate_ids + 1) | 1
    ]
    index_bits = num_permutations.bit_length()
    return (
        np.column_stack(min_hashes) >> index_bits << index_bits | coordinate_ids
    ).view(np.int64)


def sketch(similarity: SimilaritySettings, texts: pa.Array) -> dict:
    """Return each text's shingle count, 128-bit set digest and signature (empty if it has no words)."""
    sets = shingle_sets(texts, similarity.shingle_words)
    sizes = sets.value_lengths().to_numpy()
    shingles = sets.flatten().to_numpy()
    text_indices = np.repeat(np.flatnonzero(sizes), similarity.coordinates)
    spans = pairwise(sizes_to_offsets(sizes).tolist())
    return {
        "n_shingles": sizes.astype(np.int64),
        "digest": [xxhash.xxh3_128_digest(shingles[start:end]) for start, end in spans],
        "signature": build_list_array(
            text_indices,
            len(texts),
            minhash_signatures(sets, similarity.coordinates).ravel(),
        ),
    }


class CandidateCell:
    """In-memory inverted index for comparing candidate texts that share signature values."""

    def __init__(self, similarity: SimilaritySettings, rows: pa.Table):
        self._percent = similarity.percent
        self._min_collisions = similarity.min_collisions
        sets = rows["shingles"].combine_chunks()
        postings = rows["posts"].combine_chunks()
        self._signatures = minhash_signatures(sets, similarity.coordinates)
        self._sizes = sets.value_lengths().to_numpy().astype(np.int64)
        encoded_shingles = sets.flatten().dictionary_encode()
        self._sets = np.split(
            encoded_shingles.indices.to_numpy(), sizes_to_offsets(self._sizes)[1:-1]
        )
        self._marks = np.zeros(len(encoded_shingles.dictionary), bool)
        encoded_postings = postings.flatten().dictionary_encode()
        self._lists = np.zeros((len(encoded_postings.dictionary), len(rows)), bool)
        self._lists[
            encoded_postings.indices.to_numpy(),
            pc.list_parent_indices(postings).to_numpy(),
        ] = True
        self.components = rows["component"].to_numpy().copy()

    def _candidates(self, text_idx: int, among: int) -> np.ndarray:
        """Return indices below `among` in other components with enough collisions, most first.

        Only the short posting lists of the prefix are merged. The long lists are skipped, and their
        collisions are counted from the signatures of the resulting candidates.
        """
        shares_posting = self._lists[self._lists[:, text_idx], :among].any(axis=0)
        candidates = np.flatnonzero(
            shares_posting & (self.components[:among] != self.components[text_idx])
        )
        collisions = (self._signatures[candidates] == self._signatures[text_idx]).sum(
            axis=1
        )
        order = np.argsort(-collisions)
        return candidates[order[collisions[order] >= self._min_collisions]]

    def _confirmed(self, text_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose exact Jaccard similarity to the text meets the threshold."""
        self._marks[self._sets[text_idx]] = True
        is_shared = self._marks.take(
            np.concatenate([self._sets[idx] for idx in candidates.tolist()])
        )
        self._marks[self._sets[text_idx]] = False
        intersection = sums(is_shared, sizes_to_offsets(self._sizes[candidates]))
        union = self._sizes[text_idx] + self._sizes[candidates] - intersection
        return candidates[100 * intersection >= self._percent * union]

    def link(self, text_idx: int, among: int) -> None:
        """Merge a text's component with those of all similar texts at indices below `among`.

        One edge to a component is enough, so its remaining members are skipped.
        """
        pending = self._candidates(text_idx, among)
        batch_size = 1
        while len(pending):
            matches = self._confirmed(text_idx, pending[:batch_size])
            pending = pending[batch_size:]
            if len(matches):
                component_ids = self.components[np.append(matches, text_idx)]
                self.components[np.isin(self.components, component_ids)] = (
                    component_ids.min()
                )
                pending = pending[self.components[pending] != component_ids.min()]
            batch_size *= 32


def find_cell_edges(similarity: SimilaritySettings, rows: pa.Table) -> pa.Table:
    """Return edges (`a`, `b`) connecting the components of similar texts, fewer than `len(rows)`.

    A cell holds either one block, compared with itself, or two blocks, compared with each other.
    """
    rows = rows.sort_by([("block", "ascending"), ("centrality", "descending")])
    blocks = rows["block"].to_numpy()
    second_block_start = np.searchsorted(blocks, blocks[-1])
    cell = CandidateCell(similarity, rows)
    for text_idx in range(second_block_start or 1, len(rows)):
        cell.link(text_idx, among=second_block_start or text_idx)
    initial_components = rows["component"].to_numpy()
    is_relabeled = initial_components != cell.components
    return pa.table(
        {"a": initial_components[is_relabeled], "b": cell.components[is_relabeled]}
    )
