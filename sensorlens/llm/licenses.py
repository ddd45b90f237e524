"""Detect license notices with an exact set-containment join between text blocks and templates.

A block matches a template if it contains enough of the template's distinct words, in any order, so
matching tolerates line breaks, comment markers, substituted names and small edits. For a template
of up to 2^k words, blocks span 2^(k+1) words with a stride of 2^k, so at least one block contains
the whole notice regardless of its position.

Words are sorted by ascending corpus frequency. The prefix, length and positional filters
(Xiao et al., 2008) then prune nearly all pairs with no false negatives. The templates are passed
as a parameter and serialized with the tasks, so no text is shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sensorlens.llm.corpus import with_kernel_columns, map_texts
from sensorlens.llm.license_notices import PHRASES, TEMPLATES
from sensorlens.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    row_change_mask,
    sizes_to_offsets,
    concat_ranges,
    sums,
)

_FINDING_SCHEMA = "label: string, phrase: boolean, first_word: long, last_word: long, containment: double"


def _split(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(pc.ascii_lower(texts), ALPHANUMERIC)


def _ranks(words: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
    return pc.index_in(words.spellings(), vocabulary).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class _KnownWords:
    """Text index, position within the text and rank of each in-vocabulary word in a batch."""

    owners: np.ndarray
    places: np.ndarray
    ranks: np.ndarray


class _Blocks:
    """Overlapping fixed-size blocks, with one row per block and distinct word, rarest first."""

    def __init__(
        self, known: _KnownWords, word_counts: np.ndarray, stride: int, vocab_size: int
    ):
        self.known = known
        block_ids = (
            sizes_to_offsets(word_counts // stride + 1)[known.owners]
            + known.places // stride
        )
        overlap_indices = np.flatnonzero(known.places >= stride)
        word_indices = np.concatenate([np.arange(len(block_ids)), overlap_indices])
        keys = (
            np.concatenate([block_ids, block_ids[overlap_indices] - 1]) * vocab_size
            + known.ranks[word_indices]
        )
        keys, first_indices = np.unique(keys, return_index=True)
        self.words = word_indices[first_indices]
        self.ranks = keys % vocab_size
        is_block_start = row_change_mask(keys // vocab_size)
        self.block = is_block_start.cumsum() - 1
        self.ends = np.append(np.flatnonzero(is_block_start)[1:], len(keys))


def _match_template(
    blocks: _Blocks, template: np.ndarray, min_containment_pct: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, first and last matched positions and containment per matching block."""
    min_overlap = -(-len(template) * min_containment_pct // 100)
    # Prefix filter: a match must contain at least one of the template's rarest words.
    prefix = template[: len(template) - min_overlap + 1]
    rows = np.flatnonzero(np.isin(blocks.ranks, prefix, kind="sort"))
    rows = rows[row_change_mask(blocks.block[rows])]
    # Length and positional filter: at least `min_overlap` words must remain from the first match on.
    suffix_lengths = blocks.ends[blocks.block[rows]] - rows
    rows = rows[suffix_lengths >= min_overlap]
    suffix_lengths = suffix_lengths[suffix_lengths >= min_overlap]

    suffix_rows = concat_ranges(rows, suffix_lengths)
    in_template = np.isin(blocks.ranks[suffix_rows], template)
    overlap = sums(in_template, sizes_to_offsets(suffix_lengths))
    positions = blocks.known.places[blocks.words[suffix_rows[in_template]]]
    starts = sizes_to_offsets(overlap)[:-1]
    candidate_columns = (
        blocks.known.owners[blocks.words[rows]],
        np.minimum.reduceat(positions, starts),
        np.maximum.reduceat(positions, starts),
        overlap / len(template),
    )
    return tuple(column[overlap >= min_overlap] for column in candidate_columns)


def _match_phrase(known: _KnownWords, phrase: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each exact occurrence of the phrase, in the same format as `_match_template`."""
    starts = np.flatnonzero(
        known.ranks[: max(len(known.ranks) - len(phrase) + 1, 0)] == phrase[0]
    )
    for offset, rank in enumerate(phrase):
        is_consecutive = known.places[starts + offset] == known.places[starts] + offset
        is_same_text = known.owners[starts + offset] == known.owners[starts]
        starts = starts[
            is_consecutive & is_same_text & (known.ranks[starts + offset] == rank)
        ]
    return (
        known.owners[starts],
        known.places[starts],
        known.places[starts] + len(phrase) - 1,
        np.ones(len(starts)),
    )


@dataclass(frozen=True)
class _LicenseScanner:
    """Scan texts for phrases and templates, each stored as a label and word ranks in text order."""

    vocabulary: pa.Array
    phrases: list[tuple[str, np.ndarray]]
    templates: list[tuple[str, np.ndarray]]
    percent: int

    def _matches(self, known: _KnownWords, word_counts: np.ndarray) -> Iterator[tuple]:
        for label, ranks in self.phrases:
            yield label, True, _match_phrase(known, ranks)
        blocks_by_stride = {}
        for label, ranks in self.templates:
            stride = 1 << (len(ranks) - 1).bit_length()
            if stride not in blocks_by_stride:
                blocks_by_stride[stride] = _Blocks(
                    known, word_counts, stride, len(self.vocabulary)
                )
            yield label, False, _match_template(
                blocks_by_stride[stride], np.unique(ranks), self.percent
            )

    def __call__(self, texts: pa.Array) -> dict:
        words = _split(texts)
        ranks = _ranks(words, self.vocabulary)
        hits = np.flatnonzero(ranks >= 0)
        text_indices = words.owners()[hits]
        known = _KnownWords(
            text_indices, hits - words.offsets[text_indices], ranks[hits]
        )
        matches = {
            (text_idx, first_word, last_word, label, is_phrase, containment)
            for label, is_phrase, columns in self._matches(known, words.counts)
            for text_idx, first_word, last_word, containment in zip(
                *(column.tolist() for column in columns)
            )
        }
        findings = [[] for _ in range(len(texts))]
        for text_idx, first_word, last_word, label, is_phrase, containment in sorted(
            matches
        ):
            findings[text_idx].append(
                (label, is_phrase, first_word, last_word, containment)
            )
        return {"n_words": words.counts, "findings": findings}


def _count_word_occurrences(vocabulary: pa.Array, texts: pa.Array) -> dict:
    ranks = _ranks(_split(texts), vocabulary)
    return {
        "word": vocabulary,
        "uses": np.bincount(ranks[ranks >= 0], minlength=len(vocabulary)),
    }


def sort_words_by_frequency(docs: DataFrame, notices: Sequence[str]) -> pa.Array:
    """Return the distinct words in `notices`, sorted by ascending corpus frequency."""
    vocabulary = _split(pa.array([" ".join(notices)])).spellings().unique()
    batch_counts = map_texts(
        docs, partial(_count_word_occurrences, vocabulary), "word string, uses long"
    )
    frequencies = dict(batch_counts.groupBy("word").sum("uses").collect())
    sorted_words = sorted(
        vocabulary.to_pylist(), key=lambda word: (frequencies.get(word, 0), word)
    )
    return pa.array(sorted_words, pa.string())


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    min_containment_pct: int = 85,
) -> DataFrame:
    """Add `n_words` and `findings`, which lists all phrase and template matches.

    A block matches if it contains at least `min_containment_pct` percent of a template's distinct
    words. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Each finding has a `label`, a `phrase` flag for exact phrase matches, zero-based `first_word`
    and `last_word` positions, and a `containment` score. Rows are scanned independently; a null or
    empty text has no words and no findings.
    """
    vocabulary = sort_words_by_frequency(
        docs, [text for _, text in (*phrases, *templates)]
    )

    def encode_notices(
        notices: Sequence[tuple[str, str]],
    ) -> list[tuple[str, np.ndarray]]:
        encoded = [
            (label, _ranks(_split(pa.array([text])), vocabulary))
            for label, text in notices
        ]
        return [(label, ranks) for label, ranks in encoded if len(ranks)]

    scanner = _LicenseScanner(
        vocabulary,
        encode_notices(phrases),
        encode_notices(templates),
        min_containment_pct,
    )
    return with_kernel_columns(
        docs, scanner, f"n_words long, findings array<struct<{_FINDING_SCHEMA}>>"
    )
