"""Load tokenizers and split texts at boundaries that do not change their tokenization.

The resulting substrings are pre-tokens. Most pre-tokens in a batch are duplicates, so merges only
need to run on a small part of the text. Tokenizers with no known safe split points receive whole
texts. The tokenizer file is read on the driver and serialized with the tasks.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sensorlens.llm.corpus import iter_batch_slices
from sensorlens.llm.merges import BpeMerges
from sensorlens.llm.words import (
    byte_class,
    byte_class_mask,
    sizes_to_offsets,
    decode_utf8,
    encode_utf8,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Larger batches deduplicate more pre-tokens. Each task needs ten times this size in memory.
TOKENIZER_BATCH_BYTES = 8 * 2**20
_BYTES_PER_CALL = 2**16
_SPACE = ord(" ")
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Latin or Cyrillic letters, which are classified the same way in every Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]{1,32}$"
_PUNCTUATION_PATTERN = "[!-/:;?]"
_VISIBLE, _LETTER, _STOP = map(
    byte_class, (b"[!-~]", b"[A-Za-z]", _PUNCTUATION_PATTERN.encode())
)


def _clear_boundary_marks(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Clear `mask` in place at the first and last byte of each text."""
    non_empty = np.diff(bounds) > 0
    mask[bounds[:-1][non_empty]] = mask[bounds[1:][non_empty] - 1] = False
    return mask


class Vocabulary(ABC):
    """A tokenizer that adds no special tokens and neither truncates nor pads."""

    def __init__(self, content: bytes):
        self._content = content
        self.size = self._count_ids()
        self.separable = self._is_separable()

    def __getstate__(self) -> dict:
        return {name: vars(self)[name] for name in ("_content", "size", "separable")}

    @abstractmethod
    def _count_ids(self) -> int:
        """Return the largest token id plus one."""

    @abstractmethod
    def spellings(self) -> list[str]:
        """Return the pre-token string that each token represents on its own."""

    @abstractmethod
    def _call_library(self, texts: list[str]) -> list[list[int]]:
        """Encode each text to token ids with the underlying tokenizer library."""

    @abstractmethod
    def _is_separable(self) -> bool:
        """Return whether splitting with `_cut` preserves the tokenization of every text."""

    @abstractmethod
    def _cut(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the pre-token bytes, the text offsets into them and the split points in texts."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids."""
        batches = (
            self._call_library(texts[rows].to_pylist())
            for rows in iter_batch_slices(texts, _BYTES_PER_CALL)
        )
        return pa.chunked_array(batches, pa.list_(pa.int32())).combine_chunks()

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.separable:
            return texts, np.ones(len(texts), np.int64)
        data, bounds = encode_utf8(texts)
        data, bounds, splits = self._cut(np.frombuffer(data, np.uint8), bounds)
        insert_at = np.searchsorted(splits, bounds)
        return (
            decode_utf8(data, np.insert(splits, insert_at, bounds)),
            np.diff(insert_at) + 1,
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all pre-tokens in order, dictionary-encoded, and each text's offsets into them."""
        batches, counts = zip(
            *(self._split(texts[rows]) for rows in iter_batch_slices(texts))
        )
        chunks = pa.chunked_array(batches).dictionary_encode().chunks
        indices = pa.concat_arrays([chunk.indices for chunk in chunks])
        encoded = pa.DictionaryArray.from_arrays(
            indices, chunks[-1].dictionary, safe=False
        )
        return encoded, sizes_to_offsets(np.concatenate(counts))


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model.

    If no piece has a space after another character, merges never cross a word boundary. The model
    prepends a space to every text, so the space at each split point is dropped.
    """

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def _count_ids(self) -> int:
        return self._model.vocab_size()

    def _pieces(self) -> list[str]:
        return self._model.id_to_piece(list(range(self.size)))

    def spellings(self) -> list[str]:
        return [
            piece.replace(_SPACE_MARK, " ").removeprefix(" ")
            for piece in self._pieces()
        ]

    def _call_library(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def _is_separable(self) -> bool:
        # Every standard normaliser except the identity modifies this string.
        probe = " A  b\t\N{LATIN SMALL LIGATURE FI}\N{NO-BREAK SPACE}\n "
        is_identity = self._model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        spans_words = any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in self._pieces()
        )
        return is_identity and not spans_words

    def _cut(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        is_split = _clear_boundary_marks(data == _SPACE, bounds)
        # SentencePiece treats its own whitespace marker in the input as a space.
        is_split[1:] &= (data[:-1] != _SPACE) & (data[:-1] != _SPACE_MARK.encode()[-1])
        splits = np.flatnonzero(is_split)
        return (
            data[~is_split],
            bounds - np.searchsorted(splits, bounds),
            splits - np.arange(len(splits)),
        )


class HuggingFaceVocabulary(Vocabulary):
    """A tokenizer loaded from a Hugging Face `tokenizers` file.

    The byte-level BPE regex always starts a new match at a space after non-whitespace, at
    punctuation after a letter, and at a letter after a single newline. A plain word is a single
    match, so the merge rules can be applied to it directly, which is much faster than calling the
    library.
    """

    @cached_property
    def _model(self) -> Tokenizer:
        model = Tokenizer.from_buffer(self._content)
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def _merges(self) -> BpeMerges:
        model = json.loads(self._content)["model"]
        return BpeMerges(model["vocab"], model["merges"])

    def _count_ids(self) -> int:
        return max(self._model.get_vocab().values()) + 1

    def spellings(self) -> list[str]:
        return [self._model.decode([token_id], False) for token_id in range(self.size)]

    def _call_library(self, texts: list[str]) -> list[list[int]]:
        return [
            self._model.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.separable:
            return super().encode(texts)
        is_plain = np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN))
        # Sort by length, since words of equal length need about the same number of merge steps.
        sizes = np.where(is_plain, pc.binary_length(texts), 0).astype(np.uint8)
        order = np.argsort(sizes, kind="stable")
        fallback_texts, words = (
            texts.take(part) for part in np.split(order, [(~is_plain).sum()])
        )
        merged = [
            self._merges.apply(words[rows])
            for rows in iter_batch_slices(words, _BYTES_PER_CALL)
        ]
        return pa.concat_arrays([super().encode(fallback_texts), *merged]).take(
            np.argsort(order)
        )

    def _is_separable(self) -> bool:
        spec = json.loads(self._content)
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        model = spec["model"]
        unsupported_options = (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "dropout",
            "ignore_merges",
        )
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not spec.get("normalizer")
            and model.get("type") == "BPE"
            and not any(map(model.get, unsupported_options))
            and model["vocab"].keys() >= set(ByteLevel.alphabet())
            and all(
                not re.search(rf"\s|\w{_PUNCTUATION_PATTERN}", token["content"])
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in spec.get("added_tokens", [])
            )
        )

    def _cut(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        is_visible, is_letter, is_punct = (
            byte_class_mask(bytes(data), table) for table in (_VISIBLE, _LETTER, _STOP)
        )
        # The characters from U+00C0 to U+00FF are letters, except for U+00D7 and U+00F7.
        ends_letter = is_letter.copy()
        ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] & 0x1F != 0x17)
        ends_visible = is_visible | ends_letter
        is_split = np.zeros(len(data), bool)
        is_split[1:] = (ends_visible[:-1] & (data[1:] == _SPACE)) | (
            ends_letter[:-1] & is_punct[1:]
        )
        is_split[2:] |= ends_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
        return data, bounds, np.flatnonzero(_clear_boundary_marks(is_split, bounds))


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a `.model` or `.json` tokenizer from `folder`, which defaults to $TOKENIZER_DIR."""
    path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
    class_by_suffix = {
        ".model": SentencePieceVocabulary,
        ".json": HuggingFaceVocabulary,
    }
    if path.suffix not in class_by_suffix:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer.")
    return class_by_suffix[path.suffix](path.read_bytes())
