"""Vectorized byte-level BPE merges for batches of short words."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from sensorlens.llm.words import sizes_to_offsets, encode_utf8


def _build_byte_to_unicode() -> list[str]:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100 up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


class BpeMerges:
    """BPE merge table. Each step merges every word's lowest-ranked pair, the leftmost on ties."""

    def __init__(self, vocab: Mapping[str, int], merges: Sequence[str | Sequence[str]]):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._byte_ids = np.array(
            [vocab[char] for char in _build_byte_to_unicode()], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )

    def _ranks(self, token_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the pair at each position, or the number of merges if absent."""
        ranks = self._pairs.get_indexer(
            token_ids[positions].astype(np.int64) << 32 | token_ids[positions + 1]
        )
        return np.where(ranks < 0, len(self._pairs), ranks)

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token IDs. Words must be non-empty; the longest bounds the step count."""
        data, offsets = encode_utf8(words)
        token_ids = self._byte_ids[np.frombuffer(data, np.uint8)]
        no_merge_rank = len(self._pairs)
        # Sentinel rank for the last token of a word, which has no next token to pair with.
        word_end_rank = no_merge_rank + 1
        ranks = np.zeros(len(token_ids), np.int64)
        ranks[offsets[1:] - 1] = word_end_rank
        stale_positions = positions = np.arange(len(token_ids))
        while len(stale_positions):
            stale_positions = stale_positions[ranks[stale_positions] != word_end_rank]
            ranks[stale_positions] = self._ranks(token_ids, stale_positions)
            best_pair_keys = np.minimum.reduceat(
                ranks << 32 | positions[: len(token_ids)], offsets[:-1]
            )
            can_merge = best_pair_keys >> 32 < no_merge_rank
            merge_positions = best_pair_keys[can_merge] & 0xFFFFFFFF
            token_ids[merge_positions + 1] = self._merged[ranks[merge_positions]]
            token_ids = np.delete(token_ids, merge_positions)
            ranks = np.delete(ranks, merge_positions)
            offsets = offsets - sizes_to_offsets(can_merge)
            merge_positions -= positions[: len(merge_positions)]
            stale_positions = np.concatenate([merge_positions - 1, merge_positions])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)
