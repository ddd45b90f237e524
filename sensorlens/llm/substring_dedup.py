"""Deduplicate passages that also occur in an earlier document, using super-k-mer partitioning.

A window's minimiser is its smallest word n-gram under a fixed ordering. Identical windows have the
same minimiser, so bucketing by minimiser co-locates them. Adjacent windows usually share a
minimiser and are merged into one string, a super-k-mer, so each word is shuffled about three times
instead of once per window. Within a bucket, windows are sorted by fingerprint and every match is
verified byte for byte.

Two measures limit bucket skew from frequent text. Frequent n-grams sort last, so a window that
contains any rare n-gram is bucketed by a rare one. Super-k-mers are also deduplicated within each
batch: only the earliest document's text is shuffled, and later copies are marked as duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.corpus import (
    BATCH_BYTES,
    DOC_KEY,
    DOC_KEY_FIELD,
    with_kernel_columns,
    join_on_doc_key,
    doc_key,
    map_texts,
)
from sensorlens.llm.words import (
    NON_SPACE,
    RollingHash,
    TokenizedTexts,
    row_change_mask,
    span_coverage_mask,
    byte_class_mask,
    splitmix64_mix,
    sizes_to_offsets,
    decode_utf8,
    build_struct_array,
    sums,
)

# Source location of a super-k-mer: document key, start word index in the document and word count.
_ORIGIN_DTYPE = np.dtype(
    [("rank", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("n_words", "<i4")]
)
_BUCKETS_PER_TASK = 4
_SPAN_SCHEMA = f"{DOC_KEY_FIELD}, start long, end long"
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# Frequent n-grams are estimated from a sample and flagged in a 4 MB hash table. They only affect
# bucket balance, never the result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_TEXTS = 4
_HASH_TABLE_SLOTS = 2**22
_MAX_FREQUENT_NGRAMS = _HASH_TABLE_SLOTS // 8


@dataclass(frozen=True)
class WindowSettings:
    """Window and minimiser lengths in words, and the target input bytes per bucket."""

    width: int = 50
    minimiser: int = 4
    bucket_bytes: int = 2**21

    def __post_init__(self) -> None:
        if not 1 <= self.minimiser <= self.width:
            raise ValueError(
                "A minimiser needs at least one word and must fit into a window."
            )


def _hash_ngrams(words: TokenizedTexts, size: int) -> np.ndarray:
    """Hash every n-gram of `size` words. Callers ignore n-grams that cross a text boundary."""
    return RollingHash(words.hashes()).of(
        np.arange(max(len(words.starts) - size + 1, 0)), size
    )


def _count_ngrams(size: int, texts: pa.Array) -> dict:
    words = TokenizedTexts.split(texts)
    text_indices, starts = words.windows(size)
    hashes = _hash_ngrams(words, size)[starts].view(np.int64)
    order = np.argsort(hashes, kind="stable")
    distinct_per_text = hashes[order][
        row_change_mask(hashes[order], text_indices[order])
    ]
    return dict(
        zip(("sequence", "texts"), np.unique(distinct_per_text, return_counts=True))
    )


def find_frequent_ngrams(docs: DataFrame, windows: WindowSettings) -> np.ndarray:
    """Return a fixed-size hash table flagging candidate minimisers with high document frequency."""
    sample = docs.sample(fraction=_SAMPLE_FRACTION, seed=0)
    frequent = (
        map_texts(
            sample,
            partial(_count_ngrams, windows.minimiser),
            "sequence long, texts long",
        )
        .groupBy("sequence")
        .agg(F.sum("texts").alias("texts"))
        .where(F.col("texts") >= _MIN_SAMPLED_TEXTS)
        .orderBy(F.desc("texts"), "sequence")
        .limit(_MAX_FREQUENT_NGRAMS)
        .toArrow()
    )
    slots = np.zeros(_HASH_TABLE_SLOTS, bool)
    slots[frequent["sequence"].to_numpy() & (_HASH_TABLE_SLOTS - 1)] = True
    return slots


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def super_kmers(
    words: TokenizedTexts, windows: WindowSettings, frequent: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, start word index, word count and minimiser of each super-k-mer."""
    hashes = _hash_ngrams(words, windows.minimiser)
    sort_keys = (
        hashes >> 1
        | frequent[hashes.view(np.int64) & (_HASH_TABLE_SLOTS - 1)].astype(np.uint64)
        << 63
    )
    text_indices, starts = words.windows(windows.width)
    minimisers = sliding_minimum(sort_keys, windows.width - windows.minimiser + 1)[
        starts
    ]
    run_starts = np.flatnonzero(row_change_mask(minimisers, text_indices))
    sizes = np.diff(run_starts, append=len(starts)) + windows.width - 1
    return text_indices[run_starts], starts[run_starts], sizes, minimisers[run_starts]


def _join_word_runs(
    words: TokenizedTexts, starts: np.ndarray, sizes: np.ndarray
) -> list[bytes]:
    """Return each run of words as a byte string with a single space after every word."""
    keep_mask = byte_class_mask(words.data, NON_SPACE).copy()
    keep_mask[words.ends] = True
    data = np.frombuffer(words.data.translate(_WHITESPACE_TO_SPACE), np.uint8)[
        keep_mask
    ].tobytes()
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    return [
        data[a:b]
        for a, b in zip(offsets[starts].tolist(), offsets[starts + sizes].tolist())
    ]


def _pack_buckets(
    windows: WindowSettings,
    n_buckets: int,
    frequent: Broadcast,
    texts: pa.Array,
    keys: pa.Array,
) -> dict:
    """Build one shuffle payload per bucket, spreading known duplicates across them without text."""
    words = TokenizedTexts.split(texts)
    text_indices, starts, sizes, minimisers = super_kmers(
        words, windows, frequent.value
    )
    ranks, text_hashes = (field.to_numpy()[text_indices] for field in keys.flatten())
    fields = [ranks, text_hashes, starts - words.offsets[text_indices], sizes]
    origins = np.asarray(np.rec.fromarrays(fields, _ORIGIN_DTYPE))
    kmer_bytes = _join_word_runs(words, starts, sizes)

    kmer_ids = (
        pa.array(kmer_bytes, pa.large_binary()).dictionary_encode().indices.to_numpy()
    )
    min_ranks = np.full(len(kmer_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, kmer_ids, ranks)
    is_duplicate = ranks > min_ranks[kmer_ids]
    partition_keys = np.where(
        is_duplicate, (ranks ^ text_hashes).view(np.uint64), minimisers
    )
    buckets = (splitmix64_mix(partition_keys) % n_buckets).astype(np.int32)

    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(row_change_mask(buckets[order])).tolist()
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = {
        "bucket": buckets[order[bucket_starts]],
        "repeats": [],
        "origins": [],
        "packed": [],
    }
    for start, end in pairwise([*bucket_starts, len(order)]):
        bucket_rows = order[start:end]
        candidates = bucket_rows[~is_duplicate[bucket_rows]]
        payloads["repeats"].append(
            origins[bucket_rows[is_duplicate[bucket_rows]]].tobytes()
        )
        payloads["origins"].append(origins[candidates].tobytes())
        payloads["packed"].append(
            compressor.compress(b"".join([kmer_bytes[i] for i in candidates]))
        )
    return payloads


def find_repeated_runs(
    words: TokenizedTexts, ranks: np.ndarray, width: int, seed: int
) -> np.ndarray | None:
    """Return the half-open word range of each run of windows also found in a lower-ranked text.

    Returns None if a fingerprint collision is detected with this seed.
    """
    text_indices, starts = words.windows(width)
    fingerprints = RollingHash(words.hashes(seed)).of(starts, width)
    order = np.argsort(fingerprints)
    is_group_start = row_change_mask(fingerprints[order])
    matches = order[~(is_group_start & np.roll(is_group_start, -1))]
    matches = matches[
        np.lexsort([matches, ranks[text_indices[matches]], fingerprints[matches]])
    ]
    is_group_start = row_change_mask(fingerprints[matches])
    earliest = matches[is_group_start][is_group_start.cumsum() - 1]
    later = np.flatnonzero(ranks[text_indices[matches]] > ranks[text_indices[earliest]])
    later = later[np.argsort(matches[later])]
    text_indices, copies, sources = (
        text_indices[matches[later]],
        starts[matches[later]],
        starts[earliest[later]],
    )

    run_starts = np.flatnonzero(
        row_change_mask(text_indices, copies - np.arange(len(copies)), copies - sources)
    )
    sizes = np.diff(run_starts, append=len(copies)) + width - 1
    copies, sources = copies[run_starts], sources[run_starts]

    def iter_run_bytes(first_words: np.ndarray) -> Iterator[bytes]:
        spans = zip(words.starts[first_words], words.ends[first_words + sizes - 1])
        return (words.data[start:end] for start, end in spans)

    all_match = all(
        copy == source
        for copy, source in zip(iter_run_bytes(copies), iter_run_bytes(sources))
    )
    return np.stack([copies, copies + sizes]) if all_match else None


def _find_bucket_repeats(width: int, payloads: pa.Table) -> pa.Table:
    origins, known_duplicates = (
        np.frombuffer(b"".join(payloads[name].to_pylist()), _ORIGIN_DTYPE)
        for name in ("origins", "repeats")
    )
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, payloads["packed"].to_pylist())
    )
    word_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    byte_offsets = np.append(0, word_ends + 1)
    word_offsets = sizes_to_offsets(origins["n_words"])
    words = TokenizedTexts(
        data, byte_offsets[word_offsets], word_offsets, byte_offsets[:-1], word_ends
    )

    attempts = (
        find_repeated_runs(words, origins["rank"], width, seed) for seed in count()
    )
    run_starts, run_ends = next(runs for runs in attempts if runs is not None)
    kmer_indices = np.searchsorted(word_offsets, run_starts, "right") - 1
    duplicates = origins[kmer_indices]
    duplicates["start"] += run_starts - word_offsets[kmer_indices]
    duplicates["n_words"] = run_ends - run_starts
    duplicates = np.concatenate([duplicates, known_duplicates])
    start = duplicates["start"].astype(np.int64)
    key = build_struct_array(rank=duplicates["rank"], text_hash=duplicates["text_hash"])
    return pa.table(
        {DOC_KEY: key, "start": start, "end": start + duplicates["n_words"]}
    )


def find_repeated_spans(
    docs: DataFrame, windows: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return duplicate word spans as (`doc_key`, `start`, `end`) rows.

    Every window in a span also occurs in a document with a smaller id. Spans may overlap.
    """
    spark = docs.sparkSession
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_partitions = total_bytes // (_BUCKETS_PER_TASK * windows.bucket_bytes)
    n_partitions = max(
        min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    frequent = spark.sparkContext.broadcast(find_frequent_ngrams(docs, windows))

    def find_duplicates(payloads: pa.Table) -> pa.Table:
        return _find_bucket_repeats(windows.width, payloads)

    payloads = map_texts(
        docs,
        partial(_pack_buckets, windows, _BUCKETS_PER_TASK * n_partitions, frequent),
        "bucket int, repeats binary, origins binary, packed binary",
        doc_key(),
        batch_bytes=4 * BATCH_BYTES,
    )
    # Buckets are similar in size, so round-robin assignment balances better than hash partitioning.
    partitioned = payloads.repartitionById(n_partitions, "bucket")
    return partitioned.groupBy("bucket").applyInArrow(find_duplicates, _SPAN_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    words = TokenizedTexts.split(texts)
    base_offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = (
        base_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    is_removed = span_coverage_mask(starts, ends, len(words.starts))
    n_removed = sums(is_removed, words.offsets)

    # Remove words with their trailing whitespace, and drop the newline added by `TokenizedTexts`.
    text_indices = words.owners()[is_removed]
    removed_indices = np.flatnonzero(is_removed)
    newline_offsets = words.bounds[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_indices + 1],
        newline_offsets[text_indices],
    )
    toggles = np.zeros(len(words.data), bool)
    toggles[words.starts[removed_indices]] = True
    toggles[byte_ends] ^= True
    keep_mask = ~np.logical_xor.accumulate(toggles)
    keep_mask[newline_offsets] = False
    data = np.frombuffer(words.data, np.uint8)[keep_mask]
    kept_text = decode_utf8(data, sizes_to_offsets(sums(keep_mask, words.bounds)))
    return {"n_words": words.counts, "n_removed": n_removed, "kept_text": kept_text}


def remove_repeated_passages(
    docs: DataFrame, windows: WindowSettings = WindowSettings()
) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text`, the deduplicated text with its layout preserved.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a
    window that also occurs in a document with a smaller id. Repeats within one id are retained, so
    duplicate rows all get the same result. Null ids sort last. Texts shorter than one window are
    unchanged, and null texts become empty strings.
    """
    span = F.struct("start", "end")
    spans = (
        find_repeated_spans(docs, windows)
        .groupBy(DOC_KEY)
        .agg(F.collect_set(span).alias("kept_text"))
    )
    schema = "n_words long, n_removed long, kept_text string"
    return with_kernel_columns(
        join_on_doc_key(docs, spans), _remove_spans, schema, F.col("kept_text")
    )
