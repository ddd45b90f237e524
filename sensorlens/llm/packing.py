"""Pack documents into training sequences so that similar documents share a sequence.

Each text's hashed word vector is randomly projected to a few dimensions, and the documents are
sorted by their Hilbert curve index in that space. Their tokens are concatenated in this order and
split at every multiple of the sequence length, so only the last sequence can be incomplete.

The range sort only handles keys and lengths. Token ids are materialized once and shuffled once.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.corpus import (
    DOC_KEY,
    with_kernel_columns,
    doc_key,
    iter_batch_slices,
)
from sensorlens.llm.vocabularies import TOKENIZER_BATCH_BYTES, Vocabulary
from sensorlens.llm.words import ALPHANUMERIC, TokenizedTexts, sizes_to_offsets, sums
from sensorlens.operators.ranking import with_running_totals
from sensorlens.session import materialize

# Output token ids are encoded as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_BUCKETS = 2**9


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length, end-of-document token id, and random projection dimensions and seed."""

    length: int = 2048
    end_id: int = 1
    dimensions: int = 6
    seed: int = 0


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of `points` on a grid of side 2^bits.

    Uses Skilling's transform (2004). A point's coordinates must fit into 63 bits in total.
    """
    axes = points.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_bits)
            axis ^= swap_bits
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _random_projection(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Project L2-normalized, sublinear word counts to roughly standard normal coordinates."""
    words = TokenizedTexts.split(pc.ascii_lower(texts), ALPHANUMERIC)
    flat_indices = words.owners() * _WORD_BUCKETS + (
        words.hashes().view(np.int64) & (_WORD_BUCKETS - 1)
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _WORD_BUCKETS).reshape(
        len(texts), -1
    )
    # Round up to integers so that sums are exact regardless of summation order.
    vectors = np.ceil(np.sqrt(counts))
    return (
        vectors
        @ projection
        / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )


def compute_curve_keys(texts: pa.Array, packing: PackingSettings) -> np.ndarray:
    """Compute the Hilbert curve sort key of each text."""
    shape = _WORD_BUCKETS, packing.dimensions
    projection = np.random.default_rng(packing.seed).choice([-1.0, 1.0], shape)
    points = np.concatenate(
        [
            _random_projection(texts[batch], projection)
            for batch in iter_batch_slices(texts)
        ]
    )
    bits = min(63 // packing.dimensions, 31)
    # Approximate the normal CDF so that points are spread evenly over the grid.
    quantiles = (1 + np.tanh(0.85 * points)) / 2
    return hilbert_index(np.rint(quantiles * (2**bits - 1)), bits)


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _tokenize(
    vocabulary: Vocabulary, packing: PackingSettings, stored: np.dtype, texts: pa.Array
) -> dict:
    pre_tokens, offsets = vocabulary.pre_tokens(texts)
    encoded_dictionary = vocabulary.encode(pre_tokens.dictionary)
    encoded = encoded_dictionary.cast(pa.list_(pa.from_numpy_dtype(stored))).take(
        pre_tokens.indices
    )
    token_counts = sums(encoded.value_lengths().to_numpy(), offsets)
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts), packing.end_id
    )
    return {
        "curve_key": compute_curve_keys(texts, packing),
        "doc_tokens": token_counts + 1,
        "ids": _to_binary_array(ids, sizes_to_offsets(token_counts + 1)),
    }


def _cut(
    seq_length: int, stored: np.dtype, ids: pa.Array, doc_offsets: pa.Array
) -> pa.Array:
    """Split each document at sequence boundaries into (`start`, `ids`) pieces.

    `doc_offsets` holds each document's offset in the concatenated token stream.
    """

    def split_document(id_bytes: bytes, doc_offset: int) -> list[tuple[int, bytes]]:
        token_ids = np.frombuffer(id_bytes, stored).astype(TOKEN_ID_DTYPE)
        bounds = [
            0,
            *range(seq_length - doc_offset % seq_length, len(token_ids), seq_length),
            len(token_ids),
        ]
        return [
            (start, token_ids[start:end].tobytes()) for start, end in pairwise(bounds)
        ]

    piece_type = pa.struct({"start": pa.int64(), "ids": pa.binary()})
    return pa.array(
        list(map(split_document, ids.to_pylist(), doc_offsets.to_pylist())),
        pa.list_(piece_type),
    )


def pack_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packing: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece (a document's part in a sequence).

    The columns are `doc_id`, `doc_tokens` (including the end token), `curve_key`, the piece's
    `start` in its document, its `length` and `ids` (binary, as `TOKEN_ID_DTYPE`), its `sequence_id`
    (consecutive from 0) and its `offset` in that sequence. The result is independent of the input
    partitioning.

    Every row is packed, even with a null or duplicate id. A null or empty text yields only the end
    token, and a long text spans several sequences. Ties on the curve key are broken by id.
    """
    storage_dtype = (
        np.dtype("<u2")
        if max(vocabulary.size - 1, packing.end_id) < 2**16
        else TOKEN_ID_DTYPE
    )
    tokenized = with_kernel_columns(
        docs.select("doc_id", "text", doc_key().alias(DOC_KEY)),
        partial(_tokenize, vocabulary, packing, storage_dtype),
        "curve_key long, doc_tokens long, ids binary",
        batch_bytes=TOKENIZER_BATCH_BYTES,
    )
    with_row_ids = tokenized.drop("text").withColumn(
        "row", F.monotonically_increasing_id()
    )
    tokenized = materialize(with_row_ids)
    doc_lengths = materialize(
        tokenized.select("curve_key", DOC_KEY, "row", "doc_tokens")
    )
    offsets = with_running_totals(
        doc_lengths, [], ["curve_key", DOC_KEY, "row"], ["doc_tokens"]
    )
    with_offsets = tokenized.join(
        offsets.select("row", F.col("doc_tokens_before").alias("begin")), "row"
    )

    @F.arrow_udf("array<struct<start: long, ids: binary>>")
    def split_udf(ids: pa.Array, doc_offsets: pa.Array) -> pa.Array:
        return _cut(packing.length, storage_dtype, ids, doc_offsets)

    doc_columns = "doc_id", "doc_tokens", "curve_key"
    return with_offsets.select(
        *doc_columns, "begin", F.inline_outer(split_udf("ids", "begin"))
    ).selectExpr(
        *doc_columns,
        "start",
        f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
        f"(begin + start) div {packing.length} AS sequence_id",
        f"(begin + start) % {packing.length} AS offset",
    )


def assemble_sequences(
    pieces: DataFrame, packing: PackingSettings = PackingSettings(), pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with `ids`, `n_tokens` and `doc_ids`.

    A sequence is padded to the full length unless its unpadded length, `n_tokens`, is a power of
    two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pad_bytes = np.array(pad_id, TOKEN_ID_DTYPE).tobytes()
    padded = F.rpad(
        concatenated, packing.length * TOKEN_ID_DTYPE.itemsize, F.lit(pad_bytes)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.when(F.bit_count("n_tokens") == 1, concatenated)
            .otherwise(padded)
            .alias("ids"),
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )
