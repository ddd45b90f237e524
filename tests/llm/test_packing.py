"""Tests for Hilbert curve indexing and lossless sequence packing."""

from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from sensorlens.llm.packing import (
    TOKEN_ID_DTYPE,
    PackingSettings,
    assemble_sequences,
    hilbert_index,
    pack_pieces,
)
from sensorlens.llm.queries import PACKING_TOKENIZER
from tests.llm.test_token_counts import library_encoder
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_text,
    generate_words,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def decode_token_ids(row):
    return np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()


@pytest.mark.parametrize(
    "packing", [PackingSettings(), PackingSettings(length=100, end_id=70_000)]
)
def test_pieces_fill_sequences_and_round_trip_every_document(
    odd_docs, byte_pairs, many_partitions, packing
):
    pieces = (
        pack_pieces(odd_docs, byte_pairs, packing)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    documents, global_offset = [], 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, packing.length
        )
        assert (
            0
            < piece.length
            == len(decode_token_ids(piece))
            <= packing.length - piece.offset
        )
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(documents[-1][2])
        documents[-1][2].extend(decode_token_ids(piece))
        global_offset += piece.length
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(pieces))
    assert all(num_tokens == len(ids) for _, num_tokens, ids in documents)
    encode = library_encoder(PACKING_TOKENIZER)
    expected = Counter(
        (doc_id, *encode(text or ""), packing.end_id) for doc_id, text in EDGE_CASE_DOCS
    )
    assert Counter((doc_id, *ids) for doc_id, _, ids in documents) == expected


def test_packing_does_not_depend_on_partitioning(spark, byte_pairs, many_partitions):
    docs = [(doc_id, generate_text(doc_id % 30, 50)) for doc_id in range(90)]
    packed = [
        pack_pieces(df, byte_pairs, PackingSettings(length=64))
        for df in (
            create_docs_df(spark, docs),
            create_docs_df(spark, docs[::-1]).repartition(5),
        )
    ]
    assert_same_rows(*packed)


def test_packing_clusters_documents_by_topic(spark, byte_pairs):
    docs = [
        (n, " ".join(generate_words(n % 4, 30) * 4 + generate_words(n + 9, 5)))
        for n in range(200)
    ]
    pieces = (
        pack_pieces(create_docs_df(spark, docs), byte_pairs)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sum(a.doc_id % 4 != b.doc_id % 4 for a, b in pairwise(pieces)) < 40


def test_only_odd_length_final_sequence_is_padded(spark, byte_pairs):
    packing = PackingSettings(length=8)
    sequences = defaultdict(list)
    for num_docs in (11, 12):
        pieces = pack_pieces(
            create_docs_df(spark, [(n, None) for n in range(num_docs)]),
            byte_pairs,
            packing,
        )
        for row in (
            assemble_sequences(pieces, packing, pad_id=9)
            .orderBy("sequence_id")
            .collect()
        ):
            sequences[num_docs].append((decode_token_ids(row), row.doc_ids))
    assert sequences[11] == [
        ([1] * 8, list(range(8))),
        ([1, 1, 1, 9, 9, 9, 9, 9], [8, 9, 10]),
    ]
    assert sequences[12][1] == ([1] * 4, [8, 9, 10, 11])
