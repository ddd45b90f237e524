"""Tests for the corpus queries on real, edge-case and empty tables."""

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlens.llm import queries, queries_sql
from sensorlens.llm.license_notices import PHRASES
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_token_counts import library_encoder
from tests.llm.texts import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    create_docs_df,
    lower_ascii,
    generate_text,
)
from tests.support import assert_same_rows, pairwise_auc, run_sql

QUERIES = [
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.rule_verdicts,
    queries.packed_pieces,
    queries.token_counts,
    queries.repeated_passages,
    queries.license_labels,
    queries.secret_findings,
    queries.near_duplicate_groups,
    queries.quality_scores,
]


def name_of(value):
    return getattr(value, "__name__", "")


@pytest.fixture(scope="module")
def texts(pump_tables):
    return (
        pd.read_parquet(f"{pump_tables}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.rule_verdicts, queries_sql.RULE_VERDICTS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=name_of,
)
def test_query_matches_reference_sql(spark, pump_tables, query, sql):
    assert_same_rows(query(spark, pump_tables), run_sql(sql, pump_tables))


def test_piece_checksums_match_library_token_ids(spark, pump_tables, texts):
    encode = library_encoder(queries.PACKING_TOKENIZER)
    token_ids = {
        doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, pump_tables).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_license_phrases_match_brute_force(spark, pump_tables, texts):
    for row in queries.license_labels(spark, pump_tables).collect():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(texts[row.doc_id])
        )
        labels_by_start = {
            start: label
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        first = min(labels_by_start, default=None)
        last = max(labels_by_start, default=None)
        labels = sorted(set(labels_by_start.values()))
        assert row[1:6] == (
            len(words),
            len(labels_by_start),
            first,
            last,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


def test_secret_digests_match_reference_regexes(spark, pump_tables, texts):
    for row in queries.secret_findings(spark, pump_tables).collect():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


@pytest.mark.parametrize(
    ("query", "label", "least_auc"),
    [
        (queries.toxicity_scores, "toxic", 0.8),
        (queries.quality_scores, "quality", 0.97),
    ],
    ids=name_of,
)
def test_predicts_held_out_labels_without_leakage(
    spark, pump_tables, tmp_path, query, label, least_auc
):
    labels = pd.read_parquet(f"{pump_tables}/labels.parquet")
    held_out_mask = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    scores = query(spark, pump_tables).toArrow()
    eval_set = scores.to_pandas().query("held_out").merge(labels)
    assert (
        len(eval_set) == held_out_mask.sum()
        and pairwise_auc(eval_set[label], eval_set.score) > least_auc
    )

    labels.loc[held_out_mask, label] = 1 - labels[label]
    labels.to_parquet(tmp_path / "labels.parquet")
    queries.read(spark, pump_tables).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(query(spark, str(tmp_path)), scores)


@pytest.fixture(scope="module")
def odd_folders(spark, odd_docs, tmp_path_factory):
    """Write the edge-case tables unchanged, with colliding column names, and empty; return the three paths."""
    label_rows = [
        (8, 1, 0),
        (8, 1, 0),
        (9, 0, 1),
        (10, 1, 1),
        (10, 0, 0),
        (None, 1, 1),
        (6, None, None),
    ]
    tables = {
        "documents": odd_docs,
        "labels": spark.createDataFrame(
            label_rows, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_docs_df(
            spark,
            [(1, generate_text(8, 20)), (1, generate_text(8, 20)), (None, None)],
            "item_id",
        ),
    }
    colliding_columns = {name: F.lit("?") for name in COLLIDING_COLUMN_NAMES}
    root = tmp_path_factory.mktemp("corpora")
    for name, table in tables.items():
        table.write.parquet(f"{root}/plain/{name}.parquet")
        table.withColumns(colliding_columns).write.parquet(
            f"{root}/clashing/{name}.parquet"
        )
        table.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return [f"{root}/{variant}" for variant in ("plain", "clashing", "empty")]


@pytest.mark.parametrize("query", QUERIES, ids=name_of)
def test_query_handles_edge_cases_extra_columns_and_empty_tables(
    spark, odd_folders, query
):
    baseline, with_collisions, empty = (
        query(spark, data_dir).toArrow() for data_dir in odd_folders
    )
    documents = [row for row in baseline.to_pylist() if not row.get("start")]
    assert len(documents) == len(EDGE_CASE_DOCS)
    assert all(0 <= row.get("score", 0) <= 1 for row in documents)
    assert_same_rows(with_collisions, baseline)
    assert_same_rows(empty, baseline.slice(0, 0))
