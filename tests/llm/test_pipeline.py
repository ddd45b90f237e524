"""Tests for each pipeline stage, plus an end-to-end run on a corpus with injected defects."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, mask_secrets, run
from sensorlens.llm.packing import TOKEN_ID_DTYPE
from sensorlens.llm.queries import PACKING_TOKENIZER
from tests.llm.test_token_counts import library_encoder
from tests.llm.texts import COLLIDING_COLUMN_NAMES, create_docs_df, generate_text
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text(50, 30)
# Fake credential for testing.
SECRET = "password=not-a-real-password"


@pytest.fixture
def folder(spark, tmp_path):
    create_docs_df(spark, [(0, BENCHMARK_ITEM)], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    retained_docs = {
        2: generate_text(2, 200),
        5: f"{generate_text(5, 90)} {SECRET} end",
        8: generate_text(8, 1500),
    }
    dropped_docs = {
        1: generate_text(2, 200).upper(),
        3: generate_text(2, 200),
        4: generate_text(2, 190),
        7: None,
    }
    dropped_docs[6] = f"{generate_text(6, 99)} {BENCHMARK_ITEM}"
    create_docs_df(spark, (retained_docs | dropped_docs).items()).write.parquet(
        f"{folder}/documents.parquet"
    )
    packed = {}
    for piece in run(spark, folder).orderBy("start").collect():
        packed.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
        )
    encode = library_encoder(PACKING_TOKENIZER)
    masked = {
        doc_id: text.replace(SECRET, "[SECRET]")
        for doc_id, text in retained_docs.items()
    }
    assert packed == {doc_id: [*encode(text), 1] for doc_id, text in masked.items()}


def test_masking_updates_length_column(spark, folder):
    rows = [(1, f"é {SECRET}", 30), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    masked = mask_secrets(spark, docs, folder)
    assert masked.dtypes == docs.dtypes
    assert masked.collect() == [(1, "é [SECRET]", 10), (2, None, None)]


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_cases_extra_columns_and_empty_tables(
    spark, odd_docs, folder, name, stage
):
    extra_columns = {
        column: F.lit("?") for column in [*COLLIDING_COLUMN_NAMES, "dotted.name"]
    }
    baseline = stage(spark, odd_docs, folder)
    expected = baseline if name == "packing" else baseline.withColumns(extra_columns)
    assert_same_rows(
        stage(spark, odd_docs.withColumns(extra_columns), folder), expected
    )
    assert_same_rows(stage(spark, odd_docs.limit(0), folder), baseline.limit(0))
