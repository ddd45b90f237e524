"""Queries that run each operator over a whole corpus and report counts and digests.

Every query takes a Spark session and a folder with the Parquet tables `documents` (doc_id, text),
`labels` (doc_id, quality, toxic) and `benchmark` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.corpus import DOC_KEY, text_or_empty
from sensorlens.llm.decontamination import score_contamination
from sensorlens.llm.licenses import scan_licenses
from sensorlens.llm.minhash import SimilaritySettings
from sensorlens.llm.near_duplicates import find_near_duplicates
from sensorlens.llm.packing import pack_pieces
from sensorlens.llm.quality_classifier import score_quality
from sensorlens.llm.quality_rules import (
    REPETITIVE,
    TOO_SHORT,
    apply_rules,
    plan_cascade,
)
from sensorlens.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from sensorlens.llm.substring_dedup import remove_repeated_passages
from sensorlens.llm.token_counts import count_tokens
from sensorlens.llm.toxicity import fit_toxicity
from sensorlens.llm.vocabularies import load_vocabulary

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
MAX_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    """Flag the 25% of ids whose labels are held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    labels = read(spark, folder, "labels").where(~held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score and the passages responsible for it."""
    docs = read(spark, folder)
    model = fit_toxicity(docs, _load_training_labels(spark, folder, "toxic"))
    passages = F.to_json("passages").alias("passages")
    return model.score(docs).select(*_prediction_columns(TOXICITY_THRESHOLD), passages)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains at least half of a benchmark item."""
    contamination = score_contamination(
        read(spark, folder), read(spark, folder, "benchmark")
    )
    return contamination.withColumn("leaks", F.to_json("leaks"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts and whether it fails either base rule or passes all rules."""
    docs = read(spark, folder)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_rules(docs, plan_cascade(docs), report=count_columns)
    return evaluated.select(
        "doc_id",
        *count_columns,
        (TOO_SHORT.breaks(evaluated) | REPETITIVE.breaks(evaluated)).alias(
            "base_failed"
        ),
        evaluated.rejected_by.isNull().alias("kept"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report each piece's position and checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(read(spark, folder), load_vocabulary(PACKING_TOKENIZER)).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(
        read(spark, folder), load_vocabulary(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    # Most whitespace is already a single space, so the pattern skips that case.
    normalized = F.trim(F.regexp_replace("kept_text", r"\s\s+|[\t-\r]", " "))
    return remove_repeated_passages(read(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact license phrases, license labels and maximum containment."""

    def format_labels(findings: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(findings.label)), ",")

    findings = F.col("findings")
    phrases = F.filter(findings, lambda finding: finding.phrase)
    return scan_licenses(read(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases.first_word).alias("first_word"),
        F.array_max(phrases.first_word).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(findings).alias("labels"),
        F.coalesce(F.array_max(findings.containment), F.lit(0.0)).alias("score"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of known-pattern matches."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    pattern_spans = F.filter("secrets", lambda span: span.kind != RANDOM_KIND)
    return find_secrets(read(spark, folder)).select(
        "doc_id",
        *[
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group (four-word shingles) and whether it is kept."""
    return find_near_duplicates(
        read(spark, folder), SimilaritySettings(shingle_words=4)
    ).drop(DOC_KEY)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score from a model trained without negative labels."""
    trusted = _load_training_labels(spark, folder, "quality").where("label = 1")
    return score_quality(read(spark, folder), trusted).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )
