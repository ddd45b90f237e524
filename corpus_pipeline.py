"""Turn raw documents into packed training data in five stages, each persisted as Parquet.

Every stage takes a session, the previous stage's output and the corpus directory. All but the
last preserve the input columns. Null and empty texts are dropped in the first stage and duplicate
rows in the second, but every stage accepts them, as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.decontamination import decontaminate
from sensorlens.llm.near_duplicates import drop_near_duplicates
from sensorlens.llm.packing import pack_pieces
from sensorlens.llm.quality_rules import filter_by_quality_rules
from sensorlens.llm.queries import PACKING_TOKENIZER, read
from sensorlens.llm.secret_scan import redact_secrets
from sensorlens.llm.vocabularies import load_vocabulary
from sensorlens.session import new_scratch_path


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_quality_rules(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk in a packed sequence, with token ids and their checksum."""
    chunks_df = pack_pieces(docs, load_vocabulary(PACKING_TOKENIZER))
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_sound_texts),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing to the shared scratch directory."""
    docs = read(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
