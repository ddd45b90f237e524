"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

_SYLLABLES = "ta re mi lo su ne ka di vor sta ün é ción ber the ing an os el it".split()
_LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no passage with texts from other seeds."""
    return " ".join(generate_words(seed, num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def create_docs_df(
    spark: SparkSession, rows: Iterable[Doc], id_col: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(list(rows), f"{id_col} long, text string").coalesce(3)


EDGE_CASE_DOCS: list[Doc] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "  Ünï\u00a0çode 😀 日本語\x00text\u2028▁mark <|endoftext|> <s> it's\r\n\n"),
    (6, generate_text(6, 30_000)),
    (7, "x" * 20_000),
    (8, generate_text(8, 80)),
    (8, generate_text(8, 80)),
    (9, generate_text(8, 80)),
    (10, generate_text(10, 70)),
    (10, generate_text(11, 70)),
    (None, generate_text(12, 60)),
    (None, generate_text(10, 70)),
    (None, None),
    (-5, "so " * 500),
]

# Column names used by the operators, which input columns could collide with.
COLLIDING_COLUMN_NAMES = """
    doc_key row score fold label n_tokens n_words passages evidence ids begin start node digest
    kept kept_text findings secrets profile rejected_by item seeds words count first
""".split()
