"""Detect benchmark items in documents with greedy string tiling, even if their parts are reordered.

A tile is a contiguous word sequence shared by an item and a document. Tiles are selected longest
first and never overlap on either side (Wise, 1993). A document is contaminated if its tiles meet
the coverage threshold for an item. Words are compared in lowercase and without punctuation.

Every tile consists of seeds, n-grams of `min_tile` words. A fixed-size Bloom filter reduces each
document to an excerpt containing only the words of seeds that may occur in the benchmark; most
documents have none. Only excerpts are shuffled: they are joined to the items on seed, and pairs
with enough shared seeds are tiled. Neither table has to fit in memory.
"""

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.llm.corpus import (
    DOC_KEY,
    DOC_KEY_FIELD,
    with_kernel_columns,
    doc_key,
    map_texts,
    without,
)
from sensorlens.llm.words import (
    RollingHash,
    TokenizedTexts,
    build_list_array,
    concat_ranges,
)
from sensorlens.session import materialize

# The filter takes 8 MB. Each seed sets three bits in one cell, chosen by these shifts of its hash.
_BLOOM_FILTER_CELLS = 2**20
_BLOOM_BIT_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class TilingSettings:
    """Minimum tile length in words, and minimum percentage of an item that tiles must cover."""

    min_tile: int = 4
    min_coverage: int = 50


class Tile(NamedTuple):
    """A matching span's start positions in the item and document, and its length, all in words."""

    item_word: int
    doc_word: int
    length: int


class UnmarkedWords:
    """Hashes and positions of the words in a text that are not yet covered by a tile."""

    def __init__(self, words: np.ndarray, places: np.ndarray):
        self.words, self.places = words, places
        self._running = RollingHash(words.view(np.uint64))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each `length`-word n-gram contiguous in the text."""
        starts = np.arange(max(len(self.words) - length + 1, 0))
        starts = starts[
            self.places[starts + length - 1] - self.places[starts] == length - 1
        ]
        return starts, self._running.of(starts, length)

    def without(self, mask: np.ndarray) -> Self:
        """Return a copy that excludes the words selected by `mask`."""
        return type(self)(self.words[~mask], self.places[~mask])


def _longest_match_length(
    item: UnmarkedWords, doc: UnmarkedWords, lengths: range
) -> int | None:
    """Binary search the descending `lengths` for the longest shared n-gram length, if any."""

    def has_match(length: int) -> bool:
        return bool(np.isin(item.runs(length)[1], doc.runs(length)[1]).any())

    idx = bisect_left(lengths, True, key=has_match)
    return lengths[idx] if idx < len(lengths) else None


def greedy_tiles(
    item: UnmarkedWords, doc: UnmarkedWords, min_tile: int
) -> Iterator[Tile]:
    """Yield tiles longest first, breaking ties by item position, then document position."""
    length = min(len(item.words), len(doc.words)) + 1
    while length := _longest_match_length(
        item, doc, range(length - 1, min_tile - 1, -1)
    ):
        doc_starts_by_hash = defaultdict(deque)
        for start, ngram_hash in zip(*doc.runs(length)):
            doc_starts_by_hash[ngram_hash].append(start)
        item_mask = np.zeros(len(item.words), bool)
        doc_mask = np.zeros(len(doc.words), bool)
        for start, ngram_hash in zip(*item.runs(length)):
            item_span = slice(start, start + length)
            while doc_starts_by_hash[ngram_hash] and not item_mask[item_span].any():
                doc_start = doc_starts_by_hash[ngram_hash].popleft()
                doc_span = slice(doc_start, doc_start + length)
                if (
                    not doc_mask[doc_span].any()
                    and (item.words[item_span] == doc.words[doc_span]).all()
                ):
                    item_mask[item_span] = doc_mask[doc_span] = True
                    yield Tile(
                        int(item.places[start]), int(doc.places[doc_start]), length
                    )
        item = item.without(item_mask)
        doc = doc.without(doc_mask)


def _tokenize_items(min_tile: int, texts: pa.Array) -> dict:
    words = TokenizedTexts.folded(texts)
    hashes = words.hashes()
    text_indices, starts = words.windows(min_tile)
    return {
        "item_words": build_list_array(
            words.owners(), len(texts), hashes.view(np.int64)
        ),
        "seeds": build_list_array(
            text_indices,
            len(texts),
            RollingHash(hashes).of(starts, min_tile).view(np.int64),
        ),
    }


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    nonzero_cells = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy(F.pmod("seed", _BLOOM_FILTER_CELLS).alias("cell"))
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _extract_candidate_excerpts(
    bloom: Broadcast, min_tile: int, texts: pa.Array, keys: pa.Array
) -> dict:
    words = TokenizedTexts.folded(texts)
    hashes = words.hashes()
    text_indices, starts = words.windows(min_tile)
    seeds = RollingHash(hashes).of(starts, min_tile).view(np.int64)
    cells = bloom.value[seeds & (_BLOOM_FILTER_CELLS - 1)]
    hits = np.flatnonzero(cells)
    for shift in _BLOOM_BIT_SHIFTS:
        hits = hits[(cells[hits] >> ((seeds[hits] >> shift) & 63)) & 1 == 1]
    doc_indices, seed_to_excerpt = np.unique(text_indices[hits], return_inverse=True)
    word_indices = np.unique(concat_ranges(starts[hits], np.full(len(hits), min_tile)))
    word_to_excerpt = (
        np.searchsorted(words.offsets[doc_indices], word_indices, "right") - 1
    )
    return {
        DOC_KEY: keys.take(doc_indices),
        "seeds": build_list_array(seed_to_excerpt, len(doc_indices), seeds[hits]),
        "words": build_list_array(
            word_to_excerpt, len(doc_indices), hashes[word_indices].view(np.int64)
        ),
        "places": build_list_array(
            word_to_excerpt,
            len(doc_indices),
            word_indices - words.offsets[doc_indices][word_to_excerpt],
        ),
    }


def _select_join_seeds(items: DataFrame, min_tile: int) -> DataFrame:
    """Select the seeds to use as join keys; `free_words` counts the item words the rest could cover.

    A phrase shared by many items would pair each of them with every document that contains it. To
    limit this fan-out, an item's most frequent seeds are pruned, as long as they cannot meet the
    coverage threshold on their own.
    """
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("place", "seed"))
    seed_counts = materialize(seeds.groupBy("seed").agg(F.count("*").alias("uses")))
    item_window = Window.partitionBy("item").orderBy(F.desc("uses"))
    word_window = Window.partitionBy("item", "word").orderBy(F.desc("uses"))
    is_join_seed = F.col("reach") >= F.col("needed")
    pruned_coverage = F.max(F.when(~is_join_seed, F.col("reach")).otherwise(0))
    return (
        seeds.join(seed_counts, "seed")
        .repartition("item")
        .withColumn(
            "word", F.explode(F.sequence("place", F.col("place") + min_tile - 1))
        )
        .withColumn("first", F.row_number().over(word_window) == 1)
        .withColumn("reach", F.count_if("first").over(item_window))
        .withColumn("free_words", pruned_coverage.over(Window.partitionBy("item")))
        .where(is_join_seed & (F.col("word") == F.col("place")))
        .select("item", "seed", "needed", "free_words")
    )


def _tile_pairs(
    min_tile: int, items: pa.Array, words: pa.Array, places: pa.Array
) -> pa.Array:
    def tile_pair(*pair: pa.ListScalar) -> list[Tile]:
        item_hashes, *excerpt = (column.values.to_numpy() for column in pair)
        item_words = UnmarkedWords(item_hashes, np.arange(len(item_hashes)))
        return list(greedy_tiles(item_words, UnmarkedWords(*excerpt), min_tile))

    tile_type = pa.struct([(name, pa.int64()) for name in Tile._fields])
    return pa.array(list(map(tile_pair, items, words, places)), pa.list_(tile_type))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingSettings = TilingSettings()
) -> DataFrame:
    """Return one row per `doc_key` and matched item, with `item_id`, `coverage` (0 to 1) and `tiles`.

    `benchmark` must have `item_id` and `text` columns. Both inputs are deduplicated. Items that are
    empty or shorter than `min_tile` words never match.
    """
    items = with_kernel_columns(
        benchmark.select("item_id", "text").distinct(),
        partial(_tokenize_items, tiling.min_tile),
        "item_words array<long>, seeds array<long>",
    )
    min_covered_words = F.ceil(F.size("item_words") * tiling.min_coverage / 100)
    items = materialize(
        items.drop("text").withColumns(
            {"item": F.monotonically_increasing_id(), "needed": min_covered_words}
        )
    )
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    schema = (
        f"{DOC_KEY_FIELD}, seeds array<long>, words array<long>, places array<long>"
    )
    excerpts = map_texts(
        docs,
        partial(_extract_candidate_excerpts, bloom, tiling.min_tile),
        schema,
        doc_key(),
    )
    excerpts = materialize(excerpts.dropDuplicates([DOC_KEY]))
    candidate_pairs = (
        excerpts.select(DOC_KEY, F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(_select_join_seeds(items, tiling.min_tile), "seed")
        .groupBy(DOC_KEY, "item", "needed", "free_words")
        .count()
        .where(
            F.col("free_words") + F.col("count") * tiling.min_tile >= F.col("needed")
        )
        .select(DOC_KEY, "item")
    )

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: long' for name in Tile._fields)}>>"
    )
    def compute_tiles(
        item_words: pa.Array, words: pa.Array, places: pa.Array
    ) -> pa.Array:
        return _tile_pairs(tiling.min_tile, item_words, words, places)

    covered_words = F.aggregate(
        "tiles.length", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    return (
        candidate_pairs.join(items.drop("seeds"), "item")
        .join(excerpts.drop("seeds"), DOC_KEY)
        .withColumn(
            "tiles", compute_tiles.asNondeterministic()("item_words", "words", "places")
        )
        .where(covered_words >= F.col("needed"))
        .select(
            DOC_KEY,
            "item_id",
            (covered_words / F.size("item_words")).alias("coverage"),
            "tiles",
        )
    )


def score_contamination(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingSettings = TilingSettings()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the maximum `coverage` and the matched `leaks` for each row.

    Clean, null and empty texts have coverage 0 and no leaks. Each row is scored on its own text.
    """
    leak = F.struct("item_id", "coverage", "tiles")
    leaks_by_doc = (
        find_leaks(docs, benchmark, tiling)
        .groupBy(DOC_KEY)
        .agg(
            F.max("coverage").alias("coverage"),
            F.sort_array(F.collect_list(leak)).alias("leaks"),
        )
    )
    return (
        docs.select("doc_id", doc_key().alias(DOC_KEY))
        .join(leaks_by_doc, DOC_KEY, "left")
        .select(
            "doc_id",
            leaks_by_doc.leaks.isNotNull().alias("contaminated"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, tiling: TilingSettings = TilingSettings()
) -> DataFrame:
    """Drop rows that match a benchmark item and return the rest unchanged."""
    return without(docs, find_leaks(docs, benchmark, tiling))
