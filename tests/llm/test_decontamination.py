"""Tests for greedy string tiling against a brute-force reference, and for benchmark leak detection."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlens.llm.decontamination import (
    TilingSettings,
    UnmarkedWords,
    score_contamination,
    decontaminate,
    greedy_tiles,
)
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_text,
    generate_words,
)


def brute_force_tiles(item, doc, min_tile):
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(i, j):
        pairs = zip([*item[i:], None], [*doc[j:], None])
        return next(n for n, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        matches = [
            (-get_match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        ]
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if -neg_length < min_tile:
            return tiles
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length] = doc[j : j - neg_length] = [None] * -neg_length


WORD_LISTS = st.lists(st.integers(0, 2), max_size=30)


@given(WORD_LISTS, WORD_LISTS, st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_greedy_tiles_match_brute_force(item, doc, min_tile):
    sequences = [
        UnmarkedWords(np.array(words, np.int64), np.arange(len(words)))
        for words in (item, doc)
    ]
    assert list(greedy_tiles(*sequences, min_tile)) == brute_force_tiles(
        item, doc, min_tile
    )


def test_contamination_join_matches_all_pairs_tiling(spark, many_partitions):
    rng = random.Random(0)
    items = [rng.choices("abcd", k=rng.randint(0, 16)) for _ in range(25)]
    items += [
        list("abcdabdc") + rng.choices("abcd", k=size) for size in (0, 2, 6, 9, 12)
    ]
    docs = [rng.choices("abcde", k=rng.randint(0, 40)) for _ in range(50)] + [
        list("abcdabdc")
    ]
    expected = {
        (doc_id, item_id): tiles
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (tiles := brute_force_tiles(item, doc, 3))
        and 100 * sum(t[2] for t in tiles) >= 60 * len(item)
    }
    benchmark = create_docs_df(spark, enumerate(map(" ".join, items)), "item_id")
    scored = score_contamination(
        create_docs_df(spark, enumerate(map(" ".join, docs))),
        benchmark,
        TilingSettings(3, 60),
    )
    actual = {
        (row.doc_id, leak.item_id): leak.tiles
        for row in scored.collect()
        for leak in row.leaks
    }
    assert actual == expected and 50 < len(actual) < len(docs) * len(items) / 2


def test_flags_reordered_and_reformatted_items_but_not_short_quotes(spark):
    item = generate_words(100, 40)
    parts = [" ".join(item[start : start + 10]) for start in range(0, 40, 10)]
    docs = {
        1: f"{generate_text(1, 300)} {' '.join(item)} {generate_text(2, 300)}",
        2: f" {generate_text(3, 200)} ".join(reversed(parts)),
        3: "!! | ".join(item).upper(),
        4: f"{parts[0]} {generate_text(4, 50)} {parts[2]}",
        5: f"{parts[0]} {generate_text(5, 50)} {parts[0]} {parts[0]}",
        6: " ".join(sorted(item)),
    }
    benchmark = create_docs_df(spark, [(7, " ".join(item))], "item_id")
    rows = score_contamination(create_docs_df(spark, docs.items()), benchmark).collect()
    assert {row.doc_id: row.coverage for row in rows} == {
        1: 1,
        2: 1,
        3: 1,
        4: 0.5,
        5: 0,
        6: 0,
    }
    assert all(row.contaminated == (row.coverage > 0) for row in rows)


def test_edge_case_rows_are_filtered_by_text_regardless_of_id(spark, odd_docs):
    leaked_text = generate_text(10, 70)
    items = [
        (None, leaked_text),
        (None, leaked_text),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, "so " * 30),
    ]
    clean_rows = decontaminate(
        odd_docs, create_docs_df(spark, items, "item_id")
    ).collect()
    expected = [doc for doc in EDGE_CASE_DOCS if doc[1] != leaked_text and doc[0] != -5]
    assert sorted(map(tuple, clean_rows), key=repr) == sorted(expected, key=repr)
