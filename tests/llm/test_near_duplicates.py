"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity of shingle sets."""

import random
from itertools import combinations
from math import comb

import pyarrow as pa
import pytest

from sensorlens.llm.components import connected_components
from sensorlens.llm.minhash import SimilaritySettings, shingle_sets, minhash_signatures
from sensorlens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    find_prunable_members,
)
from tests.llm.texts import (
    create_docs_df,
    lower_ascii,
    generate_text,
    generate_words,
    split_words,
)


def make_shingles(text, size):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["x"], ["y"], [words[position].upper()]]
        )
    return words


@pytest.mark.parametrize("block_nodes", [2000, 12], ids=["whole hubs", "split hubs"])
def test_groups_match_all_pairs_comparison(spark, many_partitions, block_nodes):
    rng = random.Random(2)
    base_words = generate_words(1, 70)
    texts = [apply_random_edits(base_words, rng.randrange(6), rng) for _ in range(150)]
    texts += [apply_random_edits(texts[i], 1, rng) for i in range(40)]
    texts += [generate_words(2, 60 + 4 * step)[4 * step :] for step in range(40)]
    texts += [
        generate_words(3, 20) + generate_words(seed, seed % 12)
        for seed in range(10, 60)
    ]
    texts += [[], [], ["a"], ["A"], ["a", "b"], ["a"] * 9, ["a"] * 30, ["É"], ["é"]]
    rng.shuffle(texts)
    docs = dict(enumerate(map(" ".join, texts)))

    shingles = {doc_id: make_shingles(text, 4) for doc_id, text in docs.items()}
    edges = [
        (a, b)
        for a, b in combinations(docs, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    components = reference_connected_components(docs, edges)
    rows = find_near_duplicates(
        create_docs_df(spark, docs.items()), SimilaritySettings(4), block_nodes
    ).collect()
    expected = [(n, len(shingles[n]), components[n], components[n] == n) for n in docs]
    assert sorted(row[:4] for row in rows) == expected


def test_pruning_drops_template_only_overlaps_and_retains_true_matches(spark):
    def make_page_shingles(node, num_unique):
        return {*range(80), *range(1000 * node, 1000 * node + num_unique)}

    rng = random.Random(4)
    hubs = {
        1: {node: make_page_shingles(node, 11) for node in range(1, 40)},
        2: {
            node: make_page_shingles(node, num_unique)
            for node, num_unique in enumerate([0, 20, 21, 60], start=1)
        },
        3: {
            node: make_page_shingles(node, num_unique)
            for node, num_unique in enumerate([8, 12, 13], start=1)
        },
    }
    for hub in range(4, 60):
        extras = [rng.sample(range(20, 45), rng.randrange(7)) for _ in range(5)]
        hubs[hub] = {
            n: {*rng.sample(range(20), 19), *extra} for n, extra in enumerate(extras)
        }
    rows = [
        (hub, node, list(shingles))
        for hub, sets in hubs.items()
        for node, shingles in sets.items()
    ]
    members = spark.createDataFrame(rows, "hub long, node long, shingles array<long>")
    candidates = {row[:2] for row in rows} - set(
        map(tuple, find_prunable_members(members, 80).collect())
    )

    assert {(hub, node) for hub, node in candidates if hub <= 3} == {
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
    }
    assert candidates >= {
        (hub, node)
        for hub, sets in hubs.items()
        for a, b in combinations(sets, 2)
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        for node in (a, b)
    }


def test_similarity_threshold_is_inclusive(spark):
    text_specs = {1: (1, 104), 2: (1, 84), 3: (2, 104), 4: (2, 83)}
    rows = find_near_duplicates(
        create_docs_df(
            spark, [(n, generate_text(*spec)) for n, spec in text_specs.items()]
        )
    ).collect()
    assert {row.doc_id: row.component_id for row in rows} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_deduplicates_edge_case_rows(odd_docs):
    rows = find_near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {(row.doc_id, row.component_id) for row in rows if not row.kept} == {
        (9, 8),
        (None, 10),
    }
    assert all(row.doc_id == row.component_id for row in rows if row.kept)
    retained_ids = [
        row.doc_id for row in drop_near_duplicates(odd_docs).orderBy("doc_id").collect()
    ]
    assert retained_ids == [None, None, -5, 1, 2, 3, 4, 5, 6, 7, 8, 10, 10]


def test_minhash_collisions_are_binomial_and_threshold_bounds_miss_rate():
    settings = SimilaritySettings()
    texts = pa.array(
        [generate_text(seed, size) for seed in range(2000) for size in (104, 84)]
    )
    signatures = minhash_signatures(
        shingle_sets(texts, settings.shingle_words), settings.coordinates
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    n = settings.coordinates
    assert collisions.mean() == pytest.approx(0.8 * n, rel=0.01)
    assert collisions.var() == pytest.approx(0.16 * n, rel=0.15)
    miss_probability = sum(
        comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(settings.min_collisions)
    )
    assert settings.miss_rate / 10 < miss_probability <= settings.miss_rate


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = reference_connected_components(range(400), edges).items()
    assert sorted(actual) == [
        (node, label) for node, label in expected if node != label
    ]
