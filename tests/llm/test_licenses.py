"""Tests for license scanning, comparing the filtered containment join with brute-force matching."""

import random
import re

import pytest

from sensorlens.llm.license_notices import TEMPLATES
from sensorlens.llm.licenses import sort_words_by_frequency, scan_licenses
from tests.llm.texts import create_docs_df, generate_text


def brute_force_blocks(words, template, percent):
    stride = next(2**power for power in range(20) if 2**power >= len(template))
    for start in range(0, len(words), stride):
        block = words[start : start + 2 * stride]
        positions = [start + block.index(word) for word in set(template) & set(block)]
        if 100 * len(positions) >= percent * len(set(template)):
            yield min(positions), max(positions), len(positions) / len(set(template))


@pytest.mark.parametrize("percent", [60, 85, 100])
def test_filtered_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    letters = "abcdefghijklmnop"
    templates = {
        f"t{size}": rng.choices(letters, k=size) for size in (1, 3, 4, 7, 8, 13)
    }
    weights = range(1, len(letters) + 2)
    texts = [
        rng.choices([*letters, "z"], weights, k=rng.randrange(70)) for _ in range(120)
    ]
    notices = [(label, " ".join(words)) for label, words in templates.items()]
    docs = create_docs_df(spark, enumerate(map(" ".join, texts)))
    for row in scan_licenses(
        docs, [*notices, ("blank", "...")], [("p", "p p")], percent
    ).collect():
        words = texts[row.doc_id]
        expected = {
            (label, False, *block)
            for label, template in templates.items()
            for block in brute_force_blocks(words, template, percent)
        }
        phrase_starts = [i for i in range(len(words)) if words[i : i + 2] == ["p", "p"]]
        assert sorted(row.findings) == sorted(
            expected | {("p", True, i, i + 1, 1) for i in phrase_starts}
        )


def test_detects_notices_despite_comment_markers_and_edits(spark):
    mit_notice = max((text for label, text in TEMPLATES if label == "mit"), key=len)
    commented_notice = re.sub(
        r"(\S+ \S+ \S+) ", "\\1\n * ", mit_notice.replace("any person", "anybody")
    )
    notices = {
        commented_notice: {"mit"},
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "Licensed under the APACHE License,\nVersion 2.0.": {"apache"},
        "Released under the MIT License. All rights reserved.": {"mit", "reserved"},
        "The public has a general right to a fishing license, reserved for all.": set(),
    }
    docs = create_docs_df(
        spark,
        enumerate(
            f"{generate_text(1, 333)} {text} {generate_text(2, 99)}" for text in notices
        ),
    )
    rows = scan_licenses(docs).orderBy("doc_id").collect()
    assert [{finding.label for finding in row.findings} for row in rows] == list(
        notices.values()
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs = create_docs_df(
        spark, [(1, "all rights"), (2, "x y reserved, under the"), (3, "MIT License")]
    )
    assert scan_licenses(docs.coalesce(1)).where("size(findings) > 0").isEmpty()


def test_words_are_sorted_by_corpus_frequency(spark):
    docs = create_docs_df(
        spark, [(1, "the THE the, License"), (2, None), (3, "license under")]
    )
    sorted_words = sort_words_by_frequency(docs, ["under the MIT License"])
    assert sorted_words.to_pylist() == ["mit", "under", "license", "the"]
