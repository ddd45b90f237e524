"""Compare pre-tokenization, merges and token counts with the reference tokenizers on full texts."""

import os
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sensorlens.llm.token_counts import count_tokens, find_single_token_strings
from sensorlens.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, load_vocabulary
from tests.llm.texts import EDGE_CASE_DOCS, create_docs_df

SEPARABLE = {
    "piece_bpe_32k.model": True,
    "byte_bpe_50k.json": True,
    "word_bpe_49k.json": False,
}
EDGE_CASE_FRAGMENTS = [
    *"the ing aaaa é × ÷ я Z 7 . , ! * ' 's ▁ 😀 <|endoftext|> <s> <0x0A>".split(),
    *[" ", " ", "  ", "\n", "\r", "\t", "\u00a0", "\u0085", "\u2003", "\u3000"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(), min_size=1
)

load_cached_vocabulary = cache(load_vocabulary)


@cache
def library_encoder(name):
    path = os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", SEPARABLE)
@given(texts=TEXTS)
@settings(deadline=None, max_examples=300)
def test_pre_token_encoding_matches_full_text_encoding(name, texts):
    vocabulary = load_cached_vocabulary(name)
    assert vocabulary.separable == SEPARABLE[name]
    pre_tokens, offsets = vocabulary.pre_tokens(pa.array(texts))
    encoded = vocabulary.encode(pre_tokens.dictionary).take(pre_tokens.indices)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert encoded[start:end].flatten().to_pylist() == library_encoder(name)(text)


def test_single_token_strings_encode_to_exactly_one_token():
    name = "piece_bpe_32k.model"
    single_tokens = set(
        find_single_token_strings(load_cached_vocabulary(name)).to_pylist()
    )
    assert "the" in single_tokens and not single_tokens & {"<s>", "<0x0A>", ""}
    assert len(single_tokens) > 10_000 and {
        len(ids) for ids in library_encoder(name)(list(single_tokens))
    } == {1}


@pytest.mark.parametrize("name", SEPARABLE)
def test_token_counts_match_reference_tokenizer(spark, tiny_tables, name):
    corpus_texts = pq.read_table(f"{tiny_tables}/documents.parquet")["text"].to_pylist()
    rows = count_tokens(
        create_docs_df(spark, [*EDGE_CASE_DOCS, *enumerate(corpus_texts)]),
        load_cached_vocabulary(name),
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + len(corpus_texts)
    assert all(
        row.n_tokens == len(library_encoder(name)(row.text or "")) for row in rows
    )


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        load_vocabulary("byte_bpe_50k.tiktoken")
