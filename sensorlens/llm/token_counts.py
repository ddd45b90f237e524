"""Compute exact token counts without running tokenizer merges on most of the text.

Before the job starts, each vocabulary string is encoded on its own. A string that encodes to one
token counts as 1 wherever it appears as a whole pre-token. Tasks look these strings up and encode
only the remaining pre-tokens, deduplicated within each batch.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sensorlens.llm.corpus import with_kernel_columns
from sensorlens.llm.vocabularies import TOKENIZER_BATCH_BYTES, Vocabulary
from sensorlens.llm.words import sums


def find_single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token.

    Some vocabulary entries may be unreachable through the merge rules.
    """
    token_strings = pa.array(vocabulary.spellings()).unique()
    return token_strings.filter(
        pc.equal(vocabulary.encode(token_strings).value_lengths(), 1)
    )


def _count_batch_tokens(
    vocabulary: Vocabulary, proven: pa.Array, texts: pa.Array
) -> dict[str, np.ndarray]:
    pre_tokens, offsets = vocabulary.pre_tokens(texts)
    distinct = pre_tokens.dictionary
    needs_encoding = ~np.asarray(pc.is_in(distinct, proven))
    counts = np.ones(len(distinct), np.int32)
    counts[needs_encoding] = vocabulary.encode(
        distinct.filter(needs_encoding)
    ).value_lengths()
    return {"n_tokens": sums(counts[pre_tokens.indices.to_numpy()], offsets)}


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, matching the tokenizer library's count without added special tokens.

    Rows are processed independently, with no shuffle. Null or empty texts have 0 tokens.
    """
    kernel = partial(
        _count_batch_tokens, vocabulary, find_single_token_strings(vocabulary)
    )
    return with_kernel_columns(
        docs, kernel, "n_tokens long", batch_bytes=TOKENIZER_BATCH_BYTES
    )
