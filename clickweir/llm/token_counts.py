"""Exact token counting that skips BPE merges for words known to encode as a single token."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickweir.llm.batches import lengths_to_offsets, apply_batch_udf
from clickweir.llm.frames import text_or_empty
from clickweir.llm.vocabulary import BoundedCache, Vocabulary


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, the number of byte-level BPE tokens in the full `text`, without a shuffle.

    A special token in the text counts as one token, and none are added. Null and empty texts count as 0. All rows are
    kept, including duplicates, and an existing `n_tokens` column is replaced.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(tokenizer_path)
    counter = spark.sparkContext.broadcast(
        TokenCounter(vocabulary, find_single_token_strings(vocabulary))
    )
    token_count = apply_batch_udf(
        spark, lambda texts: counter.value.count(texts), text_or_empty(), "long"
    )
    return docs.withColumn("n_tokens", token_count)


def find_single_token_strings(vocabulary: Vocabulary) -> frozenset[bytes]:
    """Return the strings that encode to exactly one token on their own.

    Being in the vocabulary is not enough: lower-rank merges can segment a string so that its own merge never
    applies. Each string is therefore encoded once here, before any text is read.
    """
    single_tokens = (
        string for string in vocabulary.strings if len(vocabulary.merge(string)) == 1
    )
    return frozenset(single_tokens).union(vocabulary.specials)


class TokenCounter:
    """Counts each pre-token in `single_tokens` as one token and runs BPE merges only on the rest."""

    def __init__(self, vocabulary: Vocabulary, single_tokens: frozenset[bytes]) -> None:
        self._vocabulary = vocabulary
        self._whole = single_tokens
        self._known = BoundedCache()

    def count(self, texts: pa.Array) -> pa.Int64Array:
        fragments, codes, offsets = self._vocabulary.fragments(texts)
        counts = np.array(
            self._known.results(fragments, self._count_fragment), np.int64
        )
        return pa.array(np.diff(lengths_to_offsets(counts[codes.to_numpy()])[offsets]))

    def _count_fragment(self, fragment: bytes) -> int:
        pre_tokens = self._vocabulary.pre_tokens(fragment)
        return sum(
            1 if piece in self._whole else len(self._vocabulary.merge(piece))
            for piece in pre_tokens
        )
