"""Byte-level BPE encoding and decoding, without a shuffle.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers. Training data
loaders memory-map this layout, and Spark can slice, concatenate and hash it without unpacking it.
"""

from functools import cached_property
from struct import pack

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from clickweir.llm.batches import buffers, apply_batch_udf, concat_by_offsets
from clickweir.llm.frames import text_or_empty, with_struct_fields
from clickweir.llm.vocabulary import CACHE_MAX_ENTRIES, BoundedCache, Vocabulary

ID_BYTES = 4
# tiktoken can take quadratic time in the length of a pre-token, so longer ones use the priority-queue merge.
LONG_PRE_TOKEN_BYTES = 1_000


def encode_texts(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize the full `text` into an `ids` column, matching the tokenizers library with no special tokens added.

    A special token string in the text is encoded as that token. Null and empty texts produce no tokens. All rows are
    preserved, including duplicates, and an existing `ids` column is replaced.
    """
    return Codec(Vocabulary.load(tokenizer_path)).with_ids(docs_df)


def decode_ids(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode `ids` into a `decoded` text column, including special tokens.

    Null and empty ids decode to an empty string. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    All rows are preserved, and an existing `decoded` column is replaced.
    """
    spark = df.sparkSession
    codec = spark.sparkContext.broadcast(Codec(Vocabulary.load(tokenizer_path)))
    ids = coalesce("ids", lit(b""))
    return df.withColumn(
        "decoded",
        apply_batch_udf(spark, lambda batch: codec.value.decode(batch), ids, "string"),
    )


def encode_and_decode(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Run the equivalent of `encode_texts` then `decode_ids`, using one Python worker per task instead of two."""
    spark = docs_df.sparkSession
    codec = spark.sparkContext.broadcast(Codec(Vocabulary.load(tokenizer_path)))

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["ids", "decoded"]
        )

    return with_struct_fields(
        docs_df,
        apply_batch_udf(
            spark, round_trip, text_or_empty(), "struct<ids binary, decoded string>"
        ),
    )


def id_count(ids: Column | str) -> Column:
    """Return the number of tokens in a packed binary of token ids."""
    return (octet_length(ids) / ID_BYTES).cast("long")


class Codec:
    """BPE encoder and decoder for Arrow batches. Each Python worker caches the token ids of fragments it has seen."""

    def __init__(
        self, vocabulary: Vocabulary, cache_max_entries: int = CACHE_MAX_ENTRIES
    ) -> None:
        self._vocabulary = vocabulary
        self._known = BoundedCache(cache_max_entries)

    def with_ids(self, docs_df: DataFrame) -> DataFrame:
        """Add the `ids` column. The broadcast size is bounded by the vocabulary size."""
        spark = docs_df.sparkSession
        codec = spark.sparkContext.broadcast(self)
        ids = apply_batch_udf(
            spark, lambda texts: codec.value.encode(texts), text_or_empty(), "binary"
        )
        return docs_df.withColumn("ids", ids)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        unique_fragments, fragment_indices, text_offsets = self._vocabulary.fragments(
            texts
        )
        ids = pa.array(
            self._known.results(unique_fragments, self._encode_fragment),
            pa.large_binary(),
        )
        return concat_by_offsets(ids.take(fragment_indices), text_offsets).cast(
            pa.binary()
        )

    def decode(self, batch: pa.Array) -> pa.StringArray:
        data, offsets = buffers(batch)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"ids must be a whole number of {ID_BYTES}-byte integers")
        clamped_ids = np.minimum(data.view("<u4"), len(self._strings) - 1)
        utf8 = concat_by_offsets(self._strings.take(clamped_ids), offsets // ID_BYTES)
        return pa.array(
            [
                text.decode(errors="replace")
                for text in utf8.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )

    @cached_property
    def _strings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry that all unknown ids map to."""
        return pa.array([*self._vocabulary.strings, b""], pa.large_binary())

    def _encode_fragment(self, fragment: bytes) -> bytes:
        special_tokens = self._vocabulary.specials
        ids = []
        for pre_token in self._vocabulary.pre_tokens(fragment):
            ids += (
                [special_tokens[pre_token]]
                if pre_token in special_tokens
                else self._merge(pre_token)
            )
        return pack(f"<{len(ids)}I", *ids)

    def _merge(self, pre_token: bytes) -> list[int]:
        return self._vocabulary.merge(pre_token)


class CompiledCodec(Codec):
    """A `Codec` that delegates BPE merges to tiktoken, for jobs that only need the token ids."""

    @classmethod
    def where_exact(cls, vocab: Vocabulary) -> Codec:
        """Return a `CompiledCodec` if it is guaranteed to produce identical ids for `vocab`, else a plain `Codec`.

        tiktoken merges any adjacent pair that forms a token, lowest id first. This is equivalent to applying the merge
        list if ids increase with merge rank and every token's bytes encode to that single token.
        """
        merged_ids = [token_id for _, _, token_id in vocab.merges]
        multibyte_ids = {
            i
            for i, token in enumerate(vocab.strings)
            if len(token) > 1 and token not in vocab.specials
        }
        is_exact = merged_ids == sorted(multibyte_ids) and all(
            vocab.merge(vocab.strings[i]) == [i] for i in merged_ids
        )
        # Cache misses are cheap with tiktoken, so a smaller cache is enough.
        return cls(vocab, CACHE_MAX_ENTRIES // 4) if is_exact else Codec(vocab)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        tokens = self._vocabulary.strings
        special_tokens = self._vocabulary.specials
        ranks = {
            token: i
            for i, token in enumerate(tokens)
            if token and token not in special_tokens
        }
        return tiktoken.Encoding(
            "merges", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def _merge(self, pre_token: bytes) -> list[int]:
        if len(pre_token) > LONG_PRE_TOKEN_BYTES:
            return super()._merge(pre_token)
        return self._encoding.encode_ordinary(pre_token.decode())
