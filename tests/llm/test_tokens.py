"""Tests for token encoding, decoding and counting, validated against `tokenizers` on synthetic edge-case texts."""

import json
import os
from functools import cache
from hashlib import sha256
from struct import pack

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickweir.llm.bpe import Codec, CompiledCodec, decode_ids, encode_texts
from clickweir.llm.frames import read_corpus_table
from clickweir.llm.reports import document_lengths, token_digests
from clickweir.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from clickweir.llm.vocabulary import BoundedCache, Vocabulary
from tests.llm.support import (
    DOCS_SCHEMA,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, get_executed_plan, collect_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,!<|_-é漢😀́²՘",
    "  ",
    "'s",
    "'ll",
    "the",
    "12",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@cache
def coders():
    vocabulary = Vocabulary.load()
    return (
        Codec(vocabulary),
        CompiledCodec.where_exact(vocabulary),
        TokenCounter(vocabulary, find_single_token_strings(vocabulary)),
    )


def packed(ids):
    return pack(f"<{len(ids)}I", *ids)


@settings(max_examples=600, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_and_counts_match_reference_tokenizer(texts):
    codec, compiled_codec, counter = coders()
    expected = [reference_token_ids(text) for text in texts]
    assert isinstance(compiled_codec, CompiledCodec)
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(packed, expected))
    assert compiled_codec.encode(pa.array(texts)).to_pylist() == list(
        map(packed, expected)
    )
    assert counter.count(pa.array(texts)).to_pylist() == list(map(len, expected))


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(tmp_path):
    config = json.loads(library_tokenizer().to_str())
    byte_vocab = {token: i for token, i in config["model"]["vocab"].items() if i < 256}
    config["model"]["vocab"] = byte_vocab | {"bc": 256, "ab": 257, "abc": 258}
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    config["added_tokens"] = []
    path = tmp_path / "tiny.json"
    path.write_text(json.dumps(config))

    vocabulary = Vocabulary.load(str(path))
    single_tokens = find_single_token_strings(vocabulary)
    assert b"ab" in single_tokens and b"abc" not in single_tokens
    assert TokenCounter(vocabulary, single_tokens).count(
        pa.array(["abc", "ab"])
    ).to_pylist() == [2, 1]
    (ids,) = CompiledCodec.where_exact(vocabulary).encode(pa.array(["abc"])).to_pylist()
    assert ids == packed(Tokenizer.from_file(str(path)).encode("abc").ids)


def test_single_token_strings_are_counted_without_merging(monkeypatch):
    vocabulary, merge_calls = Vocabulary.load(), []
    counter = TokenCounter(vocabulary, find_single_token_strings(vocabulary))
    monkeypatch.setattr(
        Vocabulary,
        "merge",
        lambda _, pre_token: merge_calls.append(pre_token) or [0, 0],
    )
    assert counter.count(pa.array(["the cat, the kalomine"])).to_pylist() == [6]
    assert merge_calls == [b" kalomine"]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="only byte-level BPE"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_cache_size_is_bounded():
    bounded_cache = BoundedCache(entries=3)
    assert bounded_cache.results([b"x" * size for size in range(100)], len) == list(
        range(100)
    )
    assert len(bounded_cache) <= 3


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 50_000),
        (4, generate_text(0, 60_000)),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_clashing_columns(create_df(spark, DOCS_SCHEMA, rows))
    result = count_tokens(decode_ids(encode_texts(docs))).select(
        "doc_id", "text", "ids", "decoded", "n_tokens"
    )
    expected = [
        (
            i,
            text,
            packed(reference_token_ids(text)),
            text or "",
            len(reference_token_ids(text)),
        )
        for i, text in rows
    ]
    assert list(map(tuple, result.collect())) == expected
    assert count_tokens(decode_ids(encode_texts(docs.limit(0)))).collect() == []


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    id_sequences = [
        [50_256, 99_999, 13],
        *np.random.default_rng(0).integers(0, 400, (50, 6)).tolist(),
    ]
    encoded = spark.createDataFrame(
        [(packed(ids),) for ids in id_sequences] + [(None,)], "ids binary"
    )
    expected = [
        library_tokenizer().decode(ids, skip_special_tokens=False)
        for ids in id_sequences
    ]
    assert [row.decoded for row in decode_ids(encoded).collect()] == [*expected, ""]


def test_sample_documents_match_reference(spark, small_dir):
    docs = collect_tuples(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    reference_rows = [
        (doc_id, text.encode(), reference_token_ids(text)) for doc_id, text in docs
    ]
    digests = token_digests(spark, small_dir)
    assert get_executed_plan(digests).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(digests)
    assert collect_tuples(digests) == [
        (doc_id, len(ids), sha256(packed(ids)).hexdigest(), sha256(text).hexdigest())
        for doc_id, text, ids in reference_rows
    ]
    expected_lengths = [
        (doc_id, len(text), len(ids), len(ids) > 512)
        for doc_id, text, ids in reference_rows
    ]
    assert collect_tuples(document_lengths(spark, small_dir)) == expected_lengths
