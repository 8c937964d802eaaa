"""Tests for sequence packing: parity with sequential bin packing, and document-to-sequence round trips."""

import zlib
from collections import Counter, defaultdict
from struct import pack

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweir.llm.frames import read_corpus_table
from clickweir.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_packing,
)
from clickweir.llm.reports import packed_documents
from tests.llm.support import (
    DOCS_SCHEMA,
    reference_token_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_tuples

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def pack_sequentially(lengths, capacity):
    """Pack pieces one at a time and return the sorted sequence lengths."""
    large_pieces = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large_pieces:
        seq_lengths.append(large_pieces.pop())
        if paired_length := max(
            (length for length in large_pieces if seq_lengths[-1] + length <= capacity),
            default=0,
        ):
            large_pieces.remove(paired_length)
            seq_lengths[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (
                seq_length
                for seq_length in seq_lengths
                if seq_length + length <= capacity
            ),
            default=0,
        ):
            seq_lengths.remove(best_fit)
        seq_lengths.append(best_fit + length)
    return sorted(seq_lengths)


def check_and_get_sequence_lengths(placements):
    """Assert that the `(sequence, offset, length)` placements are contiguous and return the sorted sequence lengths."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence])
        sequences[sequence].append(length)
    assert sorted(sequences) == list(range(len(sequences)))
    return sorted(map(sum, sequences.values()))


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)))
def test_histogram_plan_matches_sequential_packing(histogram):
    placements = [
        (
            plan.first_sequence + sequence,
            plan.offset + piece_index * plan.length,
            plan.length,
        )
        for plan in plan_packing(histogram, 24)
        for sequence in range(plan.sequences)
        for piece_index in range(plan.each)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert check_and_get_sequence_lengths(placements) == pack_sequentially(
        list(Counter(histogram).elements()), 24
    )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**12, 2048) // np.arange(1, 2049)
    assert len(plan_packing(dict(enumerate(counts.tolist(), 1)), 2048)) < 20_000


def test_sample_documents_match_reference(spark, small_dir):
    expected = []
    for doc_id, text in collect_tuples(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    ):
        ids = [*reference_token_ids(text), 0]
        ends = range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(pack(f"<{end - start}I", *ids[start:end])),
                )
            )
    packed = collect_tuples(packed_documents(spark, small_dir))
    assert [row[:5] for row in packed] == expected
    assert check_and_get_sequence_lengths(
        [(*row[5:], row[3]) for row in packed]
    ) == pack_sequentially([row[3] for row in expected], 2048)


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, generate_text(0, 20_000)),
        (None, "x y"),
        (None, "x y"),
    ]
    pieces = tokenize_into_pieces(
        with_clashing_columns(create_df(spark, DOCS_SCHEMA, rows)), capacity=16
    )
    packed = pack_pieces(with_clashing_columns(pieces), capacity=16)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    assert max(map(len, sequences.values())) == 16

    actual = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, _, sequence, offset, length in collect_tuples(
        packed, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        actual[doc_id] += sequences[sequence][offset : offset + length].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*reference_token_ids(text), 0]
    assert actual == expected
    assert collect_tuples(
        packed.filter("doc_id IN (3, 4)"), "doc_id", "start", "length"
    ) == [(3, 0, 16), (4, 0, 1), (4, 1, 16)]


def test_handles_skewed_piece_lengths(spark):
    packed = pack_pieces(
        create_df(spark, PIECES_SCHEMA, [(n, 0, 3) for n in range(3_000)]), capacity=10
    )
    assert (
        check_and_get_sequence_lengths(
            collect_tuples(packed, "sequence_id", "offset", "length")
        )
        == [9] * 1_000
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_df(spark, PIECES_SCHEMA, [(1, 0, 11), (2, 0, None), (3, 0, 10)]),
            capacity=10,
        )


def test_empty_input(spark):
    assert (
        pack_pieces(tokenize_into_pieces(create_df(spark, DOCS_SCHEMA, []))).collect()
        == []
    )
