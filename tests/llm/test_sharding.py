"""Tests for balanced sharding: even shard sizes, contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from clickweir.llm.frames import read_corpus_table
from clickweir.llm.reports import document_shards
from clickweir.llm.sharding import (
    assign_balanced_shards,
    build_group_edges,
    compute_move_quotas,
)
from tests.llm.support import DOCS_SCHEMA, with_clashing_columns
from tests.support import create_df, collect_tuples

SIZES_SCHEMA = "doc_id bigint, size bigint"
EDGES_SCHEMA = "src bigint, dst bigint"


def check_and_get_shard_assignments(sharded_docs, num_shards, tolerance):
    """Assert that slots are contiguous and shards are balanced, then return a mapping from doc_id to shard."""
    rows = collect_tuples(sharded_docs, "shard", "slot", "doc_id", "size")
    counts = Counter(shard for shard, *_ in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    shard_sizes = np.bincount(
        [row[0] for row in rows], [row[3] or 0 for row in rows], num_shards
    )
    assert np.abs(shard_sizes / shard_sizes.mean() - 1).max() <= tolerance
    return {doc_id: shard for shard, _, doc_id, _ in rows}


def test_sample_documents_are_balanced_and_duplicates_are_colocated(spark, sample_dir):
    sharded_docs = document_shards(spark, sample_dir)
    docs = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in docs
    ]
    assert (
        collect_tuples(
            sharded_docs, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )

    shard_by_id = check_and_get_shard_assignments(sharded_docs, 8, tolerance=0.01)
    shards_by_text = defaultdict(set)
    for doc_id, text in docs:
        shards_by_text[text].add(shard_by_id[doc_id])
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_communities_are_colocated_when_every_document_has_edges(spark):
    rng = random.Random(0)
    ids = rng.sample(range(10_000), 960)
    edges = [
        (node, rng.choice(ids[i - i % 12 :][:12]))
        for i, node in enumerate(ids)
        for _ in range(4)
    ]
    docs = create_df(spark, SIZES_SCHEMA, [(node, 10) for node in ids])
    shard_by_id = check_and_get_shard_assignments(
        assign_balanced_shards(
            docs, create_df(spark, EDGES_SCHEMA, edges), 4, max_passes=6
        ),
        4,
        tolerance=0.05,
    )
    assert sum(
        shard_by_id[src] != shard_by_id[dst] for src, dst in edges
    ) <= 0.15 * len(edges)


def test_skewed_group_fills_a_shard_without_exceeding_capacity(spark, as_if_large):
    docs = create_df(
        spark,
        f"{SIZES_SCHEMA}, kind bigint",
        [(n, 10, n if n % 3 else -1) for n in range(2400)],
    )
    shard_by_id = check_and_get_shard_assignments(
        assign_balanced_shards(docs, build_group_edges(docs, "kind")), 8, tolerance=0.02
    )
    assert max(Counter(shard_by_id[n] for n in range(0, 2400, 3)).values()) >= 300


def test_edge_case_rows(spark):
    rows = [
        *[(n, 5) for n in range(10, 60)],
        (1, None),
        (2, 5),
        (2, 5),
        (None, 5),
        (None, 5),
    ]
    docs = with_clashing_columns(create_df(spark, SIZES_SCHEMA, rows)).selectExpr(
        "*", "'old' AS shard", "'old' AS slot"
    )
    edges = create_df(
        spark, EDGES_SCHEMA, [(1, 2), (2, 1), (1, 2), (1, 1), (None, 2), (10, 999)]
    )
    sharded_docs = assign_balanced_shards(docs, edges, shards=2)
    shard_by_id = check_and_get_shard_assignments(sharded_docs, 2, tolerance=0.05)
    assert shard_by_id[1] == shard_by_id[2]
    assert collect_tuples(sharded_docs.drop("shard", "slot")) == collect_tuples(
        docs.drop("shard", "slot")
    )


def test_null_empty_and_very_long_texts(spark, tmp_path):
    create_df(
        spark, DOCS_SCHEMA, [(1, None), (2, ""), (3, "é" * 2_000_000)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    null_row, empty_row, long_row = collect_tuples(
        document_shards(spark, str(tmp_path)), "doc_id", "size", "text_crc32", "shard"
    )
    assert (
        null_row[1:] == empty_row[1:]
        and null_row[1:3] == (1, 0)
        and long_row[1] == 4_000_001
    )


def test_empty_input(spark):
    assert (
        assign_balanced_shards(
            create_df(spark, SIZES_SCHEMA, []), create_df(spark, EDGES_SCHEMA, [])
        ).collect()
        == []
    )


@settings(deadline=None)
@given(
    arrays(float, (4, 4), elements=st.integers(0, 50)),
    arrays(float, 4, elements=st.integers(0, 30)),
)
def test_move_quotas_never_exceed_shard_capacity(requested_moves, free_capacity):
    np.fill_diagonal(requested_moves, 0)
    quotas = compute_move_quotas(requested_moves, free_capacity)
    assert ((0 <= quotas) & (quotas <= requested_moves)).all()
    assert (quotas.sum(axis=0) - quotas.sum(axis=1) <= free_capacity).all()
