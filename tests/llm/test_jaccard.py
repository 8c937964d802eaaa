"""Tests for the Jaccard similarity join on shingles, validated against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweir.llm import jaccard
from clickweir.llm.frames import read_corpus_table
from clickweir.llm.jaccard import (
    common_shingles,
    drop_near_duplicates,
    jaccard_components,
)
from clickweir.llm.linking import SLICE_NODES_SETTING
from clickweir.llm.reports import similar_documents
from clickweir.llm.signature_tree import find_candidate_pairs, find_similar_pairs
from clickweir.operators.skew import with_group_totals
from clickweir.session import BROADCAST_ROWS_SETTING
from tests.llm.support import (
    DOCS_SCHEMA,
    reference_components_and_degrees,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_tuples

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]
SMALL_SETS = st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=30)


def brute_force_jaccard_components(docs, width, threshold_pct):
    shingle_sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    pairs = [
        (i, j)
        for (i, left), (j, right) in combinations(
            sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
        )
        if left
        and 100 * len(left) >= threshold_pct * len(right)
        and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), *component_and_degree)
        for doc_id, component_and_degree in reference_components_and_degrees(
            shingle_sets, pairs
        ).items()
    )


def generate_near_duplicates():
    """Generate near-duplicate clusters with chained edits, one large cluster, and texts sharing a long passage."""
    rng, texts = random.Random(0), []

    def apply_random_edits(text):
        words = text.split()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = [
                rng.choice(["New", "new", str(rng.random())])
            ]
        return " ".join(words)

    for seed in range(40):
        cluster = [generate_text(seed, rng.choice([2, 12, 40, 90, 200]))]
        for _ in range(6):
            cluster.append(apply_random_edits(rng.choice(cluster)))
        texts += cluster
    texts += [apply_random_edits(generate_text(99, 110)) for _ in range(180)]
    texts += [
        f"{generate_text(seed, seed % 25)} {generate_text(98, 100)}"
        for seed in range(100, 160)
    ]
    return rng.sample(texts, len(texts))


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_tuples(
        similar_documents(spark, sample_dir)
    ) == brute_force_jaccard_components(docs, 3, 90)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_matches_brute_force_when_blocks_span_many_tiles(
    spark, as_if_large, settings, width, percent
):
    settings({SLICE_NODES_SETTING: "25", BROADCAST_ROWS_SETTING: "0"})
    components = jaccard_components(
        create_documents_df(spark, generate_near_duplicates()).repartition(5),
        width,
        percent / 100,
    )
    assert collect_tuples(
        components, *RESULT_COLUMNS
    ) == brute_force_jaccard_components(
        list(enumerate(generate_near_duplicates())), width, percent
    )


def test_salts_hot_shingle_that_never_repeats_within_a_batch(
    spark, as_if_large, settings, monkeypatch
):
    def spy_with_group_totals(postings, *args, **kwargs):
        salted_postings.append(postings)
        return with_group_totals(postings, *args, **kwargs)

    salted_postings = []
    monkeypatch.setattr(jaccard, "with_group_totals", spy_with_group_totals)
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
            "spark.sql.execution.arrow.maxBytesPerBatch": "1",
        }
    )
    texts = [
        (
            f"{generate_text(0, 30)} {generate_text(seed, 1 + seed % 9)}"
            if seed % 3 == 0
            else generate_text(seed, 30)
        )
        for seed in range(120)
    ]
    docs = create_documents_df(spark, texts)
    assert not common_shingles(docs, 5).any()
    assert collect_tuples(
        jaccard_components(docs), *RESULT_COLUMNS
    ) == brute_force_jaccard_components(list(enumerate(texts)), 5, 80)
    assert set(collect_tuples(salted_postings[0], "node")) == {
        (doc_id,) for doc_id in range(0, 120, 3)
    }


def test_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Hi there"),
            (5, "hi\tTHERE "),
            (6, "hi\xa0there"),
        ],
        *[(7, "a b c d e f g h i"), (8, "a b c d e f g h"), (9, "c d e f g h i")],
        *[
            (10, long_text),
            (11, f"{long_text} end"),
            (12, "twice"),
            (12, "twice"),
            (None, "twice"),
        ],
    ]
    docs = with_clashing_columns(create_df(spark, DOCS_SCHEMA, rows))
    assert collect_tuples(jaccard_components(docs), *RESULT_COLUMNS) == [
        *[
            (None, 1, None, 0),
            (1, 0, 1, 0),
            (2, 0, 2, 0),
            (3, 0, 3, 0),
            (4, 1, 4, 1),
            (5, 1, 4, 1),
            (6, 1, 6, 0),
        ],
        *[
            (7, 5, 7, 1),
            (8, 4, 7, 1),
            (9, 3, 9, 0),
            (10, 199_996, 10, 1),
            (11, 199_997, 10, 1),
            *[(12, 1, 12, 1)] * 2,
        ],
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id") == [
        (doc_id,) for doc_id in (None, 1, 2, 3, 4, 6, 7, 9, 10, 12)
    ]


def test_empty_input(spark):
    assert jaccard_components(create_df(spark, DOCS_SCHEMA, [])).collect() == []


@settings(max_examples=200, deadline=None)
@given(SMALL_SETS, st.integers(0, 29), st.integers(1, 10))
def test_traversal_finds_all_similar_pairs_when_all_signature_bits_collide(
    sets, split, threshold_tenths
):
    split = split % len(sets) or None
    arrays = [np.array(sorted(values), np.uint64) * np.uint64(32) for values in sets]
    pair_batches = find_similar_pairs(
        arrays,
        split,
        np.zeros((len(sets), 1), np.uint64),
        Fraction(threshold_tenths, 10),
    )
    assert sorted(
        tuple(sorted(pair)) for left, right in pair_batches for pair in zip(left, right)
    ) == [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if (split is None or i < split <= j)
        and 10 * len(sets[i] & sets[j]) >= threshold_tenths * len(sets[i] | sets[j])
    ]


def test_traversal_prunes_all_pairs_of_unrelated_sets():
    sets = list(
        np.sort(np.random.default_rng(0).integers(0, 1 << 63, (500, 100), np.uint64))
    )
    assert (
        list(
            find_candidate_pairs(
                sets, None, np.zeros((500, 1), np.uint64), Fraction(4, 5)
            )
        )
        == []
    )
