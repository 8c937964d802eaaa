"""Tests for embedding deduplication, validated against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from clickweir.llm.cross_polytope import CrossPolytope, rotate, unit_rows
from clickweir.llm.embedding_dedup import embedding_components
from clickweir.llm.frames import read_corpus_table
from clickweir.llm.linking import SLICE_NODES_SETTING
from clickweir.llm.reports import similar_embeddings
from tests.llm.support import reference_components_and_degrees, with_clashing_columns
from tests.support import collect_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit_rows(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    normalized = unit_rows(vectors)
    left, right = np.nonzero(
        np.triu((normalized @ normalized.T >= 0.93) & (labels[:, None] == labels), 1)
    )
    components = reference_components_and_degrees(
        ids.tolist(), zip(ids[left].tolist(), ids[right].tolist())
    )
    return sorted(
        (vec_id, degree, component, vec_id == component)
        for vec_id, (component, degree) in components.items()
    )


def to_embedding_rows(vectors, label=lambda vec_id: 0):
    return [
        (vec_id, vector, label(vec_id))
        for vec_id, vector in enumerate(vectors.tolist())
    ]


def test_rotation_preserves_inner_products():
    columns = np.random.default_rng(0).standard_normal((128, 5))
    rotated = rotate(columns, np.random.default_rng(1))
    assert rotated.T @ rotated == pytest.approx(columns.T @ columns)


@pytest.mark.parametrize("rows, length", [(1_000, 8), (10**6, 300), (10**10, 64)])
def test_lsh_maintains_recall_across_dataset_sizes(rows, length):
    rng = np.random.default_rng(5)
    lsh = CrossPolytope.sized_for(rows, threshold=0.93, recall=0.99, probes=4)
    vectors = unit_rows(rng.standard_normal((500, length)))
    buckets = lsh.buckets(vectors)
    neighbor_buckets = lsh.buckets(generate_vectors_at_cosine(vectors, 0.93, rng))
    assert (
        (buckets == neighbor_buckets[:, :, :1])
        | (neighbor_buckets == buckets[:, :, :1])
    ).any(axis=(1, 2)).mean() >= 0.97


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(0)
    vectors = unit_rows(rng.standard_normal((1_000, 64)))
    above = generate_vectors_at_cosine(vectors[:500], 0.930001, rng)
    below = generate_vectors_at_cosine(vectors[500:], 0.929999, rng)
    rows = to_embedding_rows(np.vstack([vectors, 3 * above, below]))
    actual = collect_tuples(
        embedding_components(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    )
    expected = brute_force_dedup(rows)
    assert all(
        row == expected_row or row == (row[0], 0, row[0], True)
        for row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected) > 0


def test_skewed_cluster_edges_are_counted_once_across_tiles(
    spark, as_if_large, settings
):
    settings({SLICE_NODES_SETTING: "30"})
    rng = np.random.default_rng(1)
    centroids = unit_rows(rng.standard_normal((100, 48)))[
        [*[0] * 200, *rng.integers(0, 100, 380)]
    ]
    vectors = generate_vectors_at_cosine(centroids, 0.995, rng)
    rows = to_embedding_rows(
        np.vstack([vectors, vectors[:20]]), label=lambda vec_id: int(vec_id % 7 == 0)
    )
    assert collect_tuples(
        embedding_components(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    ) == brute_force_dedup(rows)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 0.0], 1),
        (32, [1.0, 0.0], 1),
        (32, [1.0, 0.0], 1),
    ]
    embeddings = with_clashing_columns(
        spark.createDataFrame([*rows, (None, [1.0, 0.0], 1)], EMBEDDINGS_SCHEMA)
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (None, *range(12), 20, 21, 22, 23)
    ]
    duplicates = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
        (32, 3, 30, False),
    ]
    assert collect_tuples(embedding_components(embeddings)) == singletons + duplicates


def test_sample_embeddings_match_brute_force(spark, small_dir):
    rows = read_corpus_table(spark, small_dir, "embeddings").collect()
    assert collect_tuples(similar_embeddings(spark, small_dir)) == brute_force_dedup(
        rows
    )


def test_empty_input(spark):
    assert (
        embedding_components(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect()
        == []
    )
