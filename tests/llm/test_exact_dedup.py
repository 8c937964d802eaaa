"""Tests for exact deduplication, validated against SQL and pure Python reference implementations."""

import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import lit

from clickweir.llm import exact_dedup, sql
from clickweir.llm.exact_dedup import (
    DigestCollision,
    drop_exact_duplicates,
    exact_duplicates,
)
from clickweir.llm.reports import duplicate_groups
from clickweir.session import BROADCAST_ROWS_SETTING
from tests.llm.support import (
    DOCS_SCHEMA,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, get_executed_plan, collect_tuples

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_sample_documents_match_sql_without_python_udfs(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    groups = duplicate_groups(spark, sample_dir)
    assert collect_tuples(groups) == sorted(
        connection.sql(sql.DUPLICATE_GROUPS).fetchall()
    )
    assert "Python" not in get_executed_plan(
        groups
    ) and "Arrow" not in get_executed_plan(groups)


@pytest.mark.parametrize("levels_per_step", [1, 3])
def test_duplicates_are_grouped_across_partitions(spark, as_if_large, levels_per_step):
    rng = random.Random(0)
    texts = [
        ("hot" if n % 3 == 0 else str(rng.randrange(300)))
        + rng.choice(["", " ", "\r\n"])
        for n in range(1200)
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text.strip()].append((-len(text), doc_id))
    expected = [
        (i, min(group)[1], len(group), i == min(group)[1])
        for group in groups.values()
        for _, i in group
    ]
    docs = create_documents_df(spark, texts).repartition(21)
    assert collect_tuples(
        exact_duplicates(docs, levels_per_step), *RESULT_COLUMNS
    ) == sorted(expected)


def test_edge_case_rows(spark, settings):
    settings({BROADCAST_ROWS_SETTING: "0"})
    long_text = generate_text(0, 300_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\n\v\f\r")],
        *[(None, "a b"), (5, "a b"), (4, "a\nb"), (6, "a\xa0b")],
        *[(7, "twice"), (7, "twice"), (7, "ab")],
        *[(8, long_text + "x"), (9, long_text + "y"), (None, "alone")],
    ]
    docs = with_clashing_columns(create_df(spark, DOCS_SCHEMA, rows))
    assert collect_tuples(exact_duplicates(docs), *RESULT_COLUMNS) == [
        *[
            (None, None, 1, True),
            (None, 4, 4, False),
            (1, 3, 3, False),
            (2, 3, 3, False),
            (3, 3, 3, True),
        ],
        *[
            (4, 4, 4, True),
            (5, 4, 4, False),
            (6, 6, 1, True),
            (7, 4, 4, False),
            (7, 7, 2, True),
            (7, 7, 2, True),
        ],
        *[(8, 8, 1, True), (9, 9, 1, True)],
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id", "kept") == [
        (doc_id, "own") for doc_id in (None, 3, 4, 6, 7, 8, 9)
    ]


def test_secondary_hash_resolves_digest_collisions(spark, monkeypatch):
    secondary_hash = exact_dedup._fingerprints()[1]
    monkeypatch.setattr(
        exact_dedup,
        "_fingerprints",
        lambda: [lit(b"collides").alias("digest"), secondary_hash],
    )
    groups = exact_duplicates(
        create_documents_df(spark, ["a", "b", " a", "c"]).repartition(4)
    )
    assert collect_tuples(groups, "doc_id", "keep_id") == [
        (0, 2),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_text_comparison_raises_when_both_hashes_collide(spark, monkeypatch):
    constant_hashes = [lit(b"x").alias("digest"), lit("y").alias("witness")]
    monkeypatch.setattr(exact_dedup, "_fingerprints", lambda: constant_hashes)
    with pytest.raises(DigestCollision):
        exact_duplicates(create_documents_df(spark, ["a", "b"]))


def test_empty_input(spark):
    assert drop_exact_duplicates(create_df(spark, DOCS_SCHEMA, [])).collect() == []
