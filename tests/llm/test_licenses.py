"""Tests for license scanning, validated against a naive search. Inputs are synthetic, based on public license text."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from clickweir.llm.frames import read_corpus_table
from clickweir.llm.license_templates import NOTICES, Template
from clickweir.llm.licenses import inverse_document_frequencies, scan_licenses
from clickweir.llm.reports import license_findings
from tests.llm.support import (
    DOCS_SCHEMA,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_tuples

BASE_LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_license_search(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_LICENSE_LABELS.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_base_is_exact(spark, data_dir):
    docs = collect_tuples(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    findings = collect_tuples(license_findings(spark, data_dir))
    assert [row[:6] for row in findings] == [
        (doc_id, *reference_license_search(text)) for doc_id, text in docs
    ]
    for *_, base_labels, labels, score in findings:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 < score <= 1 if labels else score == 0


def get_template_scores(spark, texts, **options):
    rows = (
        scan_licenses(create_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [{match.template: match.score for match in row.matches} for row in rows]


def test_sample_documents_match_reference(spark, sample_dir):
    assert_base_is_exact(spark, sample_dir)


def test_random_license_keywords_and_edge_case_rows_match_reference(spark, tmp_path):
    rng = random.Random(0)
    words = (
        "GNU general Public LICENSE apache cc by mit licensé İ".split()
        + ["gnu general public"] * 2
    )
    random_texts = [
        "".join(rng.choice(words) + rng.choice(" \n-_,\0\xa0") for _ in range(n % 40))
        for n in range(400)
    ]
    texts = [
        None,
        "",
        " ",
        "MIT",
        "license",
        "cc by " * 20_000,
        f"{generate_text(0, 150_000)} (mit-license)",
        *random_texts,
    ]
    rows = [*enumerate(texts), (None, "CC-BY"), (None, "CC-BY")]
    with_clashing_columns(create_df(spark, DOCS_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_base_is_exact(spark, str(tmp_path))


def test_detects_all_standard_notices_in_code_comments(spark):
    comments = [
        re.sub(r"[][]", "", notice.text).replace(" the ", "\n * the ")
        for notice in NOTICES
    ]
    scores_per_doc = get_template_scores(
        spark, [f"{generate_text(1, 30)}\n/* {comment} */" for comment in comments]
    )
    assert [
        scores.get(notice.name) for notice, scores in zip(NOTICES, scores_per_doc)
    ] == [1.0] * len(NOTICES)


def test_fuzzy_match_allows_edits_only_outside_key_phrases(spark):
    template = Template(
        "own",
        "own notice",
        "you may [copy this work] if credit is given and [nothing is sold] here",
    )
    texts = [
        "You may copy this work if due and proper credit is shown and nothing is sold here",
        "you may copy this work if credit is given and anything is sold here",
        f"you may copy this work if credit is given and {generate_text(0, 20)} nothing is sold here",
        "nothing is sold here, this work copy may you",
    ]
    edited_scores, *other_scores = get_template_scores(
        spark, texts, templates=[template]
    )
    assert 0.6 < edited_scores["own notice"] < 1
    assert other_scores == [{}, {}, {}]


def test_idf_counts_each_document_once(spark):
    idf = inverse_document_frequencies(
        create_documents_df(spark, ["a a b", "A", None]), pa.array(["a", "b", "c"])
    )
    assert idf == pytest.approx(np.log([5 / 3, 5 / 2, 5]))


def test_empty_input(spark):
    assert scan_licenses(create_df(spark, DOCS_SCHEMA, [])).collect() == []
