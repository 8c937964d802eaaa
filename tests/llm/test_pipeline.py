"""End-to-end tests for the corpus pipeline on a small synthetic corpus. The toxic words are made up."""

import pytest

import corpus_pipeline
from clickweir.llm.__main__ import main
from clickweir.llm.frames import read_corpus_table
from clickweir.session import materialize
from tests.llm.support import reference_token_ids, generate_text, with_clashing_columns
from tests.support import create_df, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(150)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 40)} grumblix snorgle {generate_text(-doc_id, 40)}"
    for doc_id in range(200, 250)
}
EXACT_DUPLICATES = {300: CLEAN_DOCS[1], 301: CLEAN_DOCS[2].replace(" ", "\n"), 302: ""}
NEAR_DUPLICATES = {400: f"{CLEAN_DOCS[3]} and more", 401: CLEAN_DOCS[4].title()}
EDGE_CASE_DOCS = {
    299: None,
    500: " ".join(map(str, range(30_000))),
    None: generate_text(600, 80),
}


def write_corpus(spark, output_dir, docs):
    rows = [(doc_id, text, "en" if text else None, None, None) for doc_id, text in docs]
    with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id, _ in docs
        if doc_id and doc_id % 10
    ]
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_corpus(
        spark,
        tmp_path,
        [
            *(
                CLEAN_DOCS
                | TOXIC_DOCS
                | EXACT_DUPLICATES
                | NEAR_DUPLICATES
                | EDGE_CASE_DOCS
            ).items(),
            (5, CLEAN_DOCS[5]),
        ],
    )


def test_filter_stages_drop_expected_docs_and_final_stage_packs_the_rest(
    spark, data_dir
):
    docs = original_docs = read_corpus_table(spark, data_dir, "documents")
    expected_rows = collect_tuples(docs)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), docs_to_drop in zip(
        filter_stages, (TOXIC_DOCS, EXACT_DUPLICATES, NEAR_DUPLICATES), strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        expected_rows = [
            row
            for row in (
                expected_rows if name == "toxicity" else dict.fromkeys(expected_rows)
            )
            if row[0] not in docs_to_drop
        ]
        assert docs.dtypes == original_docs.dtypes
        assert collect_tuples(docs) == expected_rows

    token_counts = pack_stage(spark, docs, data_dir).groupBy("doc_id").sum("length")
    assert collect_tuples(token_counts) == [
        (doc_id, len(reference_token_ids(text)) + 1)
        for doc_id, text, *_ in expected_rows
    ]


def test_empty_corpus(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed.collect() == []


def test_cli_writes_report(spark, data_dir):
    main(
        ["license-findings", "--data", data_dir, "--output", f"{data_dir}/findings"],
        spark,
    )
    assert (
        spark.read.parquet(f"{data_dir}/findings").count()
        == read_corpus_table(spark, data_dir, "documents").count()
    )
