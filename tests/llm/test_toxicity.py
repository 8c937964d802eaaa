"""Tests for the toxicity filter. The toxic words in these texts are made up."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from clickweir.llm import textcnn
from clickweir.llm.frames import read_corpus_table
from clickweir.llm.reports import is_held_out, toxicity_scores
from clickweir.llm.textcnn import HashedTexts, TextCnn
from clickweir.llm.toxicity import ToxicityFilter, calibrate_thresholds
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import area_under_roc, create_df, collect_tuples

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ["grumblix", "snorgle", "blargh"]


def generate_labeled_example(seed):
    words = generate_text(seed, 60).split()
    is_toxic = seed % 4 == 0
    for toxic_word in random.Random(seed).sample(TOXIC_WORDS, 2) if is_toxic else []:
        words.insert(seed % 60, toxic_word)
    return " ".join(words), int(is_toxic)


EXAMPLES = [generate_labeled_example(seed) for seed in range(400)]


@pytest.fixture(scope="module")
def model():
    texts, labels = zip(*EXAMPLES[:300])
    return TextCnn.fit(pa.array(texts), np.array(labels))


@pytest.fixture(scope="module")
def labelled(spark):
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [(i, text, "en") for i, (text, _) in enumerate(EXAMPLES)] + [(500, None, None)],
    )
    edge_case_labels = [(None, 1), (500, None), (0, 0), (999, 1)]
    return docs, create_df(
        spark,
        LABELS_SCHEMA,
        [(i, toxic) for i, (_, toxic) in enumerate(EXAMPLES)] + edge_case_labels,
    )


def test_classifies_unseen_texts_correctly(model):
    texts, labels = zip(*EXAMPLES[300:])
    assert (model.scores(pa.array(texts)) >= 0.5).tolist() == list(map(bool, labels))


def test_detects_toxic_words_at_end_of_long_text(model):
    long_text = generate_text(1, 100_000)
    assert (
        model.scores(pa.array([long_text, f"{long_text} Grumblix, BLARGH!"])) >= 0.5
    ).tolist() == [False, True]


def test_scores_are_independent_of_batching_and_chunk_size(model, monkeypatch):
    texts = ["", "snorgle", "one", *[text for text, _ in EXAMPLES[300:310]]]
    unbatched_scores = [model.scores(pa.array([text]))[0] for text in texts]
    monkeypatch.setattr(textcnn, "_POSITIONS_AT_ONCE", 7)
    assert model.scores(pa.array(texts)) == pytest.approx(unbatched_scores, abs=1e-6)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = TextCnn.fit(pa.array([], pa.string()), np.array([], int))
    model.embeddings *= 100
    model.weights += rng.standard_normal(len(model.weights))
    texts = pa.array(["a b c d", "c e", "f a g"])
    labels = np.array([1, 0, 1])

    def estimate_directional_derivative(parameter, direction):
        losses = []
        for step in (1e-3, -2e-3, 1e-3):
            parameter += step * direction
            losses.append(
                -np.log(
                    np.where(labels, model.scores(texts), 1 - model.scores(texts))
                ).mean()
            )
        return (losses[0] - losses[1]) / 2e-3

    dense_grads, row_indices, row_grads = model.gradients(HashedTexts.of(texts), labels)
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    for parameter, gradient in [
        (model.taps, dense_grads[0]),
        (model.weights, dense_grads[2]),
        (model.embeddings, embedding_grads),
    ]:
        grad_norm = np.linalg.norm(gradient)
        assert estimate_directional_derivative(
            parameter, gradient / grad_norm
        ) == pytest.approx(grad_norm, rel=0.05)


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    scores_by_lang = {
        "low": (0.105, 0.305),
        "high": (0.705, 0.905),
        "plain": (0.0, 1.0),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, toxic, scores[toxic])
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 20 + [("rare", 1, 0.2)]
    thresholds = calibrate_thresholds(
        create_df(spark, "lang string, toxic int, score double", rows)
    )
    assert collect_tuples(thresholds) == [
        ("high", 0.71),
        ("low", 0.3),
        ("plain", 0.5),
        ("rare", 0.5),
    ]


def test_edge_case_rows(spark, labelled):
    toxicity_filter = ToxicityFilter.fit(*map(with_clashing_columns, labelled))
    toxic_text = "kalomisu snorgle grumblix"
    rows = [
        (1, None, "en"),
        (2, "", None),
        (3, toxic_text, None),
        (3, toxic_text, None),
        (None, generate_text(7, 50), "unknown"),
    ]
    docs = with_clashing_columns(create_df(spark, DOCS_SCHEMA, rows))
    predictions = collect_tuples(
        toxicity_filter.judge(docs), "doc_id", "rejected", "threshold", "score"
    )
    assert [row[:3] for row in predictions] == [
        (None, False, 0.5),
        (1, False, 0.5),
        (2, False, 0.5),
        *[(3, True, 0.5)] * 2,
    ]
    assert 0 < predictions[1][3] == predictions[2][3]
    assert collect_tuples(toxicity_filter.clean(docs)) == collect_tuples(docs)[:3]
    assert toxicity_filter.judge(docs.limit(0)).collect() == []


def test_rejects_nothing_when_fitted_without_labels(spark, labelled):
    docs, labels = labelled
    assert (
        ToxicityFilter.fit(docs.limit(0), labels.limit(0)).clean(docs).count()
        == docs.count()
    )


@pytest.mark.parametrize(
    "bounds", [{"max_rows": 30}, {"max_bytes": 18_000}], ids=["rows", "bytes"]
)
def test_training_sample_respects_size_limits(spark, labelled, monkeypatch, bounds):
    sample_sizes, original_fit = [], TextCnn.fit
    monkeypatch.setattr(
        TextCnn,
        "fit",
        lambda texts, labels: sample_sizes.append(len(texts))
        or original_fit(texts[:0], labels[:0]),
    )
    ToxicityFilter.fit(*labelled, **bounds)
    assert sample_sizes[0] in (30, 31)


def test_held_out_auc_and_accuracy_meet_targets(spark, large_dir):
    scored = toxicity_scores(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    scores_and_labels = collect_tuples(scored.filter("held_out"), "score", "toxic")
    assert area_under_roc(scores_and_labels) >= 0.95
    assert (
        np.mean([(score >= 0.5) == toxic for score, toxic in scores_and_labels]) >= 0.97
    )


def test_scores_are_independent_of_held_out_labels_and_language(
    spark, small_dir, tmp_path
):
    read_corpus_table(spark, small_dir, "documents").withColumn(
        "lang", lit("xx")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_corpus_table(spark, small_dir, "labels")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    scores = collect_tuples(
        toxicity_scores(spark, small_dir), "doc_id", "held_out", "score", "predicted"
    )
    assert (
        collect_tuples(
            toxicity_scores(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "score",
            "predicted",
        )
        == scores
    )
    for doc_id, held_out, score, predicted in scores:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score >= 0.5,
        )
