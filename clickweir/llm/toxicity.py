"""A toxicity filter with one multilingual convolutional classifier and per-language thresholds."""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    try_element_at,
)

from clickweir.llm.batches import apply_batch_udf
from clickweir.llm.frames import lookup, text_hash, text_or_empty, unique_column_name
from clickweir.llm.textcnn import TextCnn
from clickweir.session import materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
# The penalty, in misclassified texts, for moving a threshold from the default all the way to 0 or 1.
THRESHOLD_REGULARIZATION = 4.0
# One in this many labelled texts is held out from training, so even a small table leaves data for calibration.
CALIBRATION_MODULUS = 5

_MIN_SAMPLE_HASH = -(1 << 63)


@dataclass(frozen=True)
class ToxicityFilter:
    """A fitted, fixed-size `classifier` and a `thresholds` table with columns `(lang, threshold)`."""

    classifier: Broadcast
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 8_000,
        max_bytes: int = 24 << 20,
    ) -> "ToxicityFilter":
        """Fit the filter on the `docs` that have a 0/1 label in `labels` `(doc_id, toxic)`.

        The classifier is trained on a hash-based sample of full texts, limited to `max_rows` and `max_bytes`.
        Text is its only input. The remaining labelled texts are used to calibrate the thresholds.

        Null ids and labels are ignored. Duplicate document labels and duplicate sampled texts are deduplicated, and
        count as toxic if any duplicate is toxic. If there are no labels, nothing is rejected.
        """
        spark = docs.sparkSession
        doc_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
            col("toxic").isin(0, 1)
        )
        doc_labels = materialize(
            doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
        )
        texts = docs.select(
            "doc_id", "lang", text_or_empty().alias("text"), text_hash().alias("draw")
        )
        examples = texts.join(lookup(doc_labels), "doc_id")
        in_sample = _build_sample_filter(examples, max_rows, max_bytes)
        classifier = spark.sparkContext.broadcast(
            TextCnn.fit(*_collect_sample(examples.filter(in_sample)))
        )
        holdout = examples.filter(~in_sample).select(
            "lang", "toxic", _score(spark, classifier).alias("score")
        )
        return cls(classifier, materialize(calibrate_thresholds(holdout), "thresholds"))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the `score` of the full `text` (0 to 1), the `threshold` for its `lang`, and a `rejected` flag.

        A score equal to its threshold is rejected. Null text is scored as an empty string, and a null or unknown
        language uses the default threshold. All rows are kept, and existing columns with these names are replaced.
        """
        scored = self._with_threshold(docs, "threshold").withColumn(
            "score", _score(docs.sparkSession, self.classifier)
        )
        return scored.withColumn("rejected", col("score") >= col("threshold"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that `judge` does not reject, with the input columns unchanged."""
        threshold_col = unique_column_name(docs, "threshold")
        below_threshold = _score(docs.sparkSession, self.classifier) < col(
            threshold_col
        )
        return (
            self._with_threshold(docs, threshold_col)
            .filter(below_threshold)
            .drop(threshold_col)
        )

    def _with_threshold(self, docs: DataFrame, output_col: str) -> DataFrame:
        lang_col = unique_column_name(docs, "language")
        value_col = unique_column_name(docs, "calibrated")
        thresholds = lookup(self.thresholds.toDF(lang_col, value_col))
        joined = docs.join(thresholds, col("lang") == col(lang_col), "left")
        return joined.withColumn(
            output_col, coalesce(value_col, lit(DEFAULT_THRESHOLD))
        ).drop(lang_col, value_col)


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the `(lang, threshold)` pairs that minimize errors over all of `scored` `(lang, toxic, score)`.

    Scores are binned before the shuffle, so each language reduces to at most `THRESHOLD_STEPS` rows regardless of its
    size. Regularization keeps languages with few labels near the default, and ties go to the threshold closest to it.
    """
    score_bin = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    grouped = (
        scored.filter(col("lang").isNotNull())
        .withColumn("step", score_bin)
        .groupBy("lang", "step")
    )
    # Raising the threshold past a bin adds a false negative per toxic text and removes a false positive per clean one.
    deltas = grouped.agg(F.sum(2 * col("toxic") - 1).alias("change"))
    histograms = deltas.groupBy("lang").agg(
        map_from_entries(collect_list(struct("step", "change"))).alias("at")
    )
    steps = histograms.withColumn(
        "step", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    error_delta = coalesce(try_element_at("at", col("step").cast("long") - 1), lit(0))
    threshold = col("step") / THRESHOLD_STEPS
    distance = F.abs(threshold - DEFAULT_THRESHOLD)
    cost = (
        F.sum(error_delta).over(Window.partitionBy("lang").orderBy("step"))
        + 2 * THRESHOLD_REGULARIZATION * distance
    )
    candidates = steps.select(
        "lang", struct(cost, distance, threshold.alias("threshold")).alias("option")
    )
    return candidates.groupBy("lang").agg(F.min("option").threshold.alias("threshold"))


def _score(spark: SparkSession, classifier: Broadcast) -> Column:
    return apply_batch_udf(
        spark,
        lambda texts: pa.array(classifier.value.scores(texts)),
        text_or_empty(),
        "double",
    )


def _collect_sample(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Collect the sample's distinct texts and labels in a deterministic order, without retaining extra copies."""
    deduplicated = sample.groupBy("draw", "text").agg(F.max("toxic").alias("toxic"))
    table = deduplicated.toArrow().sort_by("draw")
    pa.default_memory_pool().release_unused()
    return table["text"].combine_chunks(), table["toxic"].to_numpy()


def _build_sample_filter(examples: DataFrame, max_rows: int, max_bytes: int) -> Column:
    """Build a predicate that selects the distinct texts with the lowest hashes, up to the row and byte limits."""
    size = octet_length("text")
    # Oversized texts go to the calibration set so that a single text cannot exhaust the byte budget.
    eligible = (pmod("draw", lit(CALIBRATION_MODULUS)) != 0) & (size <= max_bytes // 16)
    sizes = examples.filter(eligible).select("draw", size.alias("size")).distinct()
    rows = sizes.orderBy("draw").limit(max_rows).collect()
    sampled_hashes = [
        row.draw
        for row, total in zip(rows, accumulate(row.size for row in rows))
        if total <= max_bytes
    ]
    return eligible & (col("draw") <= max(sampled_hashes, default=_MIN_SAMPLE_HASH))
