"""Build training sequences from raw documents: filter toxic text, remove exact and near-duplicates, then pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the full output of the
previous stage. All but the last preserve their input columns, regardless of name, and empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from clickweir.llm.exact_dedup import drop_exact_duplicates
from clickweir.llm.frames import read_corpus_table
from clickweir.llm.jaccard import drop_near_duplicates
from clickweir.llm.reports import packing_manifest, read_training_labels
from clickweir.llm.toxicity import ToxicityFilter
from clickweir.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using per-language thresholds and a filter fitted on the labelled documents in `sf_dir`.

    Null text is scored as empty, a null language uses the default threshold, and duplicate rows get the same result.
    """
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return ToxicityFilter.fit(training_docs, read_training_labels(spark, sf_dir)).clean(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest ID.

    Null, empty and blank texts are treated as equal. Duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster connected by Jaccard similarity of at least 0.8 on five-word shingles.

    Texts with no words and rows with a null ID are retained. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into 2,048-token sequences. Null or empty text yields a single separator token."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
