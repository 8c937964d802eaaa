"""One report per corpus operator. Each runs on a full table in a data directory and hashes large output columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    unhex,
)

from clickweir.llm.bpe import encode_and_decode, id_count
from clickweir.llm.embedding_dedup import embedding_components
from clickweir.llm.exact_dedup import exact_duplicates
from clickweir.llm.extraction import extract_main_text
from clickweir.llm.frames import read_corpus_table, text_or_empty
from clickweir.llm.jaccard import jaccard_components
from clickweir.llm.license_templates import BASE_NAMES
from clickweir.llm.licenses import scan_licenses
from clickweir.llm.packing import (
    DEFAULT_SEQUENCE_LENGTH,
    tokenize_into_pieces,
    pack_pieces,
)
from clickweir.llm.sharding import assign_balanced_shards, build_group_edges
from clickweir.llm.token_counts import count_tokens
from clickweir.llm.toxicity import DEFAULT_THRESHOLD, ToxicityFilter
from clickweir.session import materialize

HOLDOUT_MODULUS = 5


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text and its character count for each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its ids and decoded text."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def is_held_out() -> Column:
    """Return whether a document's label is held out for evaluation and excluded from training."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0, lit(False)
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in `data_dir`, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. `predicted` uses the default threshold and `rejected` the per-language one."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = ToxicityFilter.fit(docs, read_training_labels(spark, data_dir)).judge(docs)
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base license match count and positions, all matched labels, and the highest score."""

    def format_labels(labels_column: str) -> Column:
        return array_join(sort_array(array_distinct(labels_column)), ",")

    base_matches = F.filter(
        "matches",
        lambda match: match.template.isin([template.name for template in BASE_NAMES]),
    )
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which document is retained."""
    groups = exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts.

    A document's size is its text length in bytes plus one for a newline. `law` names the balanced quantity.
    `grown_shard` is null because a document's shard under a larger shard count cannot be derived from its id.
    """
    text = text_or_empty()
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    docs = materialize(doc_metadata, "sizes")
    sharded = assign_balanced_shards(
        docs.drop("digest"), build_group_edges(docs, "digest"), shards
    )
    literals = {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    return sharded.withColumns(literals).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def similar_documents(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, by Jaccard similarity of word shingles."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width, threshold
    ).drop("text_hash")


def packing_manifest(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the position of each piece of `docs` in the packed sequences, with its ids replaced by their CRC-32."""
    pieces = tokenize_into_pieces(docs, tokenizer_path, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the `packing_manifest` for all documents."""
    return packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's near-duplicate cluster within its label, its link count, and whether it is retained."""
    return embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def document_lengths(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds `limit`."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )
