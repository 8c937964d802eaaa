"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from clickweir.session import materialize, can_broadcast, get_parallelism
from clickweir.sources.tables import get_table_path

_BUCKET = "_bucket"
_PRECEDING_WEIGHT = "_ahead"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` from a data directory, with all of its columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_hash() -> Column:
    """Hash `text` to distinguish rows with a duplicate or null `doc_id`."""
    return xxhash64(text_or_empty())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def lookup(table: DataFrame) -> DataFrame:
    """Prepare a narrow, materialized lookup table for a join with a wide table.

    It is broadcast if its row count is within the session's broadcast limit. Otherwise both sides are shuffled.
    """
    return (
        broadcast(table) if can_broadcast(table.sparkSession, table.count()) else table
    )


def filter_documents_by_listing(
    docs: DataFrame, listing: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the `docs` that match a materialized `(doc_id, text_hash)` table, or the rest with `left_anti`."""
    id_col = unique_column_name(docs, "listed_id")
    hash_col = unique_column_name(docs, "listed_hash")
    keys = lookup(
        listing.select(col("doc_id").alias(id_col), col("text_hash").alias(hash_col))
    )
    return docs.join(
        keys,
        col("doc_id").eqNullSafe(col(id_col)) & (text_hash() == col(hash_col)),
        how,
    )


def apply_dedup_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter `docs` by `verdicts` `(doc_id, text_hash, kept)`, one per input row, preserving all columns.

    Kept rows are deduplicated by id and text. Only the keys of dropped or duplicated rows are joined with the texts.
    """
    per_key = verdicts.groupBy("doc_id", "text_hash").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialize(
        per_key.filter(~col("kept") | (col("rows") > 1)), "exceptions"
    )
    unaffected_docs = filter_documents_by_listing(docs, affected_keys, "left_anti")
    dup_keys = affected_keys.filter("kept")
    if dup_keys.isEmpty():
        return unaffected_docs
    hash_col = unique_column_name(docs, "content")
    deduped = (
        filter_documents_by_listing(docs, dup_keys)
        .withColumn(hash_col, text_hash())
        .dropDuplicates(["doc_id", hash_col])
    )
    return unaffected_docs.union(deduped.drop(hash_col))


def with_offsets(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    first: Sequence[str] = (),
    share: Column | float = 1.0,
) -> DataFrame:
    """Add `output_col`, the cumulative `weight` of the preceding rows in each group (an exclusive prefix sum).

    Rows are ordered by the `first` columns and then pseudo-randomly by a deterministic hash of `id_cols`. They are
    bucketed by that hash, and only the bucket totals are combined, so a group may be of any size. `df` is read twice,
    and the `group_cols` and `first` columns must not contain nulls. Passing each group's `share` of the rows avoids
    unnecessary buckets for small groups.
    """
    row_hash = xxhash64(*id_cols)
    bucketed = df.withColumn(
        _BUCKET,
        pmod(row_hash, ceil(lit(share) * (4 * get_parallelism(df.sparkSession)))),
    )
    bucket_keys = [*group_cols, *first, _BUCKET]

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str | Column]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    totals = bucketed.groupBy(*bucket_keys).agg(F.sum(weight).alias(_PRECEDING_WEIGHT))
    starts = totals.withColumn(
        _PRECEDING_WEIGHT,
        sum_preceding(col(_PRECEDING_WEIGHT), group_cols, [*first, _BUCKET]),
    )
    offset = col(_PRECEDING_WEIGHT) + sum_preceding(
        weight, bucket_keys, [row_hash, *id_cols]
    )
    return bucketed.join(starts, bucket_keys).select(
        *df.columns, offset.alias(output_col)
    )
