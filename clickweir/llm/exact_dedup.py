"""Exact deduplication by a tree merge of sorted digest runs, using only built-in DataFrame functions.

Each input partition is a leaf that sorts its digests into runs. The runs are then merged up a binomial tree: at each
step, a partition's ancestor is found by clearing the next few bits of its id, and the ancestor merges the runs it
receives and keeps one entry per text. Runs are range-partitioned by digest, so the root has the same parallelism as the
leaves and every run fits in a task. From the first step on, a text has one entry per run, whatever its duplicate count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    replace,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from clickweir.llm.frames import (
    filter_documents_by_listing,
    apply_dedup_verdicts,
    text_hash,
    text_or_empty,
)
from clickweir.llm.words import WHITE_SPACE
from clickweir.operators.skew import Salting
from clickweir.session import materialize, get_parallelism

# Entries are sorted by `digest`. Equal digests are merged only if `witness`, an independent hash, also matches.
_DEDUP_KEYS = ["digest", "witness"]
_RANGE_BYTES = 5


class DigestCollision(RuntimeError):
    """Raised when different texts have the same `digest` and `witness` hashes."""


def exact_duplicates(
    docs: DataFrame,
    levels_per_step: int = 3,
    run_entries: int = 4_096,
    compare_texts: bool = True,
) -> DataFrame:
    """Group the `docs` whose full texts are identical after removing ASCII whitespace.

    Returns `(doc_id, keep_id, group_size, kept, digest, text_hash)` for every row; `digest` is the SHA-256 of the
    stripped text. Each group keeps the document whose original text has the most characters, with ties broken by the
    smallest id.

    Each step covers `levels_per_step` tree levels, so it merges `2 ** levels_per_step` runs of about `run_entries`
    entries. With `compare_texts`, an extra scan compares the texts within each group byte for byte.

    Null, empty and blank texts form one group. Null ids rank last in ties. Duplicate rows are each counted and get the
    same result. Other columns are ignored.
    """
    stripped = docs.select(
        "doc_id", text_or_empty().alias("text"), _strip_whitespace().alias("stripped")
    )
    hashed = stripped.select(
        "doc_id",
        *_fingerprints(),
        text_hash().alias("text_hash"),
        length("text").alias("chars"),
        spark_partition_id().alias("owner"),
    )
    members = materialize(hashed, "digests")
    row_count, max_partition_id = members.agg(count("*"), F.max("owner")).first()
    runs = _build_leaf_runs(
        members,
        ranges=max(4 * get_parallelism(docs.sparkSession), row_count // run_entries),
    )
    for level in range(0, (max_partition_id or 1).bit_length(), levels_per_step):
        runs = _merge_runs(runs, level + levels_per_step, fan_in=1 << levels_per_step)
    groups = runs.select(inline("run")).select(
        *_DEDUP_KEYS, col("keeper.doc_id").alias("keep_id"), "group_size"
    )
    dup_groups = materialize(groups.filter(col("group_size") > 1), "duplicate-groups")

    keep_id = when(col("group_size").isNull(), col("doc_id")).otherwise(col("keep_id"))
    salting = Salting.of(members, _DEDUP_KEYS)
    if compare_texts:
        _require_equal_texts(
            docs,
            materialize(
                salting.join(members, dup_groups).select("doc_id", "text_hash"),
                "copies",
            ),
        )
    return salting.join(members, dup_groups, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the kept document of each `exact_duplicates` group, with all columns. Duplicate rows are kept once."""
    return apply_dedup_verdicts(docs, exact_duplicates(docs))


def _strip_whitespace() -> Column:
    text = text_or_empty()
    for char in WHITE_SPACE.decode():
        text = replace(text, lit(char))
    return text


def _fingerprints() -> list[Column]:
    return [
        unhex(sha2("stripped", 256)).alias("digest"),
        xxhash64("stripped").alias("witness"),
    ]


def _build_leaf_runs(members: DataFrame, ranges: int) -> DataFrame:
    """Return `(owner, range, run)`: a sorted run of distinct text entries for each partition and digest range."""
    rank = struct(
        (-col("chars")).alias("shortness"),
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
    )
    entries = members.groupBy("owner", *_DEDUP_KEYS).agg(
        F.min(rank).alias("keeper"), count("*").alias("group_size")
    )
    digest_prefix = conv(F.hex(substring("digest", 1, _RANGE_BYTES)), 16, 10).cast(
        "long"
    )
    digest_range = floor(digest_prefix / (1 << 8 * _RANGE_BYTES) * ranges).alias(
        "range"
    )
    entry = struct(*_DEDUP_KEYS, "keeper", "group_size")
    return entries.groupBy("owner", digest_range).agg(
        sort_array(collect_list(entry)).alias("run")
    )


def _merge_runs(runs: DataFrame, cleared_bits: int, fan_in: int) -> DataFrame:
    """Merge up to `fan_in` runs per ancestor and digest range, keeping the top-ranked entry for each text."""
    ancestor = shiftleft(shiftright("owner", cleared_bits), cleared_bits).alias("owner")
    # `sort_array` uses a merge sort that detects presorted runs, so it only has to merge them.
    merged = runs.groupBy(ancestor, "range").agg(
        sort_array(flatten(collect_list("run"))).alias("merged")
    )

    def keys_match(left: Column, right: Column) -> Column:
        return left.digest.eqNullSafe(right.digest) & left.witness.eqNullSafe(
            right.witness
        )

    def merge_duplicates(entry: Column, index: Column) -> Column:
        """Return a text's first entry with the total group size, and null for its other entries.

        Entries for the same text are adjacent, top-ranked first, and each run contributes at most one.
        """
        duplicates = F.filter(
            F.slice("merged", index + 1, fan_in), lambda other: keys_match(entry, other)
        )
        group_size = aggregate(
            duplicates, lit(0).cast("long"), lambda acc, x: acc + x.group_size
        )
        return when(
            ~keys_match(entry, get("merged", index - 1)),
            entry.withField("group_size", group_size),
        )

    return merged.select(
        "owner",
        "range",
        array_compact(transform("merged", merge_duplicates)).alias("run"),
    )


def _require_equal_texts(docs: DataFrame, duplicates: DataFrame) -> None:
    """Raise `DigestCollision` if a duplicate group contains different stripped texts.

    Equal texts are deduplicated before the shuffle, so each task shuffles only one per group.
    """
    variants = (
        filter_documents_by_listing(docs, duplicates)
        .select(_strip_whitespace().alias("stripped"))
        .distinct()
    )
    if (
        not variants.groupBy(*_fingerprints())
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        raise DigestCollision("two different texts have the same digest and witness")
