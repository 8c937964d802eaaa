"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

At most two pieces longer than a third of a sequence fit together, so these are paired first by greedy matching.
Shorter pieces are then placed by best-fit decreasing. Pieces of equal length are interchangeable, so both steps are
planned for the whole corpus at once from the length histogram, whose size depends only on the capacity. Spark then
ranks the pieces of each length and joins them to the plan to get their positions.
"""

import json
from bisect import bisect_left, bisect_right, insort
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from clickweir.llm.bpe import ID_BYTES, CompiledCodec, id_count
from clickweir.llm.frames import with_offsets
from clickweir.llm.vocabulary import Vocabulary
from clickweir.session import materialize, can_broadcast

DEFAULT_SEQUENCE_LENGTH = 2_048


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append a separator, and split the result into pieces that fit in a sequence.

    Returns `(doc_id, piece, start, length, ids)`. Only documents longer than `capacity` are split: the first piece
    holds the remainder and the others are full. A null or empty text yields just the separator. Duplicate rows and
    null ids are processed like any other row. Other columns are ignored.
    """
    encoded = CompiledCodec.where_exact(Vocabulary.load(tokenizer_path)).with_ids(
        docs.select("doc_id", "text")
    )
    with_sep = encoded.select(
        "doc_id",
        concat("ids", lit(separator_id.to_bytes(ID_BYTES, "little"))).alias("ids"),
    )
    last_piece = ((id_count("ids") - 1) / capacity).cast("int")

    def build_piece(piece):
        end = id_count("ids") - (last_piece - piece).cast("long") * capacity
        start = greatest(end - capacity, lit(0))
        ids = col("ids").substr(
            (start * ID_BYTES + 1).cast("int"), ((end - start) * ID_BYTES).cast("int")
        )
        return struct(
            piece.alias("piece"),
            start.alias("start"),
            (end - start).alias("length"),
            ids.alias("ids"),
        )

    return with_sep.select(
        "doc_id", inline(transform(sequence(lit(0), last_piece), build_piece))
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add `sequence_id` and `offset`, both zero-based and without gaps, to `pieces` `(doc_id, piece, length)`.

    Pieces of equal length are ordered by a hash of `doc_id` and `piece`. Duplicate rows and rows with null ids each get
    their own position. Raises `ValueError` if a length is null or not between 1 and `capacity`. Other columns are
    passed through, so drop `ids` first if only the positions are needed. Existing `sequence_id` and `offset` columns
    are replaced.
    """
    spark = pieces.sparkSession
    row = struct("*").alias("row")
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select("doc_id", "piece", "length", row),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long"
        )

    placements = plan_packing(histogram, capacity)
    plan = spark.createDataFrame(
        placements, ", ".join(f"{name} long" for name in Placement._fields)
    )
    plan = broadcast(plan) if can_broadcast(spark, len(placements)) else plan
    counts = from_json(
        lit(json.dumps([histogram.get(n, 0) for n in range(capacity + 1)])),
        "array<long>",
    )
    share = counts[col("length").cast("int")] / sum(histogram.values())
    ranked = with_offsets(
        materialized, "rank", lit(1), ["length"], ["doc_id", "piece"], share=share
    )
    joined = ranked.join(plan, "length").withColumn(
        "nth", col("rank") - col("first_rank")
    )
    return joined.filter(
        (col("nth") >= 0) & (col("nth") < col("sequences") * col("each"))
    ).select(
        "row.*",
        (col("first_sequence") + expr("nth div each")).alias("sequence_id"),
        (col("offset") + col("nth") % col("each") * col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one `(sequence_id, ids, doc_ids, offsets)` row per sequence.

    The pieces must still have their `ids` column. Each aggregation group holds a single sequence.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class Placement(NamedTuple):
    """An assignment of pieces of one `length`, starting at `first_rank`, to a run of consecutive `sequences`.

    Every sequence in the run receives `each` pieces, starting at `offset`.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    """Sequences with consecutive ids and the same remaining capacity (`gap`)."""

    gap: int
    first: int
    sequences: int


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Plan the placement of `histogram[length]` pieces of each length.

    Returns O(capacity log capacity) placements, regardless of the counts.
    """
    plan = _PackingPlan(histogram, capacity)
    plan.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        plan.fit_small(length)
    return plan.placements


class _PackingPlan:
    def __init__(self, histogram: dict[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._left = dict(histogram)
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def match_large(self, lengths: list[int]) -> None:
        """Greedily pair the longest remaining piece with the longest one that fits in the same sequence, if any."""
        while lengths:
            longest = lengths.pop()
            if 2 * longest <= self._capacity and self._left[longest] >= 2:
                self._shelve(
                    self._put(self._open(self._left[longest] // 2), longest, each=2)
                )
            while self._left[longest]:
                num_candidates = bisect_right(lengths, self._capacity - longest)
                pair = [longest, *lengths[max(num_candidates - 1, 0) : num_candidates]]
                run = self._open(min(self._left[length] for length in pair))
                for length in pair:
                    run = self._put(run, length, each=1)
                self._shelve(run)
                if num_candidates and not self._left[lengths[num_candidates - 1]]:
                    del lengths[num_candidates - 1]

    def fit_small(self, length: int) -> None:
        """Place all pieces of `length` by best fit.

        The best-fitting gap remains the best fit while it can hold another piece, so it is filled in one step.
        """
        while remaining := self._left[length]:
            best_fit_index = bisect_left(self._runs, (length,))
            run = (
                self._runs.pop(best_fit_index)
                if best_fit_index < len(self._runs)
                else None
            )
            pieces_per_sequence = min(
                (run.gap if run else self._capacity) // length, remaining
            )
            num_sequences = remaining // pieces_per_sequence
            run = run or self._open(num_sequences)
            if num_sequences < run.sequences:
                self._shelve(
                    _SequenceRun(
                        run.gap,
                        run.first + num_sequences,
                        run.sequences - num_sequences,
                    )
                )
                run = run._replace(sequences=num_sequences)
            self._shelve(self._put(run, length, pieces_per_sequence))

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _put(self, run: _SequenceRun, length: int, each: int) -> _SequenceRun:
        first_rank = self._histogram[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                first_rank,
                run.first,
                run.sequences,
                each,
                self._capacity - run.gap,
            )
        )
        self._left[length] -= run.sequences * each
        return run._replace(gap=run.gap - each * length)

    def _shelve(self, run: _SequenceRun) -> None:
        if run.gap:
            insort(self._runs, run)
