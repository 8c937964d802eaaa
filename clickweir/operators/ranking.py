"""Top-N per group, and rankings rendered as text."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    row_number,
    sort_array,
    struct,
)

from clickweir.functions.time import format_utc_timestamp


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep each group's first `n` rows by `order_by` and add a 1-based `rank`.

    Spark applies the limit on both sides of the shuffle (for `n` up to 1,000 by default), so a large
    group shuffles at most `n` rows from each task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


@dataclass(frozen=True)
class LeaderboardFormat:
    """`printf` templates for a leaderboard. `header` takes the timestamp; `line` takes rank, key and count."""

    header: str
    line: str
    footer: str


def leaderboards(ranked: DataFrame, key: str, style: LeaderboardFormat) -> DataFrame:
    """Render a top-N ranking as one multi-line `board` string per `window_end`."""
    line = format_string(style.line, "rank", key, "cnt")
    sorted_lines = sort_array(collect_list(struct("rank", line.alias("text"))))
    header = format_string(style.header, format_utc_timestamp("window_end"))
    board = concat_ws("\n", header, sorted_lines["text"], lit(style.footer))
    return ranked.groupBy("window_end").agg(board.alias("board"))
