"""Frequency capping for streams.

Counters are kept in Spark's state store by a standard streaming count. Partial aggregation in each task
prevents skew from hot keys. Each micro-batch contains its events and the updated totals for their keys,
and an event's position is derived by counting back from the total.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
    window,
)

from clickweir.operators.capping import DROP, PASS, WARN, Cap
from clickweir.operators.ordered import with_running_aggregate
from clickweir.session import can_broadcast
from clickweir.streaming.job import StreamJob

RUNNING_TOTAL_COL = "running_total"


def aggregate_cap_totals(events: DataFrame, cap: Cap) -> DataFrame:
    """Return the streaming count of `events` per key and period, with the period start as `ts`.

    Union the result with the events. A watermark on the events' `ts` evicts the counters of expired periods.
    """
    if not cap.period:
        return events.groupBy(*cap.keys).agg(count("*").alias(RUNNING_TOTAL_COL))
    totals = events.groupBy(*cap.keys, window("ts", f"{cap.period} seconds")).agg(
        count("*").alias(RUNNING_TOTAL_COL)
    )
    return totals.select(*cap.keys, col("window.start").alias("ts"), RUNNING_TOTAL_COL)


def apply_cap_to_batch(batch: DataFrame, cap: Cap) -> DataFrame:
    """Return a micro-batch's events with the `Cap.judge` columns, using its `aggregate_cap_totals` rows.

    Events whose counter was already evicted by the watermark have no total and are dropped.
    """
    is_total = col(RUNNING_TOTAL_COL).isNotNull()
    delta = when(is_total, col(RUNNING_TOTAL_COL) + 1).otherwise(-1)
    tagged_df = batch.withColumns(
        {"_period": cap.period_number(), "_is_total": is_total}
    )
    ranked_df = with_running_aggregate(
        tagged_df,
        [*cap.keys, "_period"],
        ["_is_total", "seq"],
        "position",
        F.sum,
        delta,
        reverse=True,
    )
    decisions_df = ranked_df.filter(~is_total & (col("position") > 0)).withColumn(
        "verdict", cap.verdict(col("position"))
    )
    return decisions_df.drop("_is_total", "_period", RUNNING_TOTAL_COL)


def compute_cap_decisions(job: StreamJob, batch: DataFrame, cap: Cap) -> DataFrame:
    """Like `apply_cap_to_batch`, but omit `position` to avoid shuffling the events. Cheap to recompute.

    All events pass for keys within the limit; other keys only need the first capped event as a cutoff.
    The micro-batch is sorted only if there are too many cutoffs to broadcast.
    """
    join_keys = [*cap.keys, "_period"]
    tagged_df = batch.withColumn("_period", cap.period_number())
    is_total = col(RUNNING_TOTAL_COL).isNotNull()
    is_over_limit = col(RUNNING_TOTAL_COL) > cap.limit
    num_over_limit, min_period = (
        tagged_df.filter(is_total)
        .select(count_if(is_over_limit), F.min("_period"))
        .first()
    )
    if not can_broadcast(job.spark, num_over_limit):
        return job.cached(apply_cap_to_batch(batch, cap).drop("position"), eager=True)

    # The watermark evicts whole periods, oldest first.
    events = tagged_df.filter(~is_total & (col("_period") >= min_period)).drop(
        RUNNING_TOTAL_COL
    )
    if not num_over_limit:
        return events.withColumn("verdict", lit(PASS)).drop("_period")

    candidates = events.join(
        broadcast(
            tagged_df.filter(is_over_limit).select(*join_keys, RUNNING_TOTAL_COL)
        ),
        join_keys,
    )
    cutoffs = job.cached(_find_cutoffs(candidates, cap), eager=True)
    verdict = (
        when((col("seq") == col("_cutoff")) & col("_warns"), WARN)
        .when(col("seq") >= col("_cutoff"), DROP)
        .otherwise(PASS)
    )
    joined_df = events.join(broadcast(cutoffs), join_keys, "left")
    return joined_df.select(
        *batch.drop(RUNNING_TOTAL_COL).columns, verdict.alias("verdict")
    )


def _find_cutoffs(candidates: DataFrame, cap: Cap) -> DataFrame:
    """Return the micro-batch's first capped `seq` per over-limit key and period, and whether it triggers a warning."""
    period = cap.period_number().alias("_period")
    prior_counts = candidates.groupBy(*cap.keys, "_period").agg(
        (F.max(RUNNING_TOTAL_COL) - count("*")).alias("earlier")
    )
    remaining_quota = cap.limit - col("earlier")
    return (
        cap.leading(candidates, cap.limit + 1)
        .select(*cap.keys, period, "seq", "position")
        .join(prior_counts, [*cap.keys, "_period"])
        .filter(col("position") == greatest(remaining_quota, lit(0)) + 1)
        .select(
            *cap.keys,
            "_period",
            col("seq").alias("_cutoff"),
            (remaining_quota >= 0).alias("_warns"),
        )
    )
