"""Batch reports over the archived access log."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_seconds,
)

from clickweir.functions.text import is_content_page, strip_query_and_fragment
from clickweir.functions.time import (
    HOUR,
    MINUTE,
    window_last_second,
    period_end,
    period_index,
    add_seconds,
    utc_day,
)
from clickweir.operators.lateness import with_max_prior_event_time
from clickweir.operators.ranking import leaderboards, top_n
from clickweir.operators.windows import SlidingWindows, event_spans, sliding_top_n
from clickweir.plans.events import read_requests
from clickweir.plans.web.rules import (
    LEADERBOARD_STYLE,
    DISORDER,
    LATENESS,
    SIZE,
    SLIDE,
    TOP,
)
from clickweir.sources.sinks import Days, write_leaderboards, write_by_day

CANDIDATE_LATENESS = (0, 15, 30, MINUTE, 5 * MINUTE, 30 * MINUTE, 2 * HOUR)

# The error of a frequent-items sketch with m entries over n rows is bounded by this factor times n / m.
SKETCH_ERROR_FACTOR = 3.5


def top_urls(
    requests: DataFrame,
    windows: SlidingWindows = SlidingWindows(SIZE, SLIDE),
    top: int = TOP,
) -> DataFrame:
    """Return the `top` most requested URLs per window. Requires `url` and `ts` columns."""
    return sliding_top_n(event_spans(requests, ["url"], windows), "url", windows, top)


def top_urls_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Days | None = None,
    size: int = SIZE,
    slide: int = SLIDE,
    top: int = TOP,
) -> DataFrame:
    """Backfill URL rankings into a table partitioned by UTC day, including requests too late for the stream."""
    requests = read_requests(spark, data_dir, "url", days=days, lead_in=size)
    return write_by_day(
        top_urls(requests, SlidingWindows(size, slide), top),
        output,
        window_last_second(),
        days,
    )


def top_urls_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = SIZE,
    slide: int = SLIDE,
    top: int = TOP,
) -> DataFrame:
    """Render each window's most requested URLs as a leaderboard and write the results as text."""
    ranking = top_urls(
        read_requests(spark, data_dir, "url"), SlidingWindows(size, slide), top
    )
    return write_leaderboards(leaderboards(ranking, "url", LEADERBOARD_STYLE), output)


def late_request_audit(
    spark: SparkSession,
    data_dir: str,
    size: int = SIZE,
    slide: int = SLIDE,
    disorder: int = DISORDER,
    lateness: int = LATENESS,
) -> DataFrame:
    """For each late request, count the windows where it was on time, caused a late update, or was dropped."""
    windows = SlidingWindows(size, slide)
    num_closed = _count_expired_windows(windows, disorder)
    num_lost = _count_expired_windows(windows, disorder + lateness)
    requests = with_max_prior_event_time(
        read_requests(spark, data_dir, "url").select("seq", "url", "ts")
    )
    return requests.filter(num_closed > 0).withColumns(
        {
            "on_time_windows": windows.overlap - num_closed,
            "revised_windows": num_closed - num_lost,
            "lost_windows": num_lost,
        }
    )


def url_lateness_sweep(
    spark: SparkSession,
    data_dir: str,
    bounds: Sequence[int] = CANDIDATE_LATENESS,
    size: int = SIZE,
    slide: int = SLIDE,
    disorder: int = DISORDER,
) -> DataFrame:
    """Measure data loss in the URL ranking for each candidate in `bounds`, to help tune allowed lateness.

    For each bound, report the requests dropped from some of their windows, those dropped from all of them,
    and the fraction of (request, window) pairs dropped.
    """
    windows = SlidingWindows(size, slide)
    requests = with_max_prior_event_time(
        read_requests(spark, data_dir, "url").select("seq", "ts")
    )
    losses_per_bound = [
        struct(
            lit(bound).alias("lateness_s"),
            _count_expired_windows(windows, disorder + bound).alias("lost"),
        )
        for bound in sorted(set(bounds))
    ]
    return (
        requests.select(inline(array(*losses_per_bound)))
        .groupBy("lateness_s")
        .agg(
            count("*").alias("requests"),
            count_if(col("lost").between(1, windows.overlap - 1)).alias("partly_lost"),
            count_if(col("lost") == windows.overlap).alias("wholly_lost"),
            (F.sum("lost") / (count("*") * windows.overlap)).alias("lost_share"),
        )
    )


def filter_page_requests(requests: DataFrame) -> DataFrame:
    """Filter to content page requests, replacing `url` with `page` (the URL without its query or fragment)."""
    return (
        requests.withColumn("page", strip_query_and_fragment("url"))
        .filter(is_content_page(col("page")))
        .drop("url")
    )


def top_pages(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return each day's most requested pages with distinct IP counts, ignoring static files and query strings."""
    counts = (
        filter_page_requests(read_requests(spark, data_dir, "url"))
        .groupBy(utc_day("ts").alias("event_day"), "page")
        .agg(count("*").alias("requests"), count_distinct("ip").alias("ips"))
    )
    ranked = top_n(counts, ["event_day"], [desc("requests"), "page"], top)
    return ranked.select("event_day", "rank", "page", "requests", "ips")


def url_traffic_spikes(
    spark: SparkSession,
    data_dir: str,
    size: int = 10 * MINUTE,
    baseline: int = HOUR,
    factor: int = 5,
    at_least: int = 20,
) -> DataFrame:
    """Find windows where a URL reaches `at_least` requests and `factor` times its trailing `baseline` rate."""
    counts = (
        read_requests(spark, data_dir, "url")
        .groupBy(period_end("ts", size).alias("window_end"), "url")
        .agg(count("*").alias("cnt"))
    )
    baseline_window = (
        Window.partitionBy("url")
        .orderBy(unix_seconds("window_end"))
        .rangeBetween(-baseline, -size)
    )
    with_baseline = counts.withColumn(
        "prev_hour_cnt", coalesce(F.sum("cnt").over(baseline_window), lit(0))
    )
    is_spike = col("cnt") * baseline >= col("prev_hour_cnt") * (factor * size)
    return with_baseline.filter((col("cnt") >= at_least) & is_spike)


def ip_rate_offenders(
    spark: SparkSession, data_dir: str, limit: int = 60, span: int = MINUTE
) -> DataFrame:
    """Detect scrapers by counting, per IP and day, the requests over a rate limit of `limit` per `span` seconds.

    Each request increments its IP's load and decrements it `span` seconds later, so the load is a running sum.
    The sum is partitioned into buckets of `span` seconds, each seeded with the carryover from the previous one.
    """
    bucket = period_index("ts", span)

    def build_delta(
        target_bucket: Column, ts: Column, amount: Column, arrivals: Column
    ) -> Column:
        return struct(
            target_bucket.alias("block"),
            ts.alias("ts"),
            amount.alias("change"),
            arrivals.alias("arrivals"),
        )

    counts = (
        read_requests(spark, data_dir, "ip")
        .groupBy("ip", "ts")
        .agg(count("*").alias("n"))
    )
    n, zero = col("n"), lit(0).cast("bigint")
    deltas = array(
        build_delta(bucket, col("ts"), n, n),
        build_delta(bucket + 1, col("ts"), n, zero),
        build_delta(bucket + 1, add_seconds("ts", span), -n, zero),
    )
    load = F.sum("change").over(Window.partitionBy("ip", "block").orderBy("ts"))
    return (
        counts.select("ip", inline(deltas))
        .withColumn("load", load)
        .filter((col("arrivals") > 0) & (col("load") > limit))
        .groupBy("ip", utc_day("ts").alias("event_day"))
        .agg(
            F.sum("arrivals").alias("over_requests"),
            F.min("ts").alias("first_over_ts"),
            F.max("load").alias("peak_load"),
        )
    )


def approx_heavy_urls(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: URLs with at least `share` of a day's requests. Memory is independent of URL cardinality.

    Each task keeps one frequent-items sketch per day, with error bounded by a tenth of `share`. Every URL that
    meets the threshold is therefore reported, and none below half of it.
    """
    min_reported_share = 0.75 * share
    max_items_tracked = math.ceil(SKETCH_ERROR_FACTOR * 10 / share)
    top_k = call_function(
        "approx_top_k", col("url"), lit(math.ceil(2 / share)), lit(max_items_tracked)
    )
    return (
        read_requests(spark, data_dir, "url")
        .groupBy(utc_day("ts").alias("event_day"))
        .agg(top_k.alias("heaviest"), count("*").alias("day_requests"))
        .select("event_day", inline("heaviest"), "day_requests")
        .withColumnsRenamed({"item": "url", "count": "cnt_estimate"})
        .filter(col("cnt_estimate") >= col("day_requests") * min_reported_share)
    )


def _count_expired_windows(windows: SlidingWindows, grace_seconds: int) -> Column:
    """Count a request's windows that ended at least `grace_seconds` before its `newest_ts`."""
    num_expired = windows.first_open("newest_ts", grace_seconds) - windows.first("ts")
    return least(greatest(num_expired, lit(0)), lit(windows.overlap)).cast("int")
