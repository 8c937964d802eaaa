"""Batch reports on the ad click archive. `limit` is always the maximum clicks per user, ad and UTC day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    grouping,
    lit,
    when,
)

from clickweir.functions.time import HOUR, window_last_second, period_end, utc_day
from clickweir.operators.capping import PASS, WARN
from clickweir.operators.ranking import top_n
from clickweir.plans.events import DAILY_CLICK_LIMIT, click_cap, drop_nulls, read_clicks
from clickweir.session import new_shared_path
from clickweir.sources.sinks import Days, write_by_day
from clickweir.sources.tables import read_table

CANDIDATE_LIMITS = (5, 10, 20, 50, 100, 200, 500)


def ad_click_verdicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Days | None = None,
    limit: int = DAILY_CLICK_LIMIT,
) -> DataFrame:
    """Number every click and tag it as passed, warned or dropped.

    Writes three tables partitioned by UTC day: all `verdicts` for audit, the `passed` clicks for billing, and
    the `warnings`.
    """
    output = output or new_shared_path(spark, "verdicts")
    ad_clicks = read_clicks(spark, data_dir, days=days).select(
        "seq", "user_id", "ad_id", "ts"
    )
    decisions = (
        click_cap(limit).judge(ad_clicks).withColumnRenamed("position", "click_no")
    )
    verdicts = write_by_day(decisions, f"{output}/verdicts", col("ts"), days)
    for table, verdict in (("passed", PASS), ("warnings", WARN)):
        filtered_clicks = verdicts.filter(col("verdict") == verdict).drop("verdict")
        write_by_day(
            filtered_clicks, f"{output}/{table}", col("ts"), days, regroup=False
        )
    return verdicts


def ad_cap_effect_by_province(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Days | None = None,
    limit: int = DAILY_CLICK_LIMIT,
) -> DataFrame:
    """Write hourly counts of passed clicks, dropped clicks and capped users per province, partitioned by UTC day."""
    passes_cap = col("verdict") == PASS
    hourly_counts = (
        click_cap(limit)
        .judge(read_clicks(spark, data_dir, days=days).drop("city"))
        .groupBy(period_end("ts", HOUR).alias("window_end"), "province")
        .agg(
            count_if(passes_cap).alias("passed"),
            count_if(~passes_cap).alias("dropped"),
            count_distinct(when(~passes_cap, col("user_id"))).alias("capped_users"),
        )
    )
    return write_by_day(hourly_counts, output, window_last_second(), days)


def count_daily_clicks(ad_clicks: DataFrame) -> DataFrame:
    """Count `clicks` per user, ad and `event_day`."""
    return ad_clicks.groupBy("user_id", "ad_id", utc_day("ts").alias("event_day")).agg(
        count("*").alias("clicks")
    )


def count_daily_dropped_clicks(
    ad_clicks: DataFrame, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Return `count_daily_clicks` with a `dropped` column counting the clicks over the cap."""
    return count_daily_clicks(ad_clicks).withColumn(
        "dropped", greatest(col("clicks") - limit, lit(0))
    )


def ad_lifetime_cap(
    spark: SparkSession, data_dir: str, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Compare the daily cap with one that never resets, as happens in a fast replay under the processing-time cap."""
    ad_clicks = read_clicks(spark, data_dir).select("seq", "user_id", "ad_id", "ts")
    totals = (
        count_daily_dropped_clicks(ad_clicks, limit)
        .groupBy("user_id", "ad_id")
        .agg(
            F.sum("clicks").alias("total_clicks"),
            F.sum("dropped").alias("dropped_with_reset"),
        )
        .filter(col("total_clicks") > limit)
    )
    return totals.join(
        click_cap(limit, period=0).warnings(ad_clicks), ["user_id", "ad_id"]
    ).select(
        "user_id",
        "ad_id",
        "total_clicks",
        col("seq").alias("warn_seq"),
        col("ts").alias("warn_ts"),
        (col("total_clicks") - limit).alias("dropped"),
        "dropped_with_reset",
    )


def ad_cap_limit_sweep(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = CANDIDATE_LIMITS
) -> DataFrame:
    """Report the dropped clicks and capped users for each of the candidate daily `limits`, to help tune the cap.

    `capped_fraud` and `capped_honest` count capped users by review label, excluding unreviewed and
    held-out users. A limit that drops nothing gets a row of zeros.
    """
    limit_col = col("click_limit")
    exploded_limits = explode(lit(sorted(set(limits))))
    capped_users = (
        count_daily_clicks(read_clicks(spark, data_dir))
        .withColumn("click_limit", exploded_limits)
        .filter(col("clicks") > limit_col)
        .groupBy("click_limit", "user_id")
        .agg(
            count("*").alias("warnings"),
            F.sum(col("clicks") - limit_col).alias("dropped"),
        )
    )
    reviews = read_table(spark, data_dir, "ad_user_reviews").filter(~col("held_out"))
    return (
        capped_users.join(reviews, "user_id", "left")
        .unionByName(
            spark.range(1).select(exploded_limits.alias("click_limit")),
            allowMissingColumns=True,
        )
        .groupBy("click_limit")
        .agg(
            F.sum("dropped").alias("dropped_clicks"),
            F.sum("warnings").alias("warnings"),
            count("user_id").alias("capped_users"),
            count_if("is_fraud").alias("capped_fraud"),
            count_if(~col("is_fraud")).alias("capped_honest"),
        )
        .fillna(0)
    )


def top_ads_per_province(
    spark: SparkSession, data_dir: str, limit: int = DAILY_CLICK_LIMIT, top: int = 3
) -> DataFrame:
    """Return the most clicked ads per province and day, after applying the cap."""
    counts = (
        drop_nulls(click_cap(limit).passing(read_clicks(spark, data_dir)), "province")
        .groupBy(utc_day("ts").alias("event_day"), "province", "ad_id")
        .agg(count("*").alias("cnt"), count_distinct("user_id").alias("users"))
    )
    ranked = top_n(counts, ["event_day", "province"], [desc("cnt"), "ad_id"], top)
    return ranked.select("event_day", "province", "rank", "ad_id", "cnt", "users")


def ad_geo_rollup(
    spark: SparkSession, data_dir: str, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Roll up daily clicks and distinct users by city, by province and overall, after applying the cap."""
    passed_clicks = (
        click_cap(limit)
        .passing(read_clicks(spark, data_dir))
        .withColumn("event_day", utc_day("ts"))
    )
    grouping_sets = [
        ["event_day", "province", "city"],
        ["event_day", "province"],
        ["event_day"],
    ]
    grain = (
        when(grouping("province") == 1, "total")
        .when(grouping("city") == 1, "province")
        .otherwise("city")
    )
    return (
        passed_clicks.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.alias("grain"),
            count("*").alias("cnt"),
            count_distinct("user_id").alias("users"),
        )
        .select("event_day", "grain", "province", "city", "cnt", "users")
    )
