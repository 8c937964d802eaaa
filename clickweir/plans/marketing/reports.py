"""Batch reports on app promotion events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    get,
    grouping_id,
    lit,
    product,
    struct,
    unix_micros,
    when,
)

from clickweir.functions.time import (
    DAY,
    HOUR,
    window_last_second,
    period_end,
    seconds_between,
    add_seconds,
)
from clickweir.operators.funnels import compute_funnel
from clickweir.operators.skew import Salting
from clickweir.plans.events import (
    CLICK,
    DOWNLOAD,
    INSTALL,
    UNINSTALL,
    has_behavior,
    drop_nulls,
    is_counted_promotion,
    read_promotions,
)
from clickweir.plans.marketing.rules import ALL_BEHAVIORS, ALL_CHANNELS
from clickweir.sources.sinks import Days, write_by_day

# Indexed by the grouping ID of (channel, behavior): a set bit means that the column is rolled up.
GRAINS = ["channel_behavior", "channel", "behavior", "total"]


def marketing_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Days | None = None,
) -> DataFrame:
    """Count hourly promotion events and users by channel and behaviour, with subtotals, partitioned by UTC day."""
    promotions = read_promotions(spark, data_dir, days=days).filter(
        is_counted_promotion()
    )
    events = promotions.withColumn("window_end", period_end("ts", HOUR))
    grouping_sets = [
        ["window_end", *dimensions]
        for dimensions in (["channel", "behavior"], ["channel"], ["behavior"], [])
    ]
    totals = events.groupingSets(
        grouping_sets, "window_end", "channel", "behavior"
    ).agg(
        grouping_id().alias("level"),
        count("*").alias("cnt"),
        count_distinct("user_id").alias("users"),
    )
    grain = get(lit(GRAINS), col("level").cast("int"))
    rollup = totals.select(
        "window_end",
        grain.alias("grain"),
        when(grain.isin("behavior", "total"), ALL_CHANNELS)
        .otherwise(col("channel"))
        .alias("channel"),
        when(grain.isin("channel", "total"), ALL_BEHAVIORS)
        .otherwise(col("behavior"))
        .alias("behavior"),
        "cnt",
        "users",
    )
    return write_by_day(rollup, output, window_last_second(), days)


def marketing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click, download, install and uninstall funnel, grouped by the channel of each user's first click."""
    stages = {
        "clicked": CLICK,
        "downloaded": DOWNLOAD,
        "installed": INSTALL,
        "uninstalled": UNINSTALL,
    }
    stage_conditions = {
        name: has_behavior(behavior) for name, behavior in stages.items()
    }
    return compute_funnel(
        drop_nulls(read_promotions(spark, data_dir), "user_id"),
        ["user_id"],
        ["ts"],
        stage_conditions,
        by="channel",
    )


def install_attribution(
    spark: SparkSession, data_dir: str, lookback: int = DAY
) -> DataFrame:
    """Attribute each user's first install to their last promotion click in the preceding `lookback` seconds."""
    events = drop_nulls(read_promotions(spark, data_dir), "user_id")
    installs = (
        events.filter(has_behavior(INSTALL))
        .groupBy("user_id")
        .agg(F.min("ts").alias("install_ts"))
    )
    clicks = drop_nulls(events.filter(has_behavior(CLICK)), "channel").select(
        "user_id", "channel", "ts"
    )

    latest_then_lowest_channel = struct(
        -unix_micros("ts"), "channel", col("ts").alias("click_ts")
    )
    attributed_clicks = (
        Salting.of(clicks, ["user_id"])
        .join(clicks.distinct(), installs)
        .filter(
            col("ts").between(add_seconds("install_ts", -lookback), col("install_ts"))
        )
        .groupBy("user_id")
        .agg(F.min(latest_then_lowest_channel).alias("click"))
    )
    return installs.join(attributed_clicks, "user_id", "left").select(
        "user_id", "install_ts", "click.channel", "click.click_ts"
    )


def install_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of first installs per channel, by install age in hours.

    Each install uses its own event's channel (the lowest on a tie) and ends at the user's next uninstall. Installs
    still active at the end of the data are `censored`: they count as at risk only up to their last observed age.
    """
    events = drop_nulls(read_promotions(spark, data_dir), "user_id")
    first_install = F.min(struct("ts", col("channel").isNull(), "channel"))
    installs_by_user = events.filter(has_behavior(INSTALL)).groupBy("user_id")
    installs = installs_by_user.agg(
        first_install.ts.alias("start"), first_install.channel.alias("channel")
    )
    uninstalls = events.filter(has_behavior(UNINSTALL)).select("user_id", "ts")
    next_uninstalls = (
        Salting.of(uninstalls, ["user_id"])
        .join(uninstalls.distinct(), installs)
        .filter(col("ts") >= col("start"))
        .groupBy("user_id")
        .agg(F.min("ts").alias("end"))
    )
    lifetimes = installs.join(next_uninstalls, "user_id", "left").withColumn(
        "last", events.agg(F.max("ts")).scalar()
    )
    age = (
        floor(seconds_between("start", coalesce("end", "last")) / HOUR)
        .cast("int")
        .alias("age_hours")
    )
    counts_by_age = lifetimes.groupBy("channel", age).agg(
        count("*").alias("users"), count("end").alias("uninstalled")
    )

    channel_window = Window.partitionBy("channel")
    return counts_by_age.withColumn(
        "at_risk", F.sum("users").over(channel_window.orderBy(desc("age_hours")))
    ).select(
        "channel",
        "age_hours",
        "at_risk",
        "uninstalled",
        (col("users") - col("uninstalled")).alias("censored"),
        product(1 - col("uninstalled") / col("at_risk"))
        .over(channel_window.orderBy("age_hours"))
        .alias("survival"),
    )
