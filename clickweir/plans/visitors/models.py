"""Models of visitor behaviour: purchase propensity, visitor segmentation and traffic forecasting."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    log1p,
    percentile,
    timestamp_seconds,
    try_divide,
    unix_date,
    unix_seconds,
    when,
)

from clickweir.functions.time import (
    HOUR,
    hour_of_day,
    start_of_day,
    period_index,
    utc_day,
)
from clickweir.operators.learning import evaluate_scores, train_scorer, with_score
from clickweir.plans.events import (
    BUY,
    CART,
    DEFAULT_CUTOFF,
    FAVOURITE,
    VIEW,
    has_behavior,
    drop_nulls,
    read_views,
)
from clickweir.session import new_shared_path, materialize
from clickweir.sources.tables import read_table

ACTIONS = {"views": VIEW, "carts": CART, "favs": FAVOURITE, "buys": BUY}

_LOG_SCALED_COLUMNS = (*ACTIONS, "days", "last_day", "idle_hours")
PURCHASE_FEATURES = [
    *(f"log_{name}" for name in _LOG_SCALED_COLUMNS),
    "buy_rate",
    "cart_rate",
]

# Smoothing term added to the rate denominators, so users with few views do not get inflated rates.
PRIOR_VIEWS = 20


def build_action_count_aggs() -> list[Column]:
    """Return one count aggregate for each of `ACTIONS`."""
    return [
        count_if(has_behavior(behavior)).alias(name)
        for name, behavior in ACTIONS.items()
    ]


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Return the counts of `ACTIONS`, total `actions` and latest event timestamp per user and UTC day."""
    by_user_day = events.groupBy("user_id", utc_day("ts").alias("event_day"))
    return by_user_day.agg(
        *build_action_count_aggs(),
        count("*").alias("actions"),
        F.max("ts").alias("last_ts"),
    )


def build_purchase_examples(
    daily_activity: DataFrame, label_days: Sequence[date]
) -> DataFrame:
    """Build one example per label day and previously active user from the output of `aggregate_daily_activity`.

    `PURCHASE_FEATURES` and `past_buys` use only data from before `day`; `label` indicates a purchase on that day.
    """
    label_day = col("day")
    event_day = col("event_day")

    def get_historical_value(column: str) -> Column:
        return when(event_day < label_day, col(column))

    histories = (
        daily_activity.withColumn("day", explode(lit(list(label_days))))
        .filter(event_day <= label_day)
        .groupBy("user_id", "day")
        .agg(
            *[F.sum(get_historical_value(name)).alias(name) for name in ACTIONS],
            count(get_historical_value("actions")).alias("days"),
            F.sum(
                when(event_day == date_sub(label_day, 1), col("actions")).otherwise(0)
            ).alias("last_day"),
            (
                unix_date(label_day) * 24
                - unix_seconds(F.max(get_historical_value("last_ts"))) / HOUR
            ).alias("idle_hours"),
            bool_or((event_day == label_day) & (col("buys") > 0)).alias("label"),
        )
    )
    smoothed_views = col("views") + PRIOR_VIEWS
    return histories.filter(col("days") > 0).select(
        "user_id",
        "day",
        "label",
        col("buys").alias("past_buys"),
        *[log1p(name).alias(f"log_{name}") for name in _LOG_SCALED_COLUMNS],
        (col("buys") / smoothed_views).alias("buy_rate"),
        (col("carts") / smoothed_views).alias("cart_rate"),
    )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    training_days: int = 2,
) -> DataFrame:
    """Score each user's propensity to purchase on the `cutoff` date, using only earlier activity.

    The model is trained on equivalent examples for the preceding `training_days` days. `output` must be a new
    directory; it receives the `model`, the `scores` and `quality` metrics evaluated against that date's purchases.
    """
    output = output or new_shared_path(spark, "propensity")
    daily_activity = aggregate_daily_activity(
        drop_nulls(read_table(spark, data_dir, "behavior_log"), "user_id", "ts")
    )
    label_days = [
        cutoff - timedelta(days=offset) for offset in range(training_days + 1)
    ]
    examples = materialize(
        build_purchase_examples(daily_activity, label_days), "examples"
    )

    train_scorer(
        examples.filter(col("day") < cutoff), PURCHASE_FEATURES, f"{output}/model"
    )
    scored = with_score(examples.filter(col("day") == cutoff), f"{output}/model")
    scored.select("user_id", "past_buys", "score").write.parquet(f"{output}/scores")
    evaluate_scores(scored).write.json(f"{output}/quality")
    return spark.read.parquet(f"{output}/scores")


def visitor_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = 4,
    attempts: int = 2,
) -> DataFrame:
    """Group users into `segments` clusters with k-means on log-scaled view, cart, favourite and purchase counts.

    Users with identical counts are clustered as one weighted point, and the best of `attempts` random initialisations
    is kept. Each segment's size and feature means are written to `output`, which must be a new directory.
    """
    events = drop_nulls(read_table(spark, data_dir, "behavior_log"), "user_id")
    users = materialize(
        events.groupBy("user_id").agg(*build_action_count_aggs()), "users"
    )
    features = array_to_vector(array(*[log1p(name) for name in ACTIONS])).alias(
        "features"
    )

    weighted_points = (
        users.groupBy(*ACTIONS).count().select(features, "count").persist()
    )
    try:
        if weighted_points.count() < 2:
            segmented = users.withColumn("segment", lit(0))
        else:
            kmeans = KMeans(k=segments, weightCol="count", predictionCol="segment")
            models = [
                kmeans.fit(weighted_points, {kmeans.seed: seed})
                for seed in range(attempts)
            ]
            best_model = min(models, key=lambda model: model.summary.trainingCost)
            segmented = best_model.transform(users.select("*", features)).drop(
                "features"
            )
    finally:
        weighted_points.unpersist()

    feature_means = [avg(log1p(name)).alias(f"mean_log_{name}") for name in ACTIONS]
    summaries = segmented.groupBy("segment").agg(
        count("*").alias("users"), *feature_means
    )
    summaries.write.parquet(output or new_shared_path(spark, "segments"))
    return segmented


def page_view_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    half_weight_days: float = 14.0,
) -> DataFrame:
    """Forecast hourly page views for the `cutoff` date from all earlier days, and return them with the actuals.

    The forecast is a level multiplied by a daily seasonal profile. The level is the median daily total, weighted by
    views to make it robust to outages and outlier events. The profile is the share of views in each hour of day.
    Both use time decay: a view's weight is halved at `half_weight_days` old and keeps falling, but never reaches zero.
    """
    recency_weight = 1 / (
        1 + (datediff(lit(cutoff), utc_day("start")) / half_weight_days) ** 2
    )
    hourly = (
        read_views(spark, data_dir)
        .filter(col("ts") < start_of_day(cutoff + timedelta(days=1)))
        .groupBy(timestamp_seconds(period_index("ts", HOUR) * HOUR).alias("start"))
        .agg(count("*").alias("pv"))
        .withColumn("weight", col("pv") * recency_weight)
    )
    is_historical = col("start") < start_of_day(cutoff)
    by_day = hourly.filter(is_historical).groupBy(utc_day("start"))
    daily_totals = by_day.agg(F.sum("pv").alias("pv"), F.sum("weight").alias("weight"))
    level = percentile("pv", 0.5, frequency=ceil("weight"))
    scale_factor = daily_totals.select(try_divide(level, F.sum("weight"))).scalar()

    by_hour_of_day = hourly.groupBy(hour_of_day("start").alias("hour")).agg(
        F.sum(when(is_historical, col("weight"))).alias("history_pv"),
        F.sum(when(~is_historical, col("pv"))).alias("actual_pv"),
    )
    return (
        spark.range(24)
        .select(col("id").alias("hour"))
        .join(by_hour_of_day, "hour", "left")
        .select(
            timestamp_seconds(
                unix_seconds(start_of_day(cutoff)) + (col("hour") + 1) * HOUR
            ).alias("window_end"),
            (col("history_pv") * scale_factor).alias("forecast_pv"),
            "actual_pv",
        )
        .fillna(0)
    )
