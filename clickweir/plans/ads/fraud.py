"""Detection of click fraud below the click cap: click rings and a scoring model trained on reviewed users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    when,
)

from clickweir.functions.time import MINUTE, hour_of_day, period_index, utc_day
from clickweir.operators.graphs import bipartite_core
from clickweir.operators.learning import evaluate_scores, train_scorer, with_score
from clickweir.operators.skew import with_group_totals
from clickweir.plans.events import drop_nulls
from clickweir.session import new_shared_path, materialize
from clickweir.sources.tables import read_table

# Minimum number of clicks for a user and an ad to count as linked.
MIN_CLICKS_PER_LINK = 3
NIGHT_HOURS = range(0, 6)

FEATURES = [
    "log_clicks",
    "log_ads",
    "log_most_on_one_ad",
    "log_linked_ads",
    "linked_share",
    "log_days",
    "log_clicks_per_day",
    "log_clicks_per_sitting",
    "log_provinces",
    "night_share",
    "audience_linked_share",
]


def click_ring_core(
    spark: SparkSession,
    data_dir: str,
    link_clicks: int = MIN_CLICKS_PER_LINK,
    ads: int = 3,
    users: int = 3,
) -> DataFrame:
    """Find groups of users who repeatedly click the same ads.

    An edge links a user to an ad they clicked at least `link_clicks` times. The core is the largest subgraph
    in which every user is linked to at least `ads` ads and every ad to at least `users` users.
    """
    edges_df = _clicks_per_ad(read_table(spark, data_dir, "ad_click_log")).filter(
        col("clicks") >= link_clicks
    )
    core_df = bipartite_core(edges_df, {"user_id": ads, "ad_id": users})
    return core_df.groupBy("user_id").agg(
        count("*").alias("core_ads"), F.sum("clicks").alias("core_clicks")
    )


def build_click_features(ad_clicks: DataFrame) -> DataFrame:
    """Compute per-user `FEATURES` covering click volume, concentration, timing and ad audience behaviour."""
    ad_clicks = drop_nulls(ad_clicks, "user_id")
    activity_df = ad_clicks.groupBy("user_id").agg(
        count("*").alias("total_clicks"),
        count_distinct(utc_day("ts")).alias("days"),
        count_distinct(period_index("ts", 10 * MINUTE)).alias("sittings"),
        count_distinct("province").alias("provinces"),
        count_if(hour_of_day("ts").isin(*NIGHT_HOURS)).alias("at_night"),
    )
    click_counts_df = _clicks_per_ad(ad_clicks)
    is_linked = col("clicks") >= MIN_CLICKS_PER_LINK
    # Share of the ad's other clickers who are linked to it, smoothed toward 0 for small audiences.
    audience_linked_share = (col("audience_linked") - 1) / (col("audience") + 4)
    ad_features_df = (
        with_group_totals(
            click_counts_df,
            ["ad_id"],
            F.sum,
            audience=lit(1),
            audience_linked=is_linked.cast("int"),
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("ads"),
            F.max("clicks").alias("most_on_one_ad"),
            count_if(is_linked).alias("linked_ads"),
            F.sum(when(is_linked, col("clicks"))).alias("linked_clicks"),
            F.max(when(is_linked, audience_linked_share)).alias(
                "audience_linked_share"
            ),
        )
    )

    def log_clicks_per(count_col: str) -> Column:
        return log1p(col("total_clicks") / greatest(col(count_col), lit(1)))

    user_stats_df = activity_df.join(ad_features_df, "user_id", "left").fillna(0)
    return user_stats_df.withColumns(
        {
            "log_clicks": log1p("total_clicks"),
            **{
                f"log_{name}": log1p(name)
                for name in ("ads", "most_on_one_ad", "linked_ads", "days", "provinces")
            },
            "linked_share": col("linked_clicks") / col("total_clicks"),
            "log_clicks_per_day": log_clicks_per("days"),
            "log_clicks_per_sitting": log_clicks_per("sittings"),
            "night_share": col("at_night") / (col("total_clicks") + 2),
        }
    ).select("user_id", "total_clicks", *FEATURES)


def click_fraud_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every ad clicker for fraud with a model trained on reviewed users outside the holdout set.

    Saves the `model` under `output`, which must be a new directory, and scores with the saved model. Writes
    the results to `scores` and the holdout evaluation metrics to `quality`.
    """
    output = output or new_shared_path(spark, "click-fraud")
    features_df = materialize(
        build_click_features(read_table(spark, data_dir, "ad_click_log")), "features"
    )
    reviews_df = read_table(spark, data_dir, "ad_user_reviews").withColumnRenamed(
        "is_fraud", "label"
    )

    train_scorer(
        features_df.join(reviews_df.filter(~col("held_out")), "user_id"),
        FEATURES,
        f"{output}/model",
    )
    with_score(features_df, f"{output}/model").select(
        "user_id", "total_clicks", "score"
    ).write.parquet(f"{output}/scores")
    scores_df = spark.read.parquet(f"{output}/scores")
    evaluate_scores(
        scores_df.join(reviews_df.filter("held_out"), "user_id")
    ).write.json(f"{output}/quality")
    return scores_df


def _clicks_per_ad(ad_clicks: DataFrame) -> DataFrame:
    return (
        drop_nulls(ad_clicks, "user_id", "ad_id")
        .groupBy("user_id", "ad_id")
        .agg(count("*").alias("clicks"))
    )
