"""Personalised item recommendations based on each user's category affinity.

A user's next view is modelled as choosing a category and then an item in it. The category probability comes from
the user's history, smoothed toward the global distribution, and the item probability from its popularity in the
category. Because all users rank a category's items identically, a user's best unseen items can only come from the
top of a few shared popularity lists. The result is therefore exact without scoring every user-item pair.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from clickweir.functions.time import start_of_day
from clickweir.operators.ordered import with_running_aggregate
from clickweir.operators.ranking import top_n
from clickweir.operators.skew import Salting
from clickweir.plans.events import DEFAULT_CUTOFF, read_views
from clickweir.session import (
    new_shared_path,
    materialize,
    can_broadcast,
    choose_num_partitions,
)

# The `shelf` column identifies a popularity list: one per category, plus this global list of all items.
ALL_ITEMS = "all"

_RANKS_PER_CHUNK = 10_000


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    top: int = 10,
    smoothing: float = 5.0,
) -> DataFrame:
    """Recommend `top` unseen items to every user, training only on views before the `cutoff` date.

    `smoothing` is the number of viewed items at which a user's history has the same weight as the global prior.
    Writes the recommendations to `lists` and evaluation metrics to `quality`, both under the new directory `output`.
    The metrics count the recommended items viewed from `cutoff` on, for this model and for a most-viewed baseline.
    """
    output = output or new_shared_path(spark, "recommendations")
    item_views = read_views(spark, data_dir, "user_id", "item_id")
    train_views = item_views.filter(col("ts") < start_of_day(cutoff))
    seen_items = materialize(
        train_views.select("user_id", "item_id").distinct(), "seen"
    )
    item_features = materialize(_build_item_features(train_views, seen_items), "items")
    popularity_lists = materialize(_build_popularity_lists(item_features), "shelves")

    recommend(
        seen_items, item_features, popularity_lists, top, smoothing
    ).write.parquet(f"{output}/lists")
    recommendations = spark.read.parquet(f"{output}/lists")

    holdout_views = item_views.filter(col("ts") >= start_of_day(cutoff))
    predictions = recommendations.select(
        "user_id", "item_id", lit("personal").alias("method")
    ).unionByName(
        recommend_most_viewed(seen_items, popularity_lists, top).select(
            "user_id", "item_id", lit("most_viewed").alias("method")
        )
    )
    hits = predictions.join(
        holdout_views.select("user_id", "item_id").distinct(),
        ["user_id", "item_id"],
        "left_semi",
    )
    hit_counts = [
        count_if(col("method") == method).alias(f"{method}_hits")
        for method in ("personal", "most_viewed")
    ]
    hits.agg(*hit_counts).write.json(f"{output}/quality")
    return recommendations


def recommend(
    seen_items: DataFrame,
    item_features: DataFrame,
    popularity_lists: DataFrame,
    top: int,
    smoothing: float,
) -> DataFrame:
    """Return each user's `top` unseen items, ranked by predicted view probability."""
    affinities = materialize(
        _join_lookup_table(
            seen_items, item_features.select("item_id", "category"), ["item_id"]
        )
        .select("user_id", explode(array("category", lit(ALL_ITEMS))).alias("shelf"))
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("seen_here")),
        "tastes",
    )
    # An item in one of the user's category lists scores higher there than in the global list.
    category_weight = when(
        col("shelf") != ALL_ITEMS, col("seen_here") * col("share")
    ).otherwise(0.0)
    weight = category_weight + smoothing * col("overall_share")
    truncated_lists = _truncate_popularity_lists(affinities, popularity_lists, top)
    # Each list has `top` unseen items weighted at least as high as its last candidate, so lower weights can be pruned.
    last_candidates = _join_candidate_items(
        affinities.withColumn("place", _candidate_depth(top)), truncated_lists
    )
    thresholds = last_candidates.groupBy("user_id").agg(F.max(weight).alias("floor"))
    with_thresholds = materialize(
        affinities.join(thresholds.hint("merge"), "user_id", "left"), "floors"
    )
    candidates = _join_candidate_items(
        _explode_candidate_ranks(with_thresholds, top), truncated_lists
    ).filter(col("floor").isNull() | (weight >= col("floor")))
    weights = (
        _exclude_seen_items(
            candidates.select("user_id", "item_id", weight.alias("weight")),
            seen_items,
            affinities,
            top,
        )
        .groupBy("user_id", "item_id")
        .agg(F.max("weight").alias("weight"))
    )
    history_sizes = (
        affinities.filter(col("shelf") == ALL_ITEMS)
        .select("user_id", "seen_here")
        .hint("merge")
    )
    ranked = top_n(weights, ["user_id"], [desc("weight"), "item_id"], top).join(
        history_sizes, "user_id"
    )
    probability = col("weight") / (col("seen_here") + smoothing)
    return ranked.select("user_id", "rank", "item_id", probability.alias("score"))


def recommend_most_viewed(
    seen_items: DataFrame, popularity_lists: DataFrame, top: int
) -> DataFrame:
    """Return the popularity baseline: each user's `top` unseen items with the most distinct viewers."""
    history_sizes = seen_items.groupBy("user_id").agg(count("*").alias("seen_here"))
    affinities = materialize(
        history_sizes.withColumn("shelf", lit(ALL_ITEMS)), "tastes"
    )
    candidates = _join_candidate_items(
        _explode_candidate_ranks(affinities, top),
        _truncate_popularity_lists(affinities, popularity_lists, top),
    )
    return top_n(
        _exclude_seen_items(candidates, seen_items, affinities, top),
        ["user_id"],
        ["place"],
        top,
    )


def _build_item_features(train_views: DataFrame, seen_items: DataFrame) -> DataFrame:
    """Return each item's count of distinct `viewers` and its most frequently logged `category`."""
    category_counts = train_views.groupBy("item_id", "category_id").count()
    top_categories = top_n(
        category_counts,
        ["item_id"],
        [col("category_id").isNull(), desc("count"), "category_id"],
        1,
    )
    category = coalesce(col("category_id").cast("string"), lit("none"))
    categories = top_categories.select("item_id", category.alias("category"))
    return (
        seen_items.groupBy("item_id")
        .agg(count("*").alias("viewers"))
        .join(categories, "item_id")
    )


def _build_popularity_lists(item_features: DataFrame) -> DataFrame:
    """Return each item's rank (`place`), viewer `share` and `overall_share` in its category and global lists."""
    list_key = explode(array("category", lit(ALL_ITEMS)))
    list_items = item_features.select(
        "item_id", "viewers", (-col("viewers")).alias("rarity"), list_key.alias("shelf")
    )
    ranked = with_running_aggregate(
        list_items,
        ["shelf"],
        ["rarity", "item_id"],
        "place",
        F.sum,
        lit(1).cast("bigint"),
    )
    totals = list_items.groupBy("shelf").agg(F.sum("viewers").alias("shelf_viewers"))
    return (
        Salting.of(list_items, ["shelf"])
        .join(ranked, totals)
        .select(
            "shelf",
            "place",
            "item_id",
            (col("viewers") / col("shelf_viewers")).alias("share"),
            (col("viewers") / item_features.select(F.sum("viewers")).scalar()).alias(
                "overall_share"
            ),
        )
    )


def _candidate_depth(top: int) -> Column:
    """Return how many ranks of a popularity list to scan to guarantee `top` unseen items for a user."""
    return col("seen_here") + top


def _truncate_popularity_lists(
    affinities: DataFrame, popularity_lists: DataFrame, top: int
) -> DataFrame:
    """Truncate each popularity list to the maximum candidate depth across users."""
    depths = materialize(
        affinities.groupBy("shelf").agg(F.max(_candidate_depth(top)).alias("depth")),
        "depths",
    )
    with_depths = _join_lookup_table(popularity_lists, depths, ["shelf"])
    return materialize(
        with_depths.filter(col("place") <= col("depth")).drop("depth"), "heads"
    )


def _explode_candidate_ranks(affinities: DataFrame, top: int) -> DataFrame:
    """Generate one row per rank (`place`), up to the candidate depth, for each user and popularity list."""
    chunk_end = least(col("chunk") + (_RANKS_PER_CHUNK - 1), _candidate_depth(top))
    return (
        affinities.withColumn(
            "chunk",
            explode(sequence(lit(1), _candidate_depth(top), lit(_RANKS_PER_CHUNK))),
        )
        .withColumn("place", explode(sequence("chunk", chunk_end)))
        .drop("chunk")
    )


def _join_candidate_items(
    candidate_ranks: DataFrame, truncated_lists: DataFrame
) -> DataFrame:
    return _join_lookup_table(candidate_ranks, truncated_lists, ["shelf", "place"])


def _exclude_seen_items(
    candidates: DataFrame, seen_items: DataFrame, affinities: DataFrame, top: int
) -> DataFrame:
    """Anti-join `candidates` with `seen_items`, choosing the partition count from the total candidate depth."""
    (max_candidates,) = affinities.select(F.sum(_candidate_depth(top))).first()
    join_keys = ["user_id", "item_id"]
    num_partitions = choose_num_partitions(seen_items.sparkSession, max_candidates or 0)
    return candidates.repartition(num_partitions, *join_keys).join(
        seen_items.repartition(num_partitions, *join_keys).hint("merge"),
        join_keys,
        "left_anti",
    )


def _join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Join `df` to the materialized `lookup_df`, broadcasting the lookup if it has few rows. `df` is never broadcast.

    Spark picks the broadcast side from the size of the underlying files. It does not account for each stored row
    exploding into dozens of candidate ranks, and would collect all users' candidate ranks on the driver.
    """
    if can_broadcast(lookup_df.sparkSession, lookup_df.count()):
        return df.join(broadcast(lookup_df), keys)
    return Salting.of(df, keys).join(df, lookup_df.hint("merge"))
