"""Association rules for cross-selling, mined from the items that each user adds to cart, favourites or buys."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat_ws,
    explode,
    size,
    sort_array,
)

from clickweir.operators.skew import Salting
from clickweir.plans.events import BUY, CART, FAVOURITE, has_behavior, drop_nulls
from clickweir.session import materialize, get_parallelism
from clickweir.sources.tables import create_empty_df, read_table


def basket_rules(
    spark: SparkSession, data_dir: str, min_baskets: int = 3, min_support: float = 0.001
) -> DataFrame:
    """Return association rules `given_items` -> `item_id` with their support, confidence and lift.

    A basket is the set of items that a user ever added to cart, favourited or bought. An itemset is frequent if it
    meets both `min_baskets` and `min_support`. Each frequent itemset of two or more items yields one rule per item.
    """
    events = drop_nulls(
        read_table(spark, data_dir, "behavior_log").filter(
            has_behavior(CART, FAVOURITE, BUY)
        ),
        "user_id",
        "item_id",
    )
    user_items = materialize(events.select("user_id", "item_id").distinct(), "chosen")
    num_users = user_items.select("user_id").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_users))
    itemsets = materialize(
        mine_frequent_itemsets(user_items, min_count), "frequent-sets"
    )

    exploded_itemsets = itemsets.filter(size("items") > 1).withColumn(
        "item_id", explode("items")
    )
    rules = exploded_itemsets.select(
        array_remove("items", col("item_id")).alias("given"), "item_id", "baskets"
    )
    item_counts = (
        itemsets.filter(size("items") == 1)
        .select(col("items")[0], "baskets")
        .toDF("item_id", "with_item")
    )
    rules_with_counts = Salting.of(rules, ["given"]).join(
        rules, itemsets.toDF("given", "with_given")
    )
    confidence = col("baskets") / col("with_given")
    return (
        Salting.of(rules, ["item_id"])
        .join(rules_with_counts, item_counts)
        .select(
            concat_ws(",", col("given").cast("array<string>")).alias("given_items"),
            "item_id",
            "baskets",
            (col("baskets") / num_users).alias("support"),
            confidence.alias("confidence"),
            (confidence / (col("with_item") / num_users)).alias("lift"),
        )
    )


def mine_frequent_itemsets(user_items: DataFrame, min_count: int) -> DataFrame:
    """Run FP-growth on distinct `(user_id, item_id)` rows to find itemsets shared by at least `min_count` users.

    Returns `(items, baskets)` with `items` sorted. Infrequent items are dropped before baskets are built, so even a
    crawler's basket is bounded by the number of frequent items.
    """
    frequent_items = (
        user_items.groupBy("item_id")
        .count()
        .filter(col("count") >= min_count)
        .select("item_id")
    )
    frequent_user_items = Salting.of(user_items, ["item_id"]).join(
        user_items, materialize(frequent_items, "frequent-items")
    )
    baskets = materialize(
        frequent_user_items.groupBy("user_id").agg(
            collect_list("item_id").alias("items")
        ),
        "baskets",
    )
    num_baskets = baskets.count()
    if not num_baskets:
        return create_empty_df(
            user_items.sparkSession, "items array<bigint>, baskets bigint"
        )
    # Spark rounds minSupport * num_baskets up, so subtract 0.5 to get exactly min_count.
    model = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets,
        numPartitions=get_parallelism(user_items.sparkSession),
    ).fit(baskets)
    return model.freqItemsets.select(
        sort_array("items").alias("items"), col("freq").alias("baskets")
    )
