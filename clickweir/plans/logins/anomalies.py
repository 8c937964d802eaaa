"""Anomaly scoring of login attempts against each account's history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    log2,
    struct,
    when,
)

from clickweir.functions.time import hour_of_day
from clickweir.operators.skew import Salting
from clickweir.plans.events import SUCCESS, is_failed_login
from clickweir.sources.tables import read_table

# Number of equal-width hour-of-day buckets.
HOUR_BUCKETS = 6

# Prior probability of any given IP address for an account with no successful logins.
NEW_IP_PRIOR = 0.25


def login_anomaly_scores(
    spark: SparkSession, data_dir: str, prior_weight: float = 3.0
) -> DataFrame:
    """Score every archived login attempt with `add_anomaly_scores`."""
    return add_anomaly_scores(read_table(spark, data_dir, "login_log"), prior_weight)


def add_anomaly_scores(attempts: DataFrame, prior_weight: float = 3.0) -> DataFrame:
    """Add the surprisal, in bits, of each attempt's hour, IP address and outcome, and their sum as `score`.

    Hour and IP distributions are estimated from an account's successful logins only, so that an attacker
    cannot poison the profile with repeated failures; the failure rate is estimated from all its attempts. Each
    attempt is excluded from the account profile that it is scored against (leave-one-out). Profiles are smoothed
    with global priors worth `prior_weight` attempts, which covers accounts with little history. An attempt with a
    null `user_id` is scored on the priors alone, and one with a null `ts` gets zero surprisal for its hour.
    """
    features = attempts.withColumns(
        {
            "band": floor(hour_of_day("ts") * HOUR_BUCKETS / 24).cast("int"),
            "address": coalesce("ip", lit("")),
            "won": col("event_type").eqNullSafe(SUCCESS).cast("int"),
            "lost": is_failed_login().cast("int"),
        }
    )
    logins_per_bucket = [
        F.sum(when(col("band") == bucket, col("won")).otherwise(0))
        for bucket in range(HOUR_BUCKETS)
    ]
    profile_aggregations = [
        count("*").alias("attempts"),
        F.sum("lost").alias("failures"),
        F.sum("won").alias("logins"),
        array(*logins_per_bucket).alias("by_band"),
    ]
    user_attempts = features.filter(col("user_id").isNotNull())
    user_profiles = user_attempts.groupBy("user_id").agg(*profile_aggregations)
    ip_counts = (
        user_attempts.filter(col("won") == 1)
        .groupBy("user_id", "address")
        .agg(count("*").alias("logins_here"))
    )
    global_profile = features.agg(*profile_aggregations).select(struct("*")).scalar()

    with_ip_counts = (
        Salting.of(user_attempts, ["user_id", "address"])
        .join(user_attempts, ip_counts, "left")
        .fillna(0, "logins_here")
    )
    with_profiles = (
        Salting.of(user_attempts, ["user_id"])
        .join(with_ip_counts, user_profiles)
        .unionByName(features.filter(col("user_id").isNull()), allowMissingColumns=True)
        .withColumn("everyone", global_profile)
    )

    def compute_surprisal(match_count: Column, total: Column, prior: Column) -> Column:
        return log2(
            1
            / coalesce(
                (match_count + prior_weight * prior) / (total + prior_weight),
                prior,
                lit(1.0),
            )
        )

    def count_same_outcome(failures: Column, total: Column) -> Column:
        return when(col("lost") == 1, failures).otherwise(total - failures)

    success_flag = col("won")
    other_logins = col("logins") - col("won")
    global_stats = col("everyone")
    hour_prior = (get(global_stats.by_band, col("band")) + 1) / (
        global_stats.logins + HOUR_BUCKETS
    )
    outcome_prior = (
        count_same_outcome(global_stats.failures, global_stats.attempts) + 1
    ) / (global_stats.attempts + 2)
    other_attempts = col("attempts") - 1
    surprisals = {
        "hour_bits": compute_surprisal(
            get("by_band", col("band")) - success_flag, other_logins, hour_prior
        ),
        "address_bits": compute_surprisal(
            col("logins_here") - success_flag, other_logins, lit(NEW_IP_PRIOR)
        ),
        "outcome_bits": compute_surprisal(
            count_same_outcome(col("failures"), col("attempts")) - 1,
            other_attempts,
            outcome_prior,
        ),
    }
    scored = with_profiles.select(
        *attempts.columns,
        *[surprisal.alias(name) for name, surprisal in surprisals.items()]
    )
    return scored.withColumn(
        "score", col("hour_bits") + col("address_bits") + col("outcome_bits")
    )
