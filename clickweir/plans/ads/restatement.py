"""Restatement of published ad click counts when users are confirmed as fraudulent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, unix_date

from clickweir.plans.ads.reports import count_daily_clicks
from clickweir.plans.events import DAILY_CLICK_LIMIT, read_clicks
from clickweir.streaming.job import NO_BATCH_ID, StreamJob

_METRIC_COLUMNS = ("published", "withdrawn", "net", "fraud_users")


@dataclass(kw_only=True)
class FraudRestatement(StreamJob):
    """Publish capped click counts per ad and day to `daily`, and retract the clicks of confirmed fraudulent users.

    Clicks are read from the `archive` data directory when the job first starts. The streaming input is review
    verdicts. Each retraction is recorded in `ledger`, and only the affected days are rewritten. A user's clicks
    are retracted only once, even if their verdicts are duplicated or arrive out of order.
    """

    archive: str
    limit: int = DAILY_CLICK_LIMIT

    inputs = ("ad_user_reviews",)

    def open_tables(self) -> None:
        clicks_schema = "user_id bigint, ad_id bigint, event_day date, clicks bigint"
        self.passed = self.log_table("state/passed", clicks_schema, order=["user_id"])
        self.confirmed = self.keyed_table(
            "state/confirmed", "user_id bigint", ["user_id"]
        )
        self.ledger = self.append_table("ledger", clicks_schema)
        daily_schema = "event_day date, ad_id bigint, " + ", ".join(
            f"{metric} bigint" for metric in _METRIC_COLUMNS
        )
        self.daily = self.versioned_table("daily", daily_schema, unix_date("event_day"))

    def seed(self) -> None:
        # The number of clicks that pass the cap does not depend on their order, so no sort is needed.
        daily_counts = count_daily_clicks(read_clicks(self.spark, self.archive))
        self.passed.append(
            daily_counts.withColumn("clicks", least("clicks", lit(self.limit))),
            NO_BATCH_ID,
        )
        initial_metrics = [col("clicks"), lit(0), col("clicks"), lit(0)]
        self.daily.merge(
            self.passed.read().withColumns(dict(zip(_METRIC_COLUMNS, initial_metrics))),
            NO_BATCH_ID,
            _add_up,
        )

    def prepare(self, reviews: DataFrame) -> DataFrame:
        return reviews.filter("is_fraud").select("user_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_fraud_users = self.cached(
            batch.subtract(self.confirmed.lookup(batch, before=batch_id))
        )
        retractions = self.cached(self.passed.lookup(new_fraud_users), eager=True)
        self.meanwhile(self.confirmed.upsert, new_fraud_users, batch_id)
        self.meanwhile(self.ledger.append, retractions, batch_id)
        metric_deltas = [lit(0), col("clicks"), -col("clicks"), lit(1)]
        self.daily.merge(
            retractions.withColumns(dict(zip(_METRIC_COLUMNS, metric_deltas))),
            batch_id,
            _add_up,
        )
        self.print(retractions, "withdrawn")

    def result(self) -> DataFrame:
        return self.daily.read()


def fraud_restatement_job(
    spark: SparkSession, data_dir: str, **parameters
) -> DataFrame:
    """Publish the archived ad clicks with `FraudRestatement`, apply the stored verdicts, and return the daily table."""
    return FraudRestatement.for_backlog(
        spark, archive=data_dir, **parameters
    ).run_stored(data_dir)


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_day", "ad_id").agg(
        *[F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS]
    )
