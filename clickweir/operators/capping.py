"""Frequency capping: keep the first N events per key and period and suppress the rest."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from clickweir.functions.time import DAY, period_index
from clickweir.operators.ordered import with_running_aggregate
from clickweir.operators.ranking import top_n

PASS, WARN, DROP = "pass", "warn", "drop"

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class Cap:
    """Allows at most `limit` events per `keys` and `period` seconds of event time, counted in `seq` order.

    With a `period` of 0, the count never resets.
    """

    keys: tuple[str, ...]
    limit: int
    period: int = DAY

    def period_number(self) -> Column:
        """Return the index of the period that contains an event's `ts`."""
        return period_index("ts", self.period) if self.period else lit(0)

    def verdict(self, position: Column) -> Column:
        """Return `PASS` up to the limit, `WARN` for the first event over it, and `DROP` for the rest."""
        return (
            when(position <= self.limit, PASS)
            .when(position == self.limit + 1, WARN)
            .otherwise(DROP)
        )

    def judge(self, events: DataFrame) -> DataFrame:
        """Add each event's 1-based `position` within its key and period, and its `verdict`."""
        one = lit(1).cast("bigint")
        ranked = with_running_aggregate(
            self._with_period(events), self._groups, ["seq"], "position", F.sum, one
        )
        return ranked.withColumn("verdict", self.verdict(col("position"))).drop(
            "_period"
        )

    def passing(self, events: DataFrame) -> DataFrame:
        """Return the events that are within the limit."""
        return self.leading(events, self.limit).drop("position")

    def warnings(self, events: DataFrame) -> DataFrame:
        """Return the first event that exceeds the limit for each key and period."""
        return (
            self.leading(events, self.limit + 1)
            .filter(col("position") > self.limit)
            .drop("position")
        )

    def leading(self, events: DataFrame, n: int) -> DataFrame:
        """Return the first `n` events for each key and period, with their `position`.

        For small `n`, Spark's window group limit optimization can prune a hot key's rows before the shuffle.
        """
        if n > int(events.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
            return self.judge(events).filter(col("position") <= n).drop("verdict")
        first_events = top_n(self._with_period(events), self._groups, ["seq"], n)
        return first_events.withColumnRenamed("rank", "position").drop("_period")

    @property
    def _groups(self) -> list[str]:
        return [*self.keys, "_period"]

    def _with_period(self, events: DataFrame) -> DataFrame:
        return events.withColumn("_period", self.period_number())
