"""Funnel analysis: measure how far each key progresses through an ordered list of steps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct

from clickweir.operators.skew import Salting


def compute_funnel(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, Column],
    by: str,
) -> DataFrame:
    """Count the keys that reach each of `steps`, grouped by the `by` value of their funnel entry event.

    A key reaches a step with its first matching event at or after the event that reached the previous step.
    If entry events tie on `order_by`, the lowest `by` value is used, with nulls last.
    """
    (entry_name, is_entry), *later_steps = steps.items()
    sort_key = struct(*order_by).alias("at")
    first_entry = F.min(
        struct(sort_key, col(by).isNull().alias("is_null"), col(by).alias("label"))
    )
    reached = (
        events.filter(is_entry)
        .groupBy(*keys)
        .agg(first_entry.alias("e"))
        .select(*keys, "e.label", "e.at")
    )
    completed_steps = reached.select("label", lit(entry_name).alias("step"))

    salting = Salting.of(
        events.filter(
            greatest(lit(False), *[condition for _, condition in later_steps])
        ),
        keys,
    )
    for name, condition in later_steps:
        step_events = (
            events.filter(condition).select(*keys, sort_key.alias("attempt")).distinct()
        )
        reached = (
            salting.join(step_events, reached)
            .filter(col("attempt") >= col("at"))
            .groupBy(*keys, "label")
            .agg(F.min("attempt").alias("at"))
        )
        completed_steps = completed_steps.unionByName(
            reached.select("label", lit(name).alias("step"))
        )
    counts = [count_if(col("step") == name).alias(name) for name in steps]
    return completed_steps.groupBy(col("label").alias(by)).agg(*counts)
