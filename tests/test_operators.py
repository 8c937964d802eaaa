"""Test the operators against plain Python reference implementations, on data with ties, nulls and a hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pytest
from hypothesis import Phase, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from clickweir.operators.capping import Cap
from clickweir.operators.lateness import with_max_prior_event_time
from clickweir.operators.ordered import (
    as_of_join,
    with_lag_rows,
    with_running_aggregate,
)
from clickweir.operators.sequences import with_period_start
from clickweir.operators.skew import SLICE, Salting, Slicing, with_group_totals
from clickweir.operators.windows import (
    SlidingWindows,
    prune_spans,
    distinct_spans,
    event_spans,
    spans_to_maximal_runs,
    sliding_counts,
    sliding_top_n,
    find_window_streaks,
)
from clickweir.session import (
    BROADCAST_ROWS_SETTING,
    LARGE_INPUT_BYTES_SETTING,
    materialize,
    overridden,
)
from tests.support import (
    get_broadcast_row_counts,
    create_df,
    get_executed_plan,
    collect_tuples,
)

EVENTS_SCHEMA = "seq bigint, key bigint, ts timestamp, value bigint"

fast_hypothesis_settings = examples(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    database=None,
)
windows_strategy = st.builds(
    lambda overlap, slide: SlidingWindows(overlap * slide, slide),
    st.integers(1, 13),
    st.integers(1, 7),
)


def generate_skewed_events(num_rows=600, seed=1):
    """Generate events timestamped on both sides of the epoch, about a third on key 0 and the rest in a long tail."""
    rng = random.Random(seed)
    keys = [
        0 if rng.random() < 1 / 3 else int(rng.paretovariate(0.5)) % 1000
        for _ in range(num_rows)
    ]
    return [
        (seq, key, rng.randint(-100, 100), rng.randrange(9))
        for seq, key in enumerate(keys)
    ]


def group_events_by_key(events):
    by_key = defaultdict(list)
    for event in sorted(events, key=lambda event: (event[2], event[0])):
        by_key[event[1]].append(event)
    return by_key.values()


@fast_hypothesis_settings
@given(windows_strategy, st.integers(0, 99))
def test_sliding_counts_match_builtin_spark_windows(spark, windows, seed):
    events_df = create_df(spark, EVENTS_SCHEMA, generate_skewed_events(seed=seed))
    window = F.window("ts", f"{windows.size} seconds", f"{windows.slide} seconds")
    expected_df = events_df.groupBy(window, "key").agg(
        count("*").alias("cnt"), count_distinct("value").alias("kinds")
    )

    counts_df = sliding_counts(
        event_spans(events_df, ["key"], windows), ["key"], windows
    )
    distinct_counts_df = sliding_counts(
        distinct_spans(events_df, ["key"], "value", windows), ["key"], windows
    )
    assert collect_tuples(counts_df) == collect_tuples(
        expected_df, "window.end", "key", "cnt"
    )
    assert collect_tuples(distinct_counts_df) == collect_tuples(
        expected_df, "window.end", "key", "kinds"
    )


@fast_hypothesis_settings
@given(windows_strategy, st.integers(1, 4), st.integers(0, 99))
def test_pruning_preserves_top_n_rankings(spark, windows, top_n, seed):
    rng = random.Random(seed)
    span_lengths = [windows.overlap] * 3 + list(range(1, windows.overlap))
    rows = [
        (key, ts // 4, ts // 4 + rng.choice(span_lengths) - 1, 1 + n % 2)
        for _, key, ts, n in generate_skewed_events(seed=seed)
    ]
    counts = defaultdict(Counter)
    for key, first, last, cnt in rows:
        for window_index in range(first, last + 1):
            counts[(window_index + 1) * windows.slide][key] += cnt
    expected = sorted(
        (end, rank, *entry)
        for end, key_counts in counts.items()
        for rank, entry in enumerate(
            sorted(key_counts.items(), key=lambda entry: (-entry[1], entry[0]))[:top_n],
            1,
        )
    )

    spans_df = create_df(
        spark, "key bigint, first bigint, last bigint, cnt bigint", rows
    )
    assert (
        collect_tuples(
            sliding_top_n(
                prune_spans(spans_df, "key", windows, top_n), "key", windows, top_n
            )
        )
        == expected
    )


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_runs_and_streaks_cross_block_boundaries(spark, block):
    windows = SlidingWindows(6, 2)
    events = generate_skewed_events(200) + [(ts, -1, ts, 0) for ts in range(-60, 60, 6)]
    counts = Counter(
        (key, ts // 2 + offset) for _, key, ts, _ in events for offset in range(3)
    )
    expected_runs, expected_streaks = [], []
    for key in {key for key, _ in counts}:
        window_counts = [
            (window_index, counts[key, window_index]) for window_index in range(-60, 60)
        ]
        for cnt, run in groupby(window_counts, lambda entry: entry[1]):
            window_indices, _ = zip(*run)
            expected_runs += [(key, window_indices[0], window_indices[-1], cnt)] * (
                cnt > 0
            )
        for is_present, run in groupby(window_counts, lambda entry: entry[1] > 0):
            window_indices, streak_counts = zip(*run)
            expected_streaks += [
                (key, window_indices[0], window_indices[-1], max(streak_counts))
            ] * is_present

    spans_df = event_spans(create_df(spark, EVENTS_SCHEMA, events), ["key"], windows)
    assert collect_tuples(spans_to_maximal_runs(spans_df, ["key"], block)) == sorted(
        expected_runs
    )
    streaks_df = find_window_streaks(
        sliding_counts(spans_df, ["key"], windows), ["key"], windows, block, cnt=F.max
    )
    assert collect_tuples(streaks_df) == sorted(expected_streaks)


def test_pruning_removes_most_long_tail_keys(spark):
    windows = SlidingWindows(40, 1)
    spans_df = event_spans(
        create_df(spark, EVENTS_SCHEMA, generate_skewed_events(20_000)),
        ["key"],
        windows,
    )
    interior_spans_df = prune_spans(spans_df, "key", windows, 3).filter(
        col("first").between(-60, 60)
    )
    assert (
        interior_spans_df.select("key").distinct().count()
        < spans_df.select("key").distinct().count() / 20
    )


@pytest.mark.parametrize("size, slide", [(10, 3), (0, 5), (10, 0), (10, -5)])
def test_sliding_windows_reject_invalid_size_or_slide(size, slide):
    with pytest.raises(ValueError):
        SlidingWindows(size, slide)


def test_hot_key_is_sliced_evenly_with_identical_timestamps(spark):
    events_df = create_df(
        spark,
        EVENTS_SCHEMA,
        [(seq, key, 5, n) for seq, key, _, n in generate_skewed_events(60_000)],
    )
    sliced_df = Slicing.of(events_df, ["key"], ["ts", "seq"]).all(events_df)
    (max_slice_rows,) = (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()
    )
    assert max_slice_rows < 60_000 / 8


def test_lag_rows_cross_slice_boundaries(spark, as_if_large):
    events = [
        (seq, None if key == 1 else key, ts, n)
        for seq, key, ts, n in generate_skewed_events(90)
    ]
    expected = []
    for key_events in group_events_by_key(events):
        seqs = [None] * 7 + [event[0] for event in key_events]
        expected += zip(seqs[7:], seqs[6:], seqs)

    lagged_df = with_lag_rows(
        create_df(spark, EVENTS_SCHEMA, events),
        ["key"],
        ["ts", "seq"],
        ["seq"],
        depth=7,
    )
    result_df = lagged_df.select(
        "seq", col("previous_1.seq").alias("one"), col("previous_7.seq").alias("seven")
    )
    assert collect_tuples(result_df) == sorted(expected)


@pytest.mark.parametrize("reverse", [False, True])
def test_running_totals_cross_slice_boundaries(spark, as_if_large, reverse):
    events = generate_skewed_events()
    expected = []
    for key_events in group_events_by_key(events):
        ordered_events = key_events[::-1] if reverse else key_events
        expected += zip(
            [event[0] for event in ordered_events],
            accumulate(event[3] for event in ordered_events),
        )

    events_df = create_df(spark, EVENTS_SCHEMA, events)
    totals_df = with_running_aggregate(
        events_df, ["key"], ["ts", "seq"], "total", F.sum, col("value"), reverse=reverse
    )
    assert collect_tuples(totals_df, "seq", "total") == sorted(expected)


@pytest.mark.parametrize(
    "seqs, broadcast_rows, is_sorted",
    [
        (range(-3000, 3000, 3), 10_000, False),
        (range(2**63 - 2000, 2**63), 10_000, True),
        ([*range(1999), 2**63 - 1], 10_000, True),
        (range(2000), 100, True),
    ],
    ids=["even", "too high to bin", "uneven", "too many times"],
)
def test_max_prior_event_time_avoids_sort_when_lookup_is_possible(
    spark, as_if_large, settings, seqs, broadcast_rows, is_sorted
):
    settings({BROADCAST_ROWS_SETTING: str(broadcast_rows)})
    rng = random.Random(4)
    timestamps = [
        i // 2 - 300 - rng.choice([0, 0, 0, 0.5, 1, 400]) for i in range(2000)
    ]

    result_df = with_max_prior_event_time(
        create_df(spark, "seq bigint, ts timestamp", list(zip(seqs, timestamps)))
    )
    assert collect_tuples(result_df) == list(
        zip(seqs, timestamps, [None, *accumulate(timestamps, max)])
    )
    assert ("Window" in get_executed_plan(result_df)) == is_sorted


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_the_nearest_candidate(spark, as_if_large, forward):
    events = generate_skewed_events(200, seed=2)
    candidates = generate_skewed_events(200, seed=3)

    def find_nearest_seq(key, ts):
        ts_range = range(ts, ts + 4) if forward else range(ts - 3, ts + 1)
        matches = [
            (right_ts, seq)
            for seq, right_key, right_ts, _ in candidates
            if right_key == key and right_ts in ts_range
        ]
        return (min if forward else max)(matches, default=(None, None))[1]

    joined_df = as_of_join(
        create_df(spark, EVENTS_SCHEMA, events),
        create_df(spark, EVENTS_SCHEMA, candidates),
        ["key"],
        3,
        forward,
    )
    result_df = joined_df.select("seq", col("match.seq").alias("matched"))
    assert collect_tuples(result_df) == [
        (seq, find_nearest_seq(key, ts)) for seq, key, ts, _ in events
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    fact_df = create_df(
        spark, EVENTS_SCHEMA, generate_skewed_events() + [(-1, None, 0, 0)]
    )
    dim_df = create_df(
        spark,
        "key bigint, name string",
        [(0, "hot"), (2, "two"), (None, "none"), (-7, "unused")],
    )
    salting = Salting.of(fact_df, ["key"])
    assert salting.hot
    assert collect_tuples(salting.join(fact_df, dim_df, how)) == collect_tuples(
        fact_df.join(dim_df, "key", how)
    )


def test_repeated_joins_shuffle_only_the_small_side(spark, as_if_large, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact_df = materialize(create_df(spark, EVENTS_SCHEMA, generate_skewed_events()))
    dim_df = materialize(
        create_df(
            spark, "key bigint, name string", [(0, "hot"), (2, "two"), (-7, "unused")]
        )
    )
    with Salting.of(fact_df, ["key"]).repeated_joins(fact_df) as join:
        assert collect_tuples(join(dim_df)) == collect_tuples(
            fact_df.join(dim_df, "key")
        )
        joined_df = join(dim_df)
        joined_df.collect()
        final_plan = (
            joined_df._jdf.queryExecution().executedPlan().executedPlan().toString()
        )
        assert final_plan.count("ENSURE_REQUIREMENTS") == 1


@pytest.mark.parametrize("key", ["id", "greatest(id, 4000)"])
def test_repeated_joins_size_partitions_by_row_count_without_broadcast(spark, key):
    fact_df = materialize(spark.range(5_000).selectExpr(f"{key} AS key", "id"))
    salting = Salting.of(fact_df, ["key"])
    with overridden(
        spark, {"spark.sql.shuffle.partitions": "301"}
    ), salting.repeated_joins(fact_df) as join:
        joined_df = join(fact_df.groupBy("key").count())
        assert get_broadcast_row_counts(joined_df) == []
        assert joined_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
        assert collect_tuples(joined_df, "key", "id") == collect_tuples(fact_df)


def test_group_totals_include_duplicate_rows(spark):
    events = generate_skewed_events() * 2
    totals = {
        key_events[0][1]: sum(event[3] for event in key_events)
        for key_events in group_events_by_key(events)
    }
    result_df = with_group_totals(
        create_df(spark, EVENTS_SCHEMA, events), ["key"], F.sum, total="value"
    )
    assert collect_tuples(result_df) == sorted(
        (*event, totals[event[1]]) for event in events
    )


@pytest.mark.parametrize("limit", [0, 3, 1500])
def test_cap_passes_events_up_to_limit_then_warns_once(spark, limit):
    events = generate_skewed_events(6000)
    key_counts, row_numbers = Counter(), {}
    for seq, key, _, _ in events:
        key_counts[key] += 1
        row_numbers[seq] = key_counts[key]

    cap = Cap(("key",), limit, period=0)
    events_df = create_df(spark, EVENTS_SCHEMA, events)
    assert collect_tuples(cap.passing(events_df), "seq") == [
        (seq,) for seq in row_numbers if row_numbers[seq] <= limit
    ]
    assert collect_tuples(cap.warnings(events_df), "seq") == [
        (seq,) for seq in row_numbers if row_numbers[seq] == limit + 1
    ]


@pytest.mark.parametrize(
    "length, large_from", [(3, 1 << 63), (900, 1 << 63), (3, 0), (7, 0), (100, 0)]
)
def test_period_start_handles_hot_key_with_one_event_per_second(
    spark, settings, length, large_from
):
    settings(
        {
            LARGE_INPUT_BYTES_SETTING: str(large_from),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )
    rng = random.Random(0)
    timestamps_by_key = {None: range(1, 86_401)} | {
        key: sorted(rng.sample(range(-2_000, 2_000), key**2)) for key in range(1, 50)
    }
    expected = []
    for key, timestamps in timestamps_by_key.items():
        period_starts = accumulate(
            timestamps, lambda start, ts: ts if ts - start >= length else start
        )
        expected += [(key, ts, start) for ts, start in zip(timestamps, period_starts)]
    events_df = create_df(
        spark, "key bigint, ts timestamp", [row[:2] for row in expected]
    )
    assert (
        collect_tuples(with_period_start(events_df, ["key"], length * 1_000_000))
        == expected
    )
