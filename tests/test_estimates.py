"""Tests comparing sketch-based jobs and reports against exact results."""

import random
from collections import Counter
from datetime import date

import pytest

from clickweir.plans import sql
from clickweir.plans.feeds.disorder import (
    ARCHIVES,
    PERCENTILES,
    approx_arrival_delay_quantiles,
)
from clickweir.plans.visitors.live import (
    EstimatedVisitors,
    approx_unique_visitors_stream,
)
from clickweir.plans.visitors.reports import approx_category_reach
from clickweir.plans.web.reports import approx_heavy_urls
from clickweir.sources.sinks import Days
from tests.support import write_data_dir, midnight, add_seq, query, collect_tuples

START_TS = midnight(2024, 3, 1)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with date gaps and more distinct users and URLs than a sketch can count exactly."""
    rng = random.Random(11)

    def random_ts():
        return rng.choice(
            [None]
            + [
                START_TS + day * 86_400 + rng.randrange(7200)
                for day in (0, 0, 0, 1, 6, 7, 20)
            ]
        )

    def random_user_id():
        return rng.choices([1, None, rng.randrange(60_000) << 20], [30, 1, 69])[0]

    def random_url():
        return rng.choices(
            ["/", "", "/over", "/under", None, f"/{rng.random()}"],
            [30, 2, 1.1, 0.4, 1, 65.5],
        )[0]

    behaviors = ["pv"] * 9 + ["PV"]
    views = [
        (
            random_user_id(),
            1,
            rng.choice([1, 1, 1, 2, None]),
            rng.choice(behaviors),
            random_ts(),
        )
        for _ in range(90_000)
    ]
    requests = [(None, "", random_ts(), "GET", random_url()) for _ in range(90_000)]
    return write_data_dir(
        tmp_path_factory.mktemp("crowded"),
        behavior_log=add_seq(views),
        access_log=add_seq(requests),
    )


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_visitor_estimates_stay_within_tolerance_across_restarts(spark, crowded_dir):
    hour_end = f"({sql.period(3600)} + 1) * 3600"
    exact_sql = f"SELECT {hour_end}, count(*), count(DISTINCT user_id) FROM {sql.views_sql('user_id')} GROUP BY 1 ORDER BY 1"
    estimates_df = EstimatedVisitors.create(spark).run_stored(crowded_dir, increments=2)
    assert collect_tuples(estimates_df) == [
        (end, views, close_to(users))
        for end, views, users in query(crowded_dir, exact_sql)
    ]


def test_weekly_reach_merges_sketches_from_separate_runs(spark, crowded_dir, tmp_path):
    exact_sql = f"""
        WITH seen AS (SELECT DISTINCT {sql.day_sql()} AS d, category_id, user_id FROM {sql.views_sql("user_id", "category_id")})
        SELECT o.d, category_id, count(*) FILTER (s.d = o.d), count(DISTINCT user_id)
        FROM (SELECT DISTINCT d, category_id FROM seen) o JOIN seen s USING (category_id)
        WHERE s.d BETWEEN o.d - 6 AND o.d GROUP BY ALL ORDER BY ALL"""
    approx_category_reach(
        spark, crowded_dir, str(tmp_path), Days(date(2024, 3, 1), date(2024, 3, 2))
    )
    reach_df = approx_category_reach(
        spark, crowded_dir, str(tmp_path), Days(date(2024, 3, 2), date(2024, 3, 31))
    )
    assert collect_tuples(reach_df) == [
        (*key, close_to(daily), close_to(weekly))
        for *key, daily, weekly in query(crowded_dir, exact_sql)
    ]


def test_heavy_hitter_urls_are_detected_in_long_tail_data(spark, crowded_dir):
    counts = Counter(
        query(
            crowded_dir,
            f"SELECT {sql.day_sql()}, url FROM {sql.archive('access_log', 'url')}",
        )
    )
    totals = Counter(day for day, _ in counts.elements())
    heavy_urls = collect_tuples(approx_heavy_urls(spark, crowded_dir))

    assert {row[:2] for row in heavy_urls} >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for day, url, estimate, total in heavy_urls:
        assert total == totals[day]
        assert counts[day, url] >= 0.005 * total
        assert abs(estimate - counts[day, url]) <= 0.001 * total


def test_delay_percentiles_are_within_rank_error_bounds(spark, awkward_dir):
    quantiles = collect_tuples(approx_arrival_delay_quantiles(spark, awkward_dir))
    assert [row[:2] for row in quantiles] == sorted(
        (feed, p) for feed in ARCHIVES for p in PERCENTILES
    )
    for feed, percentile, delay, late_count in quantiles:
        delays_sql = f"SELECT (newest_us - us) // 1000000 FROM {sql.with_max_event_time_sql(sql.archive(feed))} WHERE us < newest_us"
        delays = [row[0] for row in query(awkward_dir, delays_sql)]
        assert late_count == len(delays) and delay in delays
        assert (
            sum(other < delay for other in delays)
            <= (percentile + 0.5) / 100 * late_count
        )
        assert (
            sum(other <= delay for other in delays)
            >= (percentile - 0.5) / 100 * late_count
        )


@pytest.mark.parametrize(
    "estimate",
    [
        approx_unique_visitors_stream,
        approx_category_reach,
        approx_heavy_urls,
        approx_arrival_delay_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, estimate):
    assert estimate(spark, write_data_dir(tmp_path)).collect() == []
