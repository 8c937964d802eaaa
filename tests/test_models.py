"""Tests for the ML reports: accuracy on held-out data and absence of data leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickweir.plans import sql
from clickweir.plans.ads.fraud import click_fraud_scores
from clickweir.plans.items.recommend import item_recommendations, recommend_most_viewed
from clickweir.plans.logins.anomalies import login_anomaly_scores
from clickweir.plans.visitors.models import (
    page_view_forecast,
    purchase_propensity,
    visitor_segments,
)
from clickweir.session import BROADCAST_ROWS_SETTING, TASK_ROWS_SETTING, materialize
from tests.support import (
    area_under_roc,
    get_broadcast_row_counts,
    connect_duckdb,
    write_data_dir,
    midnight,
    add_seq,
    query,
    collect_tuples,
)

CUTOFF = midnight(2024, 3, 7)
BEFORE_CUTOFF = f"us < {CUTOFF * 1_000_000}"
HISTORY_QUERY = f"SELECT * FROM behavior_log WHERE epoch(ts) < {CUTOFF}"


def derive_data_dir(data_dir, target_dir, **table_queries):
    """Create a data directory whose tables are the results of SQL queries against `data_dir`."""
    derived_dir = write_data_dir(target_dir)
    for table_name, statement in table_queries.items():
        connect_duckdb(data_dir).sql(statement).write_parquet(
            f"{derived_dir}/{table_name}.parquet"
        )
    return derived_dir


def collect_scores_by_user(scores_df):
    return dict(collect_tuples(scores_df, "user_id", "score"))


def test_fraud_scores_rank_held_out_users_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = click_fraud_scores(spark, sample_dir, f"{tmp_path}/out")
    click_counts_sql = "SELECT user_id, count(*) FROM ad_click_log WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 1"
    assert collect_tuples(scores_df, "user_id", "total_clicks") == query(
        sample_dir, click_counts_sql
    )

    scores = collect_scores_by_user(scores_df)
    held_out = query(
        sample_dir, "SELECT user_id, is_fraud FROM ad_user_reviews WHERE held_out"
    )
    auc = area_under_roc(
        [(scores[user], label) for user, label in held_out if user in scores]
    )
    assert auc >= 0.8
    assert spark.read.json(f"{tmp_path}/out/quality").first().roc_auc == pytest.approx(
        auc, abs=0.01
    )

    flipped_labels_dir = derive_data_dir(
        sample_dir,
        tmp_path / "flipped",
        ad_click_log="FROM ad_click_log",
        ad_user_reviews="SELECT user_id, is_fraud <> held_out AS is_fraud, held_out FROM ad_user_reviews",
    )
    assert collect_scores_by_user(
        click_fraud_scores(spark, flipped_labels_dir)
    ) == pytest.approx(scores, abs=1e-9)


def test_fraud_scores_are_equal_when_training_lacks_a_class(spark, tmp_path):
    clicks = [(1, 5, "north", "ford", 10)] * 4 + [
        (2, None, None, None, None),
        (None, 5, None, None, 10),
    ]
    reviews = [(1, True, False), (2, False, True)]
    data_dir = write_data_dir(
        tmp_path, ad_click_log=add_seq(clicks), ad_user_reviews=reviews
    )
    assert collect_tuples(click_fraud_scores(spark, data_dir)) == [
        (1, 4, 0.5),
        (2, 1, 0.5),
    ]


def test_propensity_ranks_next_day_buyers_without_leakage(spark, sample_dir, tmp_path):
    scores_df = purchase_propensity(spark, sample_dir, f"{tmp_path}/out")
    events_sql = sql.archive("behavior_log", "user_id")
    past_buys_sql = f"SELECT user_id, count(*) FILTER (behavior = 'buy') FROM {events_sql} WHERE {BEFORE_CUTOFF} GROUP BY 1"
    assert collect_tuples(scores_df, "user_id", "past_buys") == sorted(
        query(sample_dir, past_buys_sql)
    )

    scores = collect_scores_by_user(scores_df)
    buyers = query(
        sample_dir,
        f"SELECT user_id FROM {events_sql} WHERE behavior = 'buy' AND {sql.day_sql()} = '2024-03-07'",
    )
    auc = area_under_roc([(score, (user,) in buyers) for user, score in scores.items()])
    assert auc >= 0.7
    assert spark.read.json(f"{tmp_path}/out/quality").first().roc_auc == pytest.approx(
        auc, abs=0.01
    )

    history_dir = derive_data_dir(
        sample_dir, tmp_path / "blind", behavior_log=HISTORY_QUERY
    )
    assert collect_scores_by_user(
        purchase_propensity(spark, history_dir)
    ) == pytest.approx(scores, abs=1e-9)


def test_propensity_ranks_better_with_more_users(spark, large_dir, tmp_path):
    purchase_propensity(spark, large_dir, f"{tmp_path}/out")
    assert spark.read.json(f"{tmp_path}/out/quality").first().roc_auc >= 0.75


def test_recommendations_outperform_popularity_baseline(spark, sample_dir, tmp_path):
    views_sql = sql.views_sql("user_id", "item_id")
    train_pairs = set(
        query(
            sample_dir,
            f"SELECT user_id, item_id FROM {views_sql} WHERE {BEFORE_CUTOFF}",
        )
    )
    test_pairs = set(
        query(
            sample_dir,
            f"SELECT user_id, item_id FROM {views_sql} WHERE NOT {BEFORE_CUTOFF}",
        )
    )
    users = sorted({user for user, _ in train_pairs})
    viewer_counts = Counter(item for _, item in train_pairs)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    baseline = {
        (user, item)
        for user in users
        for item in [i for i in popular_items if (user, i) not in train_pairs][:10]
    }

    recommendations = collect_tuples(
        item_recommendations(spark, sample_dir, f"{tmp_path}/out")
    )
    personalized = {(user, item) for user, _, item, _ in recommendations}
    assert [row[:2] for row in recommendations] == [
        (user, rank) for user in users for rank in range(1, 11)
    ]
    assert len(personalized) == len(recommendations) and not personalized & train_pairs
    assert len(personalized & test_pairs) > len(baseline & test_pairs)
    metrics = spark.read.json(f"{tmp_path}/out/quality").first()
    assert (metrics.personal_hits, metrics.most_viewed_hits) == (
        len(personalized & test_pairs),
        len(baseline & test_pairs),
    )


def test_recommendations_match_brute_force_scoring(spark, tmp_path, as_if_large):
    categories = {item: item % 3 or None for item in range(12)}
    seen = {
        (user, item)
        for user in range(1, 12)
        for item in categories
        if item % user == 0 or item == user // 2
    }
    views = [
        (user, item, categories[item], "pv", CUTOFF - 1) for user, item in seen
    ] * 2
    ignored_events = [
        (2, 1, 1, "pv", CUTOFF),
        (2, 99, 1, "buy", 0),
        (None, 98, 1, "pv", 0),
        (50, 1, 1, "pv", None),
    ]
    viewer_counts = Counter(item for _, item in seen)
    category_counts = Counter(categories[item] for _, item in seen)

    def compute_score(user, item):
        user_category_counts = Counter(
            categories[seen_item] for viewer, seen_item in seen if viewer == user
        )
        weight = user_category_counts[categories[item]] / category_counts[
            categories[item]
        ] + 5 / len(seen)
        return weight * viewer_counts[item] / (user_category_counts.total() + 5)

    data_dir = write_data_dir(tmp_path, behavior_log=add_seq(views + ignored_events))
    recommendations = collect_tuples(
        item_recommendations(spark, data_dir, top=3, smoothing=5.0)
    )
    assert all(
        score == pytest.approx(compute_score(user, item))
        for user, _, item, score in recommendations
    )
    for user in range(1, 12):
        top_scores = sorted(
            (
                compute_score(user, item)
                for item in categories
                if (user, item) not in seen
            ),
            reverse=True,
        )[:3]
        assert [
            score for row_user, _, _, score in recommendations if row_user == user
        ] == pytest.approx(top_scores)


@pytest.mark.parametrize("limit", [0, 100])
def test_recommend_most_viewed_respects_broadcast_row_limit(spark, settings, limit):
    settings({BROADCAST_ROWS_SETTING: str(limit)})
    seen_df = materialize(spark.range(150).selectExpr("id AS user_id", "1L AS item_id"))
    ranked_items_df = materialize(
        spark.range(1, 50_000).selectExpr(
            "'all' AS shelf", "id AS place", "id AS item_id"
        )
    )
    result_df = recommend_most_viewed(seen_df, ranked_items_df, 10)
    assert max(get_broadcast_row_counts(result_df), default=0) <= limit
    assert collect_tuples(result_df, "user_id", "item_id") == [
        (user, item) for user in range(150) for item in range(2, 12)
    ]


def test_recommendations_are_unchanged_with_broadcast_disabled(
    spark, tmp_path, settings, as_if_large
):
    views = [
        (user, item, item % 4, "pv", 0)
        for user in range(2, 30)
        for item in range(60)
        if item % user < 2
    ]
    data_dir = write_data_dir(tmp_path, behavior_log=add_seq(views))
    expected = collect_tuples(item_recommendations(spark, data_dir, top=3))
    settings({BROADCAST_ROWS_SETTING: "0", TASK_ROWS_SETTING: "100"})
    # User 2 has viewed every item, so gets no recommendations.
    assert [row[:2] for row in expected] == [
        (user, rank) for user in range(3, 30) for rank in (1, 2, 3)
    ]
    assert collect_tuples(item_recommendations(spark, data_dir, top=3)) == expected


def test_segments_cluster_similar_users(spark, sample_dir, tmp_path):
    users = collect_tuples(visitor_segments(spark, sample_dir, f"{tmp_path}/out"))
    count_exprs = ", ".join(
        f"count(*) FILTER (behavior = '{behavior}')"
        for behavior in ("pv", "cart", "fav", "buy")
    )
    expected_sql = f"SELECT user_id, {count_exprs} FROM behavior_log WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 1"
    assert [user[:5] for user in users] == query(sample_dir, expected_sql)
    assert len({user[1:] for user in users}) == len({user[1:5] for user in users})

    def sum_squared_errors(features):
        return np.var(features, axis=0).sum() * len(features)

    clusters = defaultdict(list)
    for _, *action_counts, segment in users:
        clusters[segment].append(np.log1p(action_counts))
    assert sum(map(sum_squared_errors, clusters.values())) <= 0.45 * sum_squared_errors(
        np.log1p([user[1:5] for user in users])
    )
    summaries = [
        (segment, len(clusters[segment]), *np.mean(clusters[segment], axis=0))
        for segment in range(4)
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out")) == [
        pytest.approx(summary) for summary in summaries
    ]


def test_users_with_identical_features_share_a_segment(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        behavior_log=add_seq([(1, None, None, "PV", None), (2, 1, 1, None, 5)]),
    )
    assert collect_tuples(visitor_segments(spark, data_dir)) == [
        (1, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0),
    ]


def test_forecast_is_accurate_without_leakage(spark, sample_dir, tmp_path):
    hourly_rows = collect_tuples(page_view_forecast(spark, sample_dir))
    actual_views = dict(
        query(
            sample_dir,
            f"SELECT ({sql.period(3600)} + 1) * 3600, count(*) FROM {sql.views_sql()} GROUP BY 1",
        )
    )
    window_ends = range(CUTOFF + 3600, CUTOFF + 25 * 3600, 3600)
    assert [(end, views) for end, _, views in hourly_rows] == [
        (end, actual_views.get(end, 0)) for end in window_ends
    ]
    assert sum(
        abs(forecast - views) for _, forecast, views in hourly_rows
    ) <= 0.35 * sum(views for _, _, views in hourly_rows)

    history_dir = derive_data_dir(sample_dir, tmp_path, behavior_log=HISTORY_QUERY)
    assert collect_tuples(page_view_forecast(spark, history_dir)) == [
        (end, forecast, 0) for end, forecast, _ in hourly_rows
    ]


def test_forecast_is_robust_to_outlier_timestamps(spark, tmp_path):
    timestamps = [
        CUTOFF - day * 86_400 + hour * 3600
        for day in (1, 2, 3)
        for hour in range(24)
        for _ in range(10 * hour)
    ]
    outliers = [5, None, *(CUTOFF - day * 86_400 for day in range(6, 13))]
    data_dir = write_data_dir(
        tmp_path,
        behavior_log=add_seq([(1, 1, 1, "pv", ts) for ts in timestamps + outliers]),
    )
    forecast = [
        views for _, views, _ in collect_tuples(page_view_forecast(spark, data_dir))
    ]
    assert forecast == pytest.approx([10 * hour for hour in range(24)], abs=3)


def test_forecast_trains_on_history_of_any_age(spark, tmp_path):
    timestamps = [
        CUTOFF - day * 86_400 + hour * 3600
        for day in (15, 16, 17, 400)
        for hour in range(24)
        for _ in range(5)
    ]
    data_dir = write_data_dir(
        tmp_path, behavior_log=add_seq([(1, 1, 1, "pv", ts) for ts in timestamps])
    )
    assert [
        views for _, views, _ in collect_tuples(page_view_forecast(spark, data_dir))
    ] == pytest.approx([5] * 24)


def test_forecast_error_is_lower_with_more_traffic(spark, large_dir):
    hourly_rows = collect_tuples(page_view_forecast(spark, large_dir))
    assert sum(
        abs(forecast - views) for _, forecast, views in hourly_rows
    ) <= 0.2 * sum(views for _, _, views in hourly_rows)


def test_anomalous_logins_score_higher(spark, tmp_path):
    # A synthetic account that logs in from its home IP every morning.
    home_ip = "198.51.100.1"
    attacker_ip = "198.51.100.2"
    morning = 9 * 3600
    night = 2 * 3600
    normal_logins = [
        (1, home_ip, "success", day * 86_400 + morning) for day in range(40)
    ]
    anomalous_logins = [
        (1, home_ip, "success", night),
        (1, "198.51.100.3", "success", morning),
        (1, home_ip, "fail", morning),
    ]
    attack_logins = [(1, attacker_ip, "fail", night)] * 5
    data_dir = write_data_dir(
        tmp_path, login_log=add_seq(normal_logins + anomalous_logins + attack_logins)
    )
    scores = [
        score
        for _, score in collect_tuples(
            login_anomaly_scores(spark, data_dir), "seq", "score"
        )
    ]
    assert max(scores[:40]) < min(scores[40:43]) and max(scores[40:43]) < min(
        scores[43:]
    )


def test_every_login_gets_one_finite_score(spark, awkward_dir, as_if_large):
    scores = collect_tuples(login_anomaly_scores(spark, awkward_dir), "seq", "score")
    assert [(seq,) for seq, _ in scores] == query(
        awkward_dir, "SELECT seq FROM login_log ORDER BY seq"
    )
    assert all(0 <= score < math.inf for _, score in scores)


@pytest.mark.parametrize(
    "report",
    [
        click_fraud_scores,
        purchase_propensity,
        item_recommendations,
        visitor_segments,
        login_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_data_dir(tmp_path)).collect() == []


def test_forecast_is_zero_without_history(spark, tmp_path):
    assert {
        row[1:]
        for row in collect_tuples(page_view_forecast(spark, write_data_dir(tmp_path)))
    } == {(0.0, 0)}
