"""Compare every exact batch report with its brute-force reference SQL and check the physical plans."""

import pytest

from clickweir.plans.ads import reports as ads
from clickweir.plans.ads import sql as ad_sql
from clickweir.plans.feeds import disorder, ingest, transport
from clickweir.plans.feeds import sql as feed_sql
from clickweir.plans.items import baskets
from clickweir.plans.items import reports as items
from clickweir.plans.items import sql as item_sql
from clickweir.plans.logins import reports as logins
from clickweir.plans.logins import sql as login_sql
from clickweir.plans.marketing import reports as marketing
from clickweir.plans.marketing import sql as marketing_sql
from clickweir.plans.overview import reports as overview
from clickweir.plans.overview import sql as overview_sql
from clickweir.plans.visitors import reports as visitors
from clickweir.plans.visitors import sql as visitor_sql
from clickweir.plans.web import identity, navigation
from clickweir.plans.web import reports as web
from clickweir.plans.web import sql as web_sql
from tests.support import assert_matches_sql, write_data_dir, get_executed_plan

SQL_BY_REPORT = {
    ingest.ingest_behavior: feed_sql.TYPED_BEHAVIOR,
    ingest.ingest_access_log: feed_sql.TYPED_REQUESTS,
    ingest.ingest_ad_clicks: feed_sql.TYPED_AD_CLICKS,
    ingest.ingest_logins: feed_sql.TYPED_LOGINS,
    ingest.rejected_lines: feed_sql.REJECTED_LINES,
    ingest.feed_validation_report: feed_sql.FEED_VALIDATION,
    transport.behavior_topic_publish: feed_sql.PUBLISHED_MESSAGES,
    transport.behavior_archive_replay: feed_sql.REPLAYED_LINES,
    disorder.out_of_order_events: feed_sql.OUT_OF_ORDER_EVENTS,
    items.hot_items_backfill: item_sql.HOT_ITEMS,
    items.hot_items_leaderboard: item_sql.HOT_ITEM_LEADERBOARDS,
    items.hot_items_by_visitors: item_sql.HOT_ITEMS_BY_VISITORS,
    items.hot_item_spells: item_sql.HOT_ITEM_STREAKS,
    items.item_view_count_history: item_sql.ITEM_COUNT_HISTORY,
    items.hot_items_per_category: item_sql.HOT_ITEMS_PER_CATEGORY,
    items.rising_items: item_sql.RISING_ITEMS,
    items.mean_event_time: item_sql.MEAN_VIEW_TIMES,
    items.next_viewed_items: item_sql.NEXT_VIEWED_ITEMS,
    items.purchase_funnel: item_sql.PURCHASE_FUNNEL,
    baskets.basket_rules: item_sql.BASKET_RULES,
    visitors.hourly_traffic_backfill: visitor_sql.HOURLY_TRAFFIC,
    visitors.sliding_unique_visitors: visitor_sql.SLIDING_UNIQUE_VISITORS,
    visitors.daily_active_visitors: visitor_sql.DAILY_ACTIVE_VISITORS,
    visitors.visitor_retention: visitor_sql.VISITOR_RETENTION,
    visitors.visitor_sessions: visitor_sql.VISITOR_SESSIONS,
    web.top_urls_backfill: web_sql.TOP_URLS,
    web.top_urls_leaderboard: web_sql.TOP_URL_LEADERBOARDS,
    web.late_request_audit: web_sql.LATE_REQUESTS,
    web.url_lateness_sweep: web_sql.LATENESS_SWEEP,
    web.top_pages: web_sql.TOP_PAGES,
    web.url_traffic_spikes: web_sql.URL_SPIKES,
    web.ip_rate_offenders: web_sql.RATE_OFFENDERS,
    navigation.page_transitions: web_sql.PAGE_TRANSITIONS,
    navigation.page_click_depth: web_sql.PAGE_DEPTHS,
    identity.request_identity_job: web_sql.IDENTIFIED_REQUESTS,
    marketing.marketing_rollup: marketing_sql.HOURLY_ROLLUP,
    marketing.marketing_funnel: marketing_sql.CHANNEL_FUNNEL,
    marketing.install_attribution: marketing_sql.ATTRIBUTED_INSTALLS,
    marketing.install_survival: marketing_sql.INSTALL_SURVIVAL,
    ads.ad_click_verdicts: ad_sql.CLICK_VERDICTS,
    ads.ad_cap_effect_by_province: ad_sql.CAP_EFFECT,
    ads.ad_lifetime_cap: ad_sql.LIFETIME_CAP,
    ads.ad_cap_limit_sweep: ad_sql.LIMIT_SWEEP,
    ads.top_ads_per_province: ad_sql.TOP_ADS,
    ads.ad_geo_rollup: ad_sql.GEO_ROLLUP,
    logins.login_alerts_backfill: login_sql.COMBINED_DETECTOR_ALERTS,
    logins.login_fail_bursts: login_sql.FAILURE_BURSTS,
    logins.login_fail_streaks: login_sql.FAILURE_STREAKS,
    logins.login_takeover_pattern: login_sql.TAKEOVERS,
    logins.password_spray_ips: login_sql.PASSWORD_SPRAYS,
    overview.hourly_site_overview: overview_sql.HOURLY_OVERVIEW,
    overview.user_risk_report: overview_sql.USER_RISKS,
}

parametrize_reports = pytest.mark.parametrize(
    "report", SQL_BY_REPORT, ids=lambda report: report.__name__
)


@parametrize_reports
def test_matches_sql_on_sample_logs(spark, sample_dir, report):
    assert_matches_sql(report(spark, sample_dir), SQL_BY_REPORT[report], sample_dir)


@parametrize_reports
def test_matches_sql_on_edge_cases_with_skew_handling(
    spark, awkward_dir, as_if_large, report
):
    result_df = report(spark, awkward_dir)
    assert_matches_sql(result_df, SQL_BY_REPORT[report], awkward_dir)
    for expensive_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert expensive_operator not in get_executed_plan(result_df)


@parametrize_reports
def test_matches_sql_on_empty_tables(spark, tmp_path, report):
    data_dir = write_data_dir(tmp_path)
    assert_matches_sql(
        report(spark, data_dir), SQL_BY_REPORT[report], data_dir, allow_empty=True
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(items.hot_item_spells(spark, small_dir))
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan
    assert "EqualTo(behavior,pv)" in plan


def test_rankings_apply_partial_limit_before_shuffle(spark, small_dir):
    assert "Partial" in get_executed_plan(ads.top_ads_per_province(spark, small_dir))
