"""Registry of the streaming jobs and batch reports available from the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickweir.plans.ads import fraud, restatement
from clickweir.plans.ads import live as ad_jobs
from clickweir.plans.ads import reports as ads
from clickweir.plans.feeds import disorder, ingest, store, transport
from clickweir.plans.items import baskets, recommend
from clickweir.plans.items import live as item_jobs
from clickweir.plans.items import reports as items
from clickweir.plans.logins import anomalies
from clickweir.plans.logins import live as login_jobs
from clickweir.plans.logins import reports as logins
from clickweir.plans.marketing import live as marketing_jobs
from clickweir.plans.marketing import reports as marketing
from clickweir.plans.overview import live as overview_jobs
from clickweir.plans.overview import reports as overview
from clickweir.plans.visitors import live as visitor_jobs
from clickweir.plans.visitors import models as visitor_models
from clickweir.plans.visitors import reports as visitors
from clickweir.plans.web import identity, navigation
from clickweir.plans.web import live as web_jobs
from clickweir.plans.web import reports as web
from clickweir.streaming.job import StreamJob, read_pinned_parameters

JOBS: dict[str, type[StreamJob]] = {
    "hot-items": item_jobs.HotItems,
    "item-daily-stats": item_jobs.ItemDailyStats,
    "page-views": visitor_jobs.PageViews,
    "unique-visitors": visitor_jobs.UniqueVisitors,
    "estimated-visitors": visitor_jobs.EstimatedVisitors,
    "running-daily-visitors": visitor_jobs.RunningDailyVisitors,
    "abandoned-carts": visitor_jobs.AbandonedCarts,
    "behavior-dedup": transport.BehaviorDedup,
    "top-urls": web_jobs.TopUrls,
    "url-count-revisions": web_jobs.UrlCountRevisions,
    "site-visits": web_jobs.SiteVisits,
    "marketing-total": marketing_jobs.MarketingTotal,
    "marketing-by-channel": marketing_jobs.MarketingByChannel,
    "install-state": marketing_jobs.InstallState,
    "ad-clicks-by-province": ad_jobs.AdClicksByProvince,
    "ad-blacklist": ad_jobs.AdBlacklist,
    "wall-clock-cap": ad_jobs.WallClockCap,
    "blacklist-register": ad_jobs.BlacklistRegister,
    "ad-conversions": ad_jobs.AdConversions,
    "consecutive-failures": login_jobs.ConsecutiveFailures,
    "failure-pattern": login_jobs.FailurePattern,
    "failure-bursts": login_jobs.FailureBursts,
    "login-incidents": login_jobs.LoginIncidents,
    "failing-accounts": login_jobs.FailingAccounts,
    "fraud-restatement": restatement.FraudRestatement,
    "closed-windows": overview_jobs.ClosedWindows,
    "alert-outbox": overview_jobs.AlertOutbox,
    "behavior-store": store.BehaviorStore,
}

_REPORTS = [
    ingest.rejected_lines,
    transport.behavior_archive_replay,
    disorder.out_of_order_events,
    disorder.approx_arrival_delay_quantiles,
    items.hot_items_backfill,
    items.hot_items_leaderboard,
    items.hot_items_by_visitors,
    items.hot_item_spells,
    items.item_view_count_history,
    items.hot_items_per_category,
    items.rising_items,
    items.mean_event_time,
    items.next_viewed_items,
    items.purchase_funnel,
    recommend.item_recommendations,
    baskets.basket_rules,
    visitors.hourly_traffic_backfill,
    visitors.sliding_unique_visitors,
    visitors.daily_active_visitors,
    visitors.visitor_retention,
    visitors.visitor_sessions,
    visitors.approx_category_reach,
    visitor_models.purchase_propensity,
    visitor_models.visitor_segments,
    visitor_models.page_view_forecast,
    web.top_urls_backfill,
    web.top_urls_leaderboard,
    web.late_request_audit,
    web.url_lateness_sweep,
    web.top_pages,
    web.url_traffic_spikes,
    web.ip_rate_offenders,
    web.approx_heavy_urls,
    navigation.page_transitions,
    navigation.page_importance,
    navigation.page_click_depth,
    identity.request_identity_job,
    marketing.marketing_rollup,
    marketing.marketing_funnel,
    marketing.install_attribution,
    marketing.install_survival,
    ads.ad_click_verdicts,
    ads.ad_cap_effect_by_province,
    ads.ad_lifetime_cap,
    ads.ad_cap_limit_sweep,
    ads.top_ads_per_province,
    ads.ad_geo_rollup,
    fraud.click_ring_core,
    fraud.click_fraud_scores,
    logins.login_alerts_backfill,
    logins.login_fail_bursts,
    logins.login_fail_streaks,
    logins.login_takeover_pattern,
    logins.password_spray_ips,
    logins.login_attack_clusters,
    anomalies.login_anomaly_scores,
    overview.hourly_site_overview,
    overview.user_risk_report,
]

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__.replace("_", "-"): report for report in _REPORTS
}


def open_job(spark: SparkSession, output: str) -> StreamJob:
    """Recreate the job that writes to `output` from its saved parameters, to read its tables or resume it."""
    parameters = read_pinned_parameters(spark, output)
    job_classes = {
        job_class.__name__: job_class
        for job_class in (*JOBS.values(), transport.TopicTail)
    }
    return job_classes[parameters.pop("job")].create(spark, output, **parameters)
