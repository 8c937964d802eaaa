"""Check every exact streaming job against its brute-force SQL, in a single run and across restarts and crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickweir.plans.ads import live as ads
from clickweir.plans.ads import restatement
from clickweir.plans.ads import sql as ad_sql
from clickweir.plans.feeds import sql as feed_sql
from clickweir.plans.feeds import transport
from clickweir.plans.items import live as items
from clickweir.plans.items import sql as item_sql
from clickweir.plans.logins import live as logins
from clickweir.plans.logins import sql as login_sql
from clickweir.plans.marketing import live as marketing
from clickweir.plans.marketing import sql as marketing_sql
from clickweir.plans.overview import live as overview
from clickweir.plans.overview import sql as overview_sql
from clickweir.plans.sql import PARSED_FEEDS
from clickweir.plans.visitors import live as visitors
from clickweir.plans.visitors import sql as visitor_sql
from clickweir.plans.web import live as web
from clickweir.plans.web import sql as web_sql
from clickweir.session import BATCH_BYTES_SETTING
from clickweir.streaming import tables
from clickweir.streaming.job import FeedJob
from tests.support import assert_matches_sql, write_data_dir

JOBS = [
    (items.HotItems, items.hot_items_job, item_sql.FEED_HOT_ITEMS),
    (items.HotItems, items.hot_items_on_time_job, item_sql.FEED_HOT_ITEMS_ON_TIME),
    (items.ItemDailyStats, items.item_daily_stats_merge, item_sql.ITEM_DAILY_STATS),
    (visitors.PageViews, visitors.page_views_job, visitor_sql.FEED_PAGE_VIEWS),
    (
        visitors.UniqueVisitors,
        visitors.unique_visitors_job,
        visitor_sql.FEED_UNIQUE_VISITORS,
    ),
    (
        visitors.RunningDailyVisitors,
        visitors.running_daily_visitors_stream,
        visitor_sql.RUNNING_DAILY_VISITORS,
    ),
    (
        visitors.AbandonedCarts,
        visitors.abandoned_carts_stream,
        visitor_sql.ABANDONED_CARTS,
    ),
    (
        transport.BehaviorDedup,
        transport.behavior_dedup_stream,
        feed_sql.DEDUPLICATED_EVENTS,
    ),
    (web.TopUrls, web.top_urls_job, web_sql.FEED_TOP_URLS),
    (web.UrlCountRevisions, web.url_count_revisions_stream, web_sql.REVISED_URL_COUNTS),
    (web.SiteVisits, web.site_visits_stream, web_sql.SITE_VISITS),
    (
        marketing.MarketingTotal,
        marketing.marketing_total_job,
        marketing_sql.SLIDING_TOTALS,
    ),
    (
        marketing.MarketingByChannel,
        marketing.marketing_by_channel_job,
        marketing_sql.SLIDING_CHANNEL_COUNTS,
    ),
    (
        marketing.InstallState,
        marketing.install_state_upsert,
        marketing_sql.INSTALL_STATES,
    ),
    (
        ads.AdClicksByProvince,
        ads.ad_clicks_by_province_job,
        ad_sql.FEED_PROVINCE_COUNTS,
    ),
    (ads.AdBlacklist, ads.ad_blacklist_job, ad_sql.FEED_WARNINGS),
    (ads.BlacklistRegister, ads.blacklist_register_upsert, ad_sql.BLACKLIST_REGISTER),
    (ads.AdConversions, ads.ad_conversions_stream, ad_sql.CONVERSIONS),
    (
        logins.ConsecutiveFailures,
        logins.login_fail_consecutive_job,
        login_sql.FEED_CONSECUTIVE_FAILURES,
    ),
    (
        logins.FailurePattern,
        logins.login_fail_pattern_job,
        login_sql.FEED_FAILURE_PATTERNS,
    ),
    (logins.FailureBursts, logins.login_fail_bursts_job, login_sql.FEED_FAILURE_BURSTS),
    (logins.LoginIncidents, logins.login_incidents_stream, login_sql.INCIDENTS),
    (
        logins.FailingAccounts,
        logins.failing_accounts_feed_job,
        login_sql.FAILING_ACCOUNT_CHANGES,
    ),
    (
        restatement.FraudRestatement,
        restatement.fraud_restatement_job,
        ad_sql.RESTATED_CLICKS,
    ),
    (overview.ClosedWindows, overview.closed_windows_job, overview_sql.CLOSED_WINDOWS),
    (overview.AlertOutbox, overview.alert_outbox_job, overview_sql.OUTBOX),
]

parametrize_jobs = pytest.mark.parametrize(
    "job_class, run_stored, statement", JOBS, ids=[job.__name__ for _, job, _ in JOBS]
)


class Crash(Exception):
    """Simulates a crash of the entire application."""


def inject_crash_after(monkeypatch, target, attr_name):
    """Patch a function to raise `Crash` after it completes."""
    original_func = getattr(target, attr_name)

    def call_then_crash(*args, **kwargs):
        original_func(*args, **kwargs)
        raise Crash

    monkeypatch.setattr(target, attr_name, call_then_crash)


@parametrize_jobs
def test_matches_sql_on_sample_logs(
    spark, sample_dir, job_class, run_stored, statement
):
    assert_matches_sql(run_stored(spark, sample_dir), statement, sample_dir)


def append_source_batch(data_dir, source_dir, table_names, batch_index):
    """Append one third of each source table as a new file, splitting in `seq` order if that column exists."""
    for name in table_names:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table = table.sort_by("seq") if "seq" in table.column_names else table
        Path(data_dir, f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        batch = table[
            len(table) * batch_index // 3 : len(table) * (batch_index + 1) // 3
        ]
        pq.write_table(batch[::-1], f"{data_dir}/{name}.parquet/{batch_index}.parquet")
    return max(
        Path(data_dir, f"{name}.parquet/{batch_index}.parquet").stat().st_size
        for name in table_names
    )


@parametrize_jobs
def test_resume_after_appends_and_crashes_matches_fresh_run(
    spark,
    awkward_dir,
    as_if_large,
    settings,
    tmp_path,
    monkeypatch,
    job_class,
    run_stored,
    statement,
):
    """Append to the inputs twice, crashing the second run midway and the third just before its first commit.

    The third run splits its input into two micro-batches and is resumed with a different micro-batch size.
    """
    data_dir = f"{tmp_path}/data"
    if archive_table := {
        items.ItemDailyStats: "behavior_log",
        restatement.FraudRestatement: "ad_click_log",
    }.get(job_class):
        for batch_index in range(3):
            append_source_batch(data_dir, awkward_dir, [archive_table], batch_index)

    def resume_job():
        return run_stored(
            spark, data_dir, output=f"{tmp_path}/job", partition_seconds=3600
        )

    for batch_index, crash_point in enumerate(
        [None, (tables, "replace_partitions"), (job_class, "process")]
    ):
        added_bytes = append_source_batch(
            data_dir, awkward_dir, job_class.inputs, batch_index
        )
        if crash_point:
            settings({BATCH_BYTES_SETTING: str(added_bytes // batch_index + 1)})
            with monkeypatch.context() as patch, pytest.raises(Crash):
                inject_crash_after(patch, *crash_point)
                resume_job()
            settings({BATCH_BYTES_SETTING: str(10 * added_bytes)})
        result_df = resume_job()

    assert_matches_sql(result_df, statement, awkward_dir)
    if issubclass(job_class, FeedJob):
        quarantine_sql = f"SELECT seq, line, reason FROM {PARSED_FEEDS[job_class.feed.name]} WHERE reason IS NOT NULL"
        assert_matches_sql(
            job_class.create(spark, f"{tmp_path}/job").quarantine.read(),
            quarantine_sql,
            awkward_dir,
        )


def test_quarantine_write_failure_fails_micro_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def crash(*_):
        raise Crash

    job = visitors.UniqueVisitors.create(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(job.quarantine, "append", crash)
        job.run_stored(awkward_dir)

    assert_matches_sql(
        job.run_stored(awkward_dir), visitor_sql.FEED_UNIQUE_VISITORS, awkward_dir
    )
    assert job.quarantine.read().count()


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, tmp_path, job_class, run_stored, statement):
    data_dir = write_data_dir(tmp_path)
    assert_matches_sql(
        run_stored(spark, data_dir), statement, data_dir, allow_empty=True
    )
