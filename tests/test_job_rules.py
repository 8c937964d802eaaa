"""Tests for streaming job business rules, using small synthetic inputs and hand-computed expected results."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickweir.plans.ads.live import AdBlacklist, AdClicksByProvince, WallClockCap
from clickweir.plans.items.live import HotItems, ItemDailyStats
from clickweir.plans.logins import sql as login_sql
from clickweir.plans.logins.live import (
    ConsecutiveFailures,
    FailureBursts,
    FailurePattern,
)
from clickweir.plans.visitors.live import AbandonedCarts, PageViews
from clickweir.plans.web.live import SiteVisits, TopUrls, UrlCountRevisions
from clickweir.session import (
    BATCH_BYTES_SETTING,
    BROADCAST_ROWS_SETTING,
    DEFAULT_BROADCAST_ROWS,
    get_shared_dir,
)
from clickweir.sources.feeds import MalformedLineError
from clickweir.streaming.tables import VersionedTable
from tests.support import (
    assert_matches_sql,
    write_data_dir,
    create_df,
    add_seq,
    collect_tuples,
)


def test_hot_items_break_ties_by_id_and_print_leaderboard_per_window(
    spark, deliver, capsys
):
    job = HotItems.create(spark, size=10, slide=5, top=2, console=True)
    ranking_df = deliver(
        job,
        [
            "1,7,1,pv,101",
            "2,7,1,pv,102",
            "1,8,1,pv,103",
            "1,10,1,pv,106",
            "1,10,1,buy,106",
        ],
    )

    assert collect_tuples(ranking_df) == [
        (105, 1, 7, 2),
        (105, 2, 8, 1),
        (110, 1, 7, 2),
        (110, 2, 8, 1),
        (115, 1, 10, 1),
    ]
    leaderboard = (
        "时间: 1970-01-01 00:01:45.0\nNo.1: 商品ID=7 浏览量=2\nNo.2: 商品ID=8 浏览量=1\n"
        + "=" * 23
    )
    assert collect_tuples(job.leaderboards.read())[0] == (105, leaderboard)
    assert leaderboard in capsys.readouterr().out


def test_late_request_is_dropped_only_from_windows_ended_at_least_61_seconds_ago(
    spark, deliver
):
    job = TopUrls.create(spark, size=10, slide=5)
    requests = [
        ("01:05", "/new"),
        ("00:00", "/kept"),
        ("01:06", "/new"),
        ("00:00", "/late"),
    ]
    ranking_df = deliver(
        job, [f"ip - - 01/01/1970:00:{time} +0000 GET {url}" for time, url in requests]
    )

    assert collect_tuples(ranking_df)[:3] == [
        (5, 1, "/kept", 1),
        (10, 1, "/kept", 1),
        (10, 2, "/late", 1),
    ]
    assert collect_tuples(job.leaderboards.read())[0] == (
        5,
        "时间: 1970-01-01 00:00:05.0\nNo1: url=/kept 访问量=1\n" + "=" * 15,
    )


def test_micro_batch_cleans_up_shared_dir(spark, deliver, as_if_large, tmp_path):
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    job = TopUrls.create(spark, f"{tmp_path}/job", size=5)
    assert collect_tuples(
        deliver(job, ["ip - - 01/01/1970:00:00:01 +0000 GET /"] * 2)
    ) == [(5, 1, "/", 2)]
    assert set(shared_dir.iterdir()) == paths_before


def test_view_late_for_all_windows_does_not_rewrite_rankings(spark, deliver):
    job = HotItems.create(spark, size=10, slide=5, lateness=0)
    deliver(job, ["1,7,1,pv,101", "1,7,1,buy,105", "1,8,1,pv,102", "1,7,1,buy,200"])
    assert collect_tuples(deliver(job, ["1,9,1,pv,103"])) == [
        (105, 1, 7, 1),
        (110, 1, 7, 1),
        (110, 2, 8, 1),
    ]
    assert [path.name for path in Path(job.rankings.path).glob("part=*/*")] == [
        "batch=0"
    ]


def test_url_counts_are_published_on_window_close_and_revised_by_late_events(
    spark, deliver
):
    job = UrlCountRevisions.create(spark, size=5, slide=5, top=1)
    assert (
        collect_tuples(
            deliver(job, [("ip", "", 1, "GET", "/b"), ("ip", "", 6, "GET", "/c")])
        )
        == []
    )
    assert collect_tuples(job.published()) == [(5, "/b", 1)]

    assert collect_tuples(deliver(job, [("ip", "", 2, "GET", "/a")])) == [
        (5, "/a", 0, 1)
    ]
    assert collect_tuples(job.published()) == [(5, "/a", 1), (5, "/b", 1)]
    assert collect_tuples(job.rankings.read())[0] == (5, 1, "/a", 1)


def test_late_request_merges_two_stored_sessions(spark, deliver):
    job = SiteVisits.create(spark)
    assert (
        deliver(
            job, [("ip", "", 3000, "GET", "/in"), ("ip", "", 6600, "GET", "/out")]
        ).count()
        == 2
    )
    assert collect_tuples(deliver(job, [("ip", "", 4800, "GET", "/mid")])) == [
        ("ip", 3000, 6600, 3, "/in", "/out")
    ]


def test_cart_is_overdue_after_one_hour_until_purchase_arrives(spark, deliver):
    job = AbandonedCarts.create(spark)
    deliver(
        job, [(1, 7, 1, "cart", 100), (2, 7, 1, "cart", 3000), (3, 7, 1, "cart", 3701)]
    )
    assert collect_tuples(job.overdue()) == [(1, 1, 7, 100)]
    assert collect_tuples(deliver(job, [(1, 7, 1, "buy", 3700)]), "user_id") == [
        (2,),
        (3,),
    ]


def test_click_cap_warns_once_and_resets_at_midnight(spark, deliver):
    job = AdBlacklist.create(spark, limit=2)
    deliver(job, [f"1,1,north,ford,{ts}" for ts in (86390, 86391)])
    clicks = [(1, 86392), (2, 86394), (1, 86400), (1, 86393)]
    warnings_df = deliver(job, [f"1,{ad},north,ford,{ts}" for ad, ts in clicks])

    assert collect_tuples(warnings_df) == [
        (3, 1, 1, 86392, "Click over 2 times today.")
    ]
    assert collect_tuples(job.passed.read(), "seq") == [(1,), (2,), (4,), (5,)]


@pytest.mark.parametrize(
    "broadcast_rows", [0, DEFAULT_BROADCAST_ROWS], ids=["sorted", "broadcast"]
)
def test_click_cap_state_persists_across_micro_batches_until_evicted(
    spark, deliver, settings, broadcast_rows
):
    def make_click_lines(*user_ts_pairs):
        return [f"{user},1,north,ford,{ts}" for user, ts in user_ts_pairs]

    settings({BROADCAST_ROWS_SETTING: str(broadcast_rows)})
    job = AdBlacklist.create(spark, limit=2, lateness=60)
    deliver(
        job,
        make_click_lines((1, 5), *[(user, 90_000) for user in (1, 2, 2, 3, 3, 3, 3)]),
    )
    warnings_df = deliver(
        job,
        make_click_lines((1, 6), *[(user, 89_000) for user in (3, 2, 1, 1, 1, 2, 4)]),
    )

    assert collect_tuples(warnings_df, "seq", "user_id") == [(7, 3), (11, 2), (13, 1)]
    assert collect_tuples(job.passed.read(), "seq") == [
        (seq,) for seq in (1, 2, 3, 4, 5, 6, 12, 16)
    ]
    assert collect_tuples(job.late.read(), "seq") == [(9,)]


def test_province_counts_exclude_capped_clicks_and_label_console_outputs(
    spark, deliver, capsys
):
    job = AdClicksByProvince.create(
        spark, limit=1, period=0, size=5, slide=5, console=True
    )
    counts_df = deliver(job, ["1,1,north,ford,1", "1,1,south,wick,90000", "2,1,,,2"])
    assert collect_tuples(counts_df) == [(5, "", 1), (5, "north", 1)]
    assert collect_tuples(job.warnings.read(), "seq") == [(2,)]
    stdout = capsys.readouterr().out
    assert stdout.count("count> ") == 2 and stdout.count("blacklist> ") == 1


def test_wall_clock_cap_ignores_event_time(spark, deliver):
    job = WallClockCap.create(spark, limit=2, period=100 * 365 * 86_400)
    deliver(job, ["1,1,north,ford,0", "1,1,north,ford,4000000000"])
    verdicts_df = deliver(
        job, ["1,1,north,ford,90000", "1,2,north,ford,0", "1,1,north,ford,5"]
    )
    assert [row[1] for row in collect_tuples(verdicts_df, "seq", "verdict")] == [
        "pass",
        "pass",
        "warn",
        "pass",
        "drop",
    ]


def test_wall_clock_cap_resets_when_period_ends(spark, deliver):
    job = WallClockCap.create(spark, limit=1, period=1)
    deliver(job, ["1,1,north,ford,0"] * 3)
    time.sleep(1)
    verdicts_df = deliver(job, ["1,1,north,ford,0"] * 2)
    assert [row[1] for row in collect_tuples(verdicts_df, "seq", "verdict")] == [
        "pass",
        "warn",
        "drop",
        "pass",
        "warn",
    ]
    assert collect_tuples(job.warnings.read(), "seq") == [(2,), (5,)]


@pytest.mark.parametrize(
    "detector, alerts",
    [
        (
            ConsecutiveFailures,
            [(1, 100, 101), (1, 101, 102), (2, 100, 100), (6, 104, 100), (7, 100, 101)],
        ),
        (FailurePattern, [(1, 100, 101), (1, 101, 102), (2, 100, 100), (3, 100, 102)]),
    ],
)
def test_login_detectors_emit_different_alerts_for_same_input(
    spark, deliver, detector, alerts
):
    histories = "f100 f101 f102, f100 f100, f100 f102, f100 f103, f100 s101 f101, f104 f100, f100 f101 s100".split(
        ","
    )
    outcomes = {"f": "fail", "s": "success"}
    lines = [
        f"{user},ip,{outcomes[attempt[0]]},{attempt[1:]}"
        for user, history in enumerate(histories, 1)
        for attempt in history.split()
    ]
    assert (
        collect_tuples(
            deliver(detector.create(spark), lines),
            "user_id",
            "first_fail_ts",
            "last_fail_ts",
        )
        == alerts
    )


def test_pending_alert_is_retracted_by_success_between_failures(spark, deliver):
    job = FailurePattern.create(spark)
    assert (
        deliver(
            job, ["1,ip,fail,100", "1,ip,fail,102", "2,ip,fail,100", "2,ip,fail,102"]
        ).count()
        == 2
    )
    assert job.alerts.read().count() == 0

    deliver(job, ["1,ip,success,101", "3,ip,success,107", "2,ip,success,101"])
    assert collect_tuples(job.alerts.read(), "user_id") == [(2,)]
    assert job.pending.read().count() == 0


def test_failure_burst_spanning_micro_batches_is_reported_once(spark, deliver):
    job = FailureBursts.create(spark)
    deliver(
        job,
        [f"{user},ip,fail,{ts}" for ts in (100, 102, 102, 103, 104) for user in (1, 2)]
        + ["3,ip,fail,108"],
    )
    assert collect_tuples(job.alerts.read(), "user_id", "first_fail_ts", "fails") == [
        (1, 100, 3),
        (2, 100, 3),
    ]
    assert collect_tuples(job.pending.read(), "user_id", "first_fail_ts", "fails") == [
        (1, 103, 2),
        (2, 103, 2),
    ]

    bursts_df = deliver(
        job, ["1,ip,fail,105", "2,ip,success,105", "1,ip,fail,103", "3,ip,fail,120"]
    )
    assert collect_tuples(bursts_df, "user_id", "first_fail_ts", "fails") == [
        (1, 100, 3),
        (1, 103, 3),
        (2, 100, 3),
    ]
    assert job.pending.read().count() == 0


def test_consecutive_failures_are_tracked_across_micro_batches(spark, deliver):
    job = ConsecutiveFailures.create(spark, failures=3, within=5)
    deliver(
        job,
        ["1,ip,fail,1", "1,ip,fail,2", "2,ip,fail,1", "2,ip,success,1", "2,ip,fail,2"],
    )
    assert collect_tuples(deliver(job, ["1,ip,fail,5", "2,ip,fail,3"])) == [
        (6, 1, 1, 5, "login fail in 5 seconds.")
    ]


def test_views_beyond_allowed_lateness_are_dropped(spark, deliver, capsys):
    job = PageViews.create(spark, lateness=60, console=True)
    deliver(job, ["1,1,1,pv,3599", "1,1,1,pv,3600", "1,1,1,pv,7200"])
    assert collect_tuples(deliver(job, ["1,1,1,pv,10", "1,1,1,pv,3610"])) == [
        (3600, 1),
        (7200, 2),
        (10800, 1),
    ]
    assert collect_tuples(job.late.read(), "ts") == [(10,)]
    assert "pv count> " in capsys.readouterr().out


def test_strict_job_fails_on_malformed_line_and_resumes_in_lenient_mode(
    spark, deliver, tmp_path
):
    strict_job = PageViews.create(spark, f"{tmp_path}/job", strict=True)
    with pytest.raises(MalformedLineError, match="line 2 is malformed"):
        deliver(strict_job, ["1,1,1,pv,1", "1,1,1,pv"])
    assert collect_tuples(strict_job.result()) == []

    lenient_job = PageViews.create(spark, f"{tmp_path}/job")
    assert collect_tuples(deliver(lenient_job, [])) == [(3600, 1)]
    assert collect_tuples(lenient_job.quarantine.read()) == [(2, "1,1,1,pv", "short")]
    with pytest.raises(ValueError, match="use a new output"):
        deliver(PageViews.create(spark, f"{tmp_path}/job", size=60), [])


@pytest.mark.parametrize(
    "job_class",
    [HotItems, TopUrls, AdClicksByProvince, ConsecutiveFailures, FailurePattern],
)
def test_micro_batch_with_only_malformed_lines_is_quarantined(
    spark, deliver, job_class
):
    job = job_class.create(spark)
    assert collect_tuples(deliver(job, ["broken"])) == []
    assert collect_tuples(job.quarantine.read()) == [(1, "broken", "short")]


def test_merge_does_not_rewrite_partitions_without_new_views(spark, deliver, tmp_path):
    archive_dir = write_data_dir(
        tmp_path / "archive",
        behavior_log=add_seq([(1, 7, 1, "pv", 5), (1, 7, 1, "pv", 86_409)]),
    )
    job = ItemDailyStats.create(spark, f"{tmp_path}/job", archive=archive_dir)
    stats_df = deliver(job, ["1,7,1,pv,86401", "1,8,1,pv,86402"])
    assert collect_tuples(stats_df, "item_id", "views", "last_view_ts") == [
        (7, 1, 5),
        (7, 2, 86_409),
        (8, 1, 86_402),
    ]
    assert [path.name for path in Path(job.stats.path).glob("part=0/*")] == ["batch=-1"]


def test_large_stored_table_is_batched_in_arrival_order(
    spark, awkward_dir, tmp_path, settings
):
    settings(
        {
            BATCH_BYTES_SETTING: str(
                Path(awkward_dir, "login_lines.parquet").stat().st_size * 2 // 3
            )
        }
    )
    alerts_df = ConsecutiveFailures.create(spark, str(tmp_path)).run_stored(awkward_dir)
    assert_matches_sql(alerts_df, login_sql.FEED_CONSECUTIVE_FAILURES, awkward_dir)
    assert len(list(tmp_path.glob("alerts/part=0/batch=*"))) == 2


def test_versioned_table_merge_is_idempotent_and_prunes_only_own_old_versions(
    spark, tmp_path
):
    def increment(table, batch_id):
        table.merge(
            create_df(spark, "n bigint", [(1,)]),
            batch_id,
            lambda df: df.agg(F.sum("n").alias("n")),
        )

    increment(VersionedTable(spark, str(tmp_path), "n bigint"), 0)
    restarted_table = VersionedTable(spark, str(tmp_path), "n bigint")
    for batch_id in (1, 2, 2, 3):
        increment(restarted_table, batch_id)
    assert collect_tuples(restarted_table.read()) == [(4,)]
    assert sorted(path.name for path in tmp_path.glob("part=0/*")) == [
        "batch=0",
        "batch=2",
        "batch=3",
    ]
