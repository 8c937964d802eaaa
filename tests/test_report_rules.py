"""Boundary tests for each exact report, using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest

from clickweir.plans.ads import reports as ads
from clickweir.plans.events import read_promotions, read_views
from clickweir.plans.feeds import disorder, ingest
from clickweir.plans.items import baskets
from clickweir.plans.items import reports as items
from clickweir.plans.logins import reports as logins
from clickweir.plans.marketing import reports as marketing
from clickweir.plans.overview import reports as overview
from clickweir.plans.visitors import reports as visitors
from clickweir.plans.web import identity, navigation
from clickweir.plans.web import reports as web
from clickweir.sources.feeds import BEHAVIOR_FEED
from clickweir.sources.sinks import Days
from clickweir.sources.tables import LINES_SCHEMA
from tests.support import (
    write_data_dir,
    create_df,
    add_seq,
    get_executed_plan,
    collect_tuples,
)

DAY = 86_400
FIRST, SECOND, THIRD = (date(1970, 1, day) for day in (1, 2, 3))
SHORT_WINDOW = {"size": 10, "slide": 5}


def make_behavior_events(*rows):
    """Build the `behavior_log` table from `(user, item, behavior, ts)` tuples."""
    return {
        "behavior_log": add_seq(
            [(user, item, 1, behavior, ts) for user, item, behavior, ts in rows]
        )
    }


def make_views(*rows):
    """Build a `behavior_log` table of page views from `(user, item, ts)` tuples."""
    return make_behavior_events(*[(user, item, "pv", ts) for user, item, ts in rows])


def make_requests(*rows):
    """Build the `access_log` table from `(ip, url, ts)` tuples."""
    return {"access_log": add_seq([(ip, "", ts, "GET", url) for ip, url, ts in rows])}


def make_ad_clicks(*rows):
    """Build the `ad_click_log` table from `(user, ad, province, ts)` tuples."""
    return {
        "ad_click_log": add_seq(
            [(user, ad, province, "ford", ts) for user, ad, province, ts in rows]
        )
    }


def make_login_attempts(*histories):
    """Build `login_log` from one string per user (IDs start at 1): `f7` is a failure at second 7, `s7` a success."""
    outcomes = {"f": "fail", "s": "success"}
    attempts = [
        (user, token)
        for user, history in enumerate(histories, 1)
        for token in history.split()
    ]
    return {
        "login_log": add_seq(
            [
                (user, "a", outcomes[token[0]], float(token[1:]))
                for user, token in attempts
            ]
        )
    }


def make_promotions(*rows):
    """Build the `marketing_events` table from `(user, behavior, channel, ts)` tuples."""
    return {"marketing_events": [(*row, round(ts * 1000)) for *row, ts in rows]}


def make_rule_case(case_id, report, tables, expected, **options):
    return pytest.param(report, tables, options, expected, id=case_id)


CASES = [
    make_rule_case(
        "a view at a window's end is in the next one",
        items.hot_items_backfill,
        make_views((1, 7, 4.9), (1, 8, 5), (1, 8, 5)),
        [(5, 1, 7, 1), (10, 1, 8, 2), (15, 1, 8, 2)],
        top=1,
        **SHORT_WINDOW,
    ),
    make_rule_case(
        "reloads do not outrank a second viewer",
        items.hot_items_by_visitors,
        make_views(*[(1, 7, 1)] * 5, (1, 8, 1), (2, 8, 1)),
        [(5, 1, 8, 2), (10, 1, 8, 2)],
        top=1,
        **SHORT_WINDOW,
    ),
    make_rule_case(
        "one window off the list ends a spell",
        items.hot_item_spells,
        make_views((1, 7, 0), (1, 7, 10), (1, 7, 25)),
        [(7, 5, 20, 1, 1), (7, 30, 35, 1, 1)],
        **SHORT_WINDOW,
    ),
    make_rule_case(
        "a view that replaces another continues the stretch",
        items.item_view_count_history,
        make_views((1, 7, 0), (1, 7, 10), (1, 7, 15)),
        [(7, 5, 15, 1), (7, 20, 20, 2), (7, 25, 25, 1)],
        **SHORT_WINDOW,
    ),
    make_rule_case(
        "a category's total includes the items off its list",
        items.hot_items_per_category,
        make_views((1, 8, 0), (1, 7, 3599)),
        [(3600, 1, 1, 7, 1, 2)],
        top=1,
    ),
    make_rule_case(
        "an equal hour is no rise and an empty one counts as 0",
        items.rising_items,
        make_views((1, 7, 0), (1, 7, 3600), (1, 7, 10_800)),
        [(3600, 1, 7, 1, 0, 1), (14_400, 1, 7, 1, 0, 1)],
    ),
    make_rule_case(
        "the mean is truncated",
        items.mean_event_time,
        make_views((1, 7, 1), (1, 7, 2)),
        [(3600, 7, 2, 1.0)],
    ),
    make_rule_case(
        "a next view may be exactly 30 minutes later",
        items.next_viewed_items,
        make_views((1, 7, 0), (1, 8, 1800), (1, 9, 3601)),
        [(7, 1, 8, 1)],
    ),
    make_rule_case(
        "a purchase before the cart is not the funnel's end",
        items.purchase_funnel,
        make_behavior_events(
            (1, 7, "pv", 5), (1, 7, "buy", 5), (1, 7, "cart", 5), (2, 7, "buy", 5)
        ),
        [(7, 1, 1, 0)],
    ),
    make_rule_case(
        "a set needs three baskets",
        baskets.basket_rules,
        make_behavior_events(
            *[
                (user, item, "fav", None)
                for user in (1, 2, 3)
                for item in (9, 10, 20 + user // 3)
            ],
            (4, 9, "buy", 0),
        ),
        [("10", 9, 3, 0.75, 1.0, 1.0), ("9", 10, 3, 0.75, 0.75, 1.0)],
    ),
    make_rule_case(
        "a view without a user is no visitor",
        visitors.hourly_traffic_backfill,
        make_views((1, 7, 3599), (None, 7, 3599), (None, 7, 3600)),
        [(3600, 2, 1, 2.0), (7200, 1, 0, None)],
    ),
    make_rule_case(
        "a visitor counts once in overlapping windows",
        visitors.sliding_unique_visitors,
        make_views((1, 7, 4), (1, 7, 5), (2, 7, 9)),
        [(5, 1), (10, 2), (15, 2)],
        **SHORT_WINDOW,
    ),
    make_rule_case(
        "a week has seven days",
        visitors.daily_active_visitors,
        make_views((1, 7, 0), (2, 7, 6 * DAY), (2, 7, 7 * DAY)),
        [
            (FIRST, 1, 1, 0, 1),
            (date(1970, 1, 7), 1, 1, 0, 2),
            (date(1970, 1, 8), 1, 0, 1, 1),
        ],
    ),
    make_rule_case(
        "a second past midnight is a return",
        visitors.visitor_retention,
        make_views((1, 7, DAY - 1), (1, 7, DAY), (2, 7, 0)),
        [(FIRST, 0, 2, 2, 1.0), (FIRST, 1, 1, 2, 0.5)],
    ),
    make_rule_case(
        "a pause of exactly 30 minutes stays in the session",
        visitors.visitor_sessions,
        make_views((1, 7, 0), (1, 8, 1800), (1, 8, 3601)),
        [(1, 0, 1800, 2, 2, 0, 2), (1, 3601, 3601, 1, 1, 0, 1)],
    ),
    make_rule_case(
        "tied URLs go by code point",
        web.top_urls_backfill,
        make_requests(("a", "/a", 0), ("a", "/B", 0)),
        [(5, 1, "/B", 1), (10, 1, "/B", 1)],
        top=1,
        **SHORT_WINDOW,
    ),
    make_rule_case(
        "a window closes one second after its end and is lost after 61",
        web.late_request_audit,
        make_requests(*[("a", "/", ts) for ts in (5, 0, 6, 0, 66, 0)]),
        [(4, "/", 0, 6, 1, 1, 0), (6, "/", 0, 66, 0, 1, 1)],
        **SHORT_WINDOW,
    ),
    make_rule_case(
        "one more second of lateness saves a window",
        web.url_lateness_sweep,
        make_requests(("a", "/", 11), ("a", "/", 0)),
        [(0, 2, 0, 1, 0.5), (1, 2, 1, 0, 0.25), (6, 2, 0, 0, 0.0)],
        bounds=[0, 1, 6],
        **SHORT_WINDOW,
    ),
    make_rule_case(
        "query strings are cut and static files left out",
        web.top_pages,
        make_requests(("a", "/a?x", 0), ("b", "/a", 0), ("a", "/a.css", 0)),
        [(FIRST, 1, "/a", 2, 2)],
    ),
    make_rule_case(
        "exactly five times the earlier rate is a spike",
        web.url_traffic_spikes,
        make_requests(
            *[("a", "/a", 0)] * 6,
            *[("a", "/b", 0)] * 7,
            *[("a", url, 3600) for url in ("/a", "/b")] * 5,
        ),
        [(600, "/a", 6, 0), (600, "/b", 7, 0), (4200, "/a", 5, 6)],
        at_least=5,
    ),
    make_rule_case(
        "exactly 60 requests in a minute are allowed",
        web.ip_rate_offenders,
        make_requests(
            *[(ip, "/", 0) for ip in "ab"] * 60, ("a", "/", 60), ("b", "/", 59)
        ),
        [("b", FIRST, 1)],
    ),
    make_rule_case(
        "a reload is no move and a move may take 30 minutes",
        navigation.page_transitions,
        make_requests(
            ("a", "/", 0), ("a", "/", 1), ("a", "/a", 1801), ("a", "/b", 3602)
        ),
        [("/", "/a", 1, 1.0)],
    ),
    make_rule_case(
        "a sign-in serves from its own instant to exactly a day later",
        identity.request_identity_job,
        make_login_attempts("s5", "s5 f6")
        | make_requests(*[("a", "/", ts) for ts in (4, 5, DAY + 5, DAY + 6)]),
        [
            (1, "a", 4, "GET", "/", None, None, 0),
            (2, "a", 5, "GET", "/", 2, 2, 2),
            (3, "a", DAY + 5, "GET", "/", 2, 2, 2),
            (4, "a", DAY + 6, "GET", "/", None, None, 0),
        ],
    ),
    make_rule_case(
        "only an uninstall in upper case is left out",
        marketing.marketing_rollup,
        make_promotions(
            ("u", "UNINSTALL", "store", 0), ("u", "uninstall", "store", 3599.999)
        ),
        [
            (3600, "behavior", "app marketing", "uninstall", 1, 1),
            (3600, "channel", "store", "total", 1, 1),
            (3600, "channel_behavior", "store", "uninstall", 1, 1),
            (3600, "total", "app marketing", "total", 1, 1),
        ],
    ),
    make_rule_case(
        "a step may share its instant with the one before but not precede it",
        marketing.marketing_funnel,
        make_promotions(
            ("u", "CLICK", "mail", 5),
            ("u", "DOWNLOAD", "store", 5),
            ("u", "INSTALL", "store", 4.999),
        ),
        [("mail", 1, 1, 0, 0)],
    ),
    make_rule_case(
        "a click exactly a day before earns the install",
        marketing.install_attribution,
        make_promotions(
            *[(user, "CLICK", "mail", 0) for user in "uv"],
            ("u", "INSTALL", "", DAY),
            ("v", "INSTALL", "", DAY + 1),
        ),
        [("u", DAY, "mail", 0), ("v", DAY + 1, None, None)],
    ),
    make_rule_case(
        "an earlier uninstall does not end an install",
        marketing.install_survival,
        make_promotions(
            *[(user, "INSTALL", "mail", 10) for user in "uv"],
            *[
                ("u", "UNINSTALL", "", 3609.999),
                ("v", "UNINSTALL", "", 9),
                ("w", "CLICK", "", 3610),
            ],
        ),
        [("mail", 0, 2, 1, 0, 0.5), ("mail", 1, 1, 0, 1, 0.5)],
    ),
    make_rule_case(
        "the first click over the limit warns",
        ads.ad_click_verdicts,
        make_ad_clicks(*[(1, 5, "north", ts) for ts in (9, 8, 7, DAY)]),
        [
            (1, 1, 5, 9, 1, "pass"),
            (2, 1, 5, 8, 2, "warn"),
            (3, 1, 5, 7, 3, "drop"),
            (4, 1, 5, DAY, 1, "pass"),
        ],
        limit=1,
    ),
    make_rule_case(
        "the cap reaches across hours and provinces",
        ads.ad_cap_effect_by_province,
        make_ad_clicks((1, 5, "north", 3600), (1, 5, "south", 3599)),
        [(3600, "south", 0, 1, 1), (7200, "north", 1, 0, 0)],
        limit=1,
    ),
    make_rule_case(
        "without a reset the next day's click is over the limit",
        ads.ad_lifetime_cap,
        make_ad_clicks(
            (1, 5, "north", DAY - 1), (1, 5, "north", DAY), (2, 5, "north", 0)
        ),
        [(1, 5, 2, 2, DAY, 1, 0)],
        limit=1,
    ),
    make_rule_case(
        "a limit that drops nothing has a row of zeros",
        ads.ad_cap_limit_sweep,
        make_ad_clicks(*[(1, 5, "north", 0)] * 3)
        | {"ad_user_reviews": [(1, True, False)]},
        [(1, 2, 1, 1, 1, 0), (3, 0, 0, 0, 0, 0)],
        limits=[1, 3],
    ),
    make_rule_case(
        "dropped clicks do not lift an ad",
        ads.top_ads_per_province,
        make_ad_clicks(*[(1, 6, "north", 0)] * 3, (2, 5, "north", 0)),
        [(FIRST, "north", 1, 5, 1, 1), (FIRST, "north", 2, 6, 1, 1)],
        limit=1,
    ),
    make_rule_case(
        "a null province is not the total",
        ads.ad_geo_rollup,
        make_ad_clicks((1, 5, None, 0), (1, 6, None, 0)),
        [
            (FIRST, grain, None, city, 2, 1)
            for grain, city in (("city", "ford"), ("province", None), ("total", None))
        ],
    ),
    make_rule_case(
        "failures two seconds apart alert by event time only",
        logins.login_alerts_backfill,
        make_login_attempts("f0 f2", "f0 f3", "f9 f0"),
        [(1, 2, 1, 0, 2, False, True), (5, 6, 3, 9, 0, True, False)],
    ),
    make_rule_case(
        "a day's alerts may start the day before or arrive after a later day's failure",
        logins.login_alerts_backfill,
        make_login_attempts(
            f"f{DAY - 2} f{DAY}", f"f{3 * DAY} f{DAY}", f"f{DAY} s0 f{DAY + 9}", "f0 f0"
        ),
        [(1, 2, 1, DAY - 2, DAY, False, True), (3, 4, 2, 3 * DAY, DAY, True, False)],
        days=Days(SECOND, SECOND),
    ),
    make_rule_case(
        "a burst takes its second second, and a success then cancels it",
        logins.login_fail_bursts,
        make_login_attempts("f0 f2 f3", "f0 f1 s2"),
        [(1, 1, 0, 2, 2, "login fail in 2 seconds for 2 times.")],
    ),
    make_rule_case(
        "a streak must take under ten seconds",
        logins.login_fail_streaks,
        make_login_attempts("f0 f1 f2 f3 f10 f10"),
        [(6, 1, 1, 10, 1)],
    ),
    make_rule_case(
        "a takeover needs three failures in under a minute",
        logins.login_takeover_pattern,
        make_login_attempts("f0 f1 f2 s60", "f0 f1 f2 s59"),
        [(8, 2, "a", 59, 0, 3)],
    ),
    make_rule_case(
        "exactly enough accounts are a spray",
        logins.password_spray_ips,
        make_login_attempts("f0 f1", "f5"),
        [(10, "a", 2, 3)],
        accounts=2,
        **SHORT_WINDOW,
    ),
    make_rule_case(
        "an hour that one source has shows zeros for the others",
        overview.hourly_site_overview,
        make_views((1, 7, 3599)) | make_login_attempts("f3600 s3600"),
        [(3600, 1, 1, 0, 0, 0, 0), (7200, 0, 0, 0, 0, 0, 1)],
    ),
    make_rule_case(
        "an alert belongs to the day of its last failure",
        overview.user_risk_report,
        make_ad_clicks(*[(1, 5, "north", 0)] * 2)
        | make_login_attempts(f"f{DAY - 1} f{DAY}"),
        [(1, FIRST, 1, 1, 0), (1, SECOND, 0, 0, 1)],
        limit=1,
    ),
    make_rule_case(
        "an equal time is in order, and an hour closes at its end",
        disorder.out_of_order_events,
        make_views(*[(1, 7, ts) for ts in (3599, 3599, 1, 3600, 2)]),
        [
            ("behavior_log", 3, 1, 3599, 3598, False),
            ("behavior_log", 5, 2, 3600, 3598, True),
        ],
    ),
]


@pytest.mark.parametrize("report, tables, options, expected", CASES)
def test_report_boundary_conditions(spark, tmp_path, report, tables, options, expected):
    rows = collect_tuples(report(spark, write_data_dir(tmp_path, **tables), **options))
    assert [row[: len(expected[0])] for row in rows] == expected


def test_backfill_prunes_partitions_outside_date_range(spark, tmp_path, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    lines_df = create_df(
        spark,
        LINES_SCHEMA,
        add_seq([f"1,7,1,pv,{ts}" for ts in (0, 2 * DAY - 1, 2 * DAY, 3 * DAY)]),
    )
    ingest.ingest(lines_df, BEHAVIOR_FEED, str(tmp_path), "load")
    views_df = read_views(spark, str(tmp_path), days=Days(THIRD, THIRD), lead_in=1)
    assert collect_tuples(views_df, "seq") == [(2,), (3,)]
    partition_filters = (
        get_executed_plan(views_df)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )
    assert f">= {SECOND}" in partition_filters and f"<= {THIRD}" in partition_filters


def test_promotions_date_filter_is_pushed_down_as_epoch_millis(
    spark, small_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(read_promotions(spark, small_dir, Days(SECOND, SECOND)))
    assert "GreaterThanOrEqual(ts_ms,86400000), LessThan(ts_ms,172800000)" in plan


def test_rerun_removes_stale_sketches_for_day_without_views(spark, tmp_path):
    output_path = f"{tmp_path}/sketches"
    visitors.approx_category_reach(
        spark,
        write_data_dir(tmp_path, **make_views((1, 7, 0), (2, 7, DAY))),
        output_path,
    )
    reach_df = visitors.approx_category_reach(
        spark, write_data_dir(tmp_path), output_path, Days(SECOND, SECOND)
    )
    assert collect_tuples(reach_df) == [(FIRST, 1, 1, 1)]
