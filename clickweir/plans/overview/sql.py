"""DuckDB reference queries for the cross-source reports."""

from clickweir.plans.sql import (
    CLICKS,
    COUNTED_PROMOTIONS,
    LOGINS,
    archive,
    day_sql,
    failure_pairs_sql,
    sliding_windows_sql,
    period,
    period_end_sql,
    views_sql,
    with_max_event_time_sql,
)

HOURLY_OVERVIEW = f"""
SELECT {period_end_sql(3600)} AS window_end, count(*) FILTER (source = 'view') AS pv, count(DISTINCT visitor) AS uv,
    count(*) FILTER (source = 'request') AS requests, count(*) FILTER (source = 'promotion') AS marketing_cnt,
    count(*) FILTER (source = 'click') AS ad_clicks, count(*) FILTER (source = 'failure') AS login_fails
FROM (
    SELECT 'view' AS source, us, user_id AS visitor FROM {views_sql()}
    UNION ALL SELECT 'request', us, NULL FROM {archive("access_log")}
    UNION ALL SELECT 'promotion', us, NULL FROM {COUNTED_PROMOTIONS}
    UNION ALL SELECT 'click', us, NULL FROM {CLICKS} WHERE click_no <= 100
    UNION ALL SELECT 'failure', us, NULL FROM {archive("login_log", where="event_type = 'fail'")}
) GROUP BY ALL
"""

USER_RISKS = f"""
SELECT user_id, {day_sql()} AS event_day, count(DISTINCT ad_id) AS blacklisted_ads, count(ad_id) AS dropped_clicks,
    count(*) FILTER (ad_id IS NULL) AS login_alerts
FROM (
    SELECT user_id, us, ad_id FROM {CLICKS} WHERE click_no > 100
    UNION ALL SELECT user_id, us, NULL FROM {failure_pairs_sql(LOGINS, "us, seq", 3)}
) GROUP BY ALL
"""


def _closed_windows_sql(
    report: str,
    table: str,
    counted_events: str,
    key: str,
    size: int,
    top_n: int,
    grace: int = 0,
) -> str:
    event_time_advances = f"(SELECT seq, us FROM {with_max_event_time_sql(archive(table))} WHERE newest_us IS NULL OR us > newest_us)"
    on_time_events = f"""(SELECT e.*, c.seq AS closed_seq FROM {sliding_windows_sql(counted_events, size, 5)} e
        ASOF JOIN {event_time_advances} c ON e.end_us + {grace * 1_000_000} <= c.us WHERE e.seq < c.seq)"""
    order_by = f"ORDER BY cnt DESC, {key}"
    return f"""SELECT '{report}' AS report, make_timestamp(end_us) AS window_end, closed_seq,
            list({key}::VARCHAR {order_by})[1:{top_n}] AS subjects, list(cnt {order_by})[1:{top_n}] AS counts
        FROM (SELECT end_us, closed_seq, {key}, count(*) AS cnt FROM {on_time_events} WHERE {key} IS NOT NULL GROUP BY ALL)
        GROUP BY end_us, closed_seq"""


CLOSED_WINDOWS = " UNION ALL ".join(
    [
        _closed_windows_sql(
            "items",
            "behavior_log",
            archive("behavior_log", where="behavior = 'pv'"),
            "item_id",
            3600,
            3,
        ),
        _closed_windows_sql(
            "urls", "access_log", archive("access_log"), "url", 600, 5, grace=61
        ),
        _closed_windows_sql(
            "provinces",
            "ad_click_log",
            f"(FROM {CLICKS} WHERE click_no <= 100)",
            "province",
            3600,
            -1,
        ),
    ]
)

_LOGINS_TRUNCATED_TO_SECONDS = (
    f"(SELECT * REPLACE ({period(1)} * 1000000 AS us) FROM {LOGINS})"
)
_ON_TIME_LOGINS = f"(SELECT * FROM {with_max_event_time_sql(_LOGINS_TRUNCATED_TO_SECONDS)} WHERE newest_us IS NULL OR newest_us - us < 5000000)"
_WARNING_PREFIX = (
    "'Warning(' || user_id || ',' || first_us // 1000000 || ',' || us // 1000000"
)

OUTBOX = f"""
SELECT 'blacklist' AS detector, seq, user_id,
    'BlackListWarning(' || user_id || ',' || ad_id || ',Click over 100 times today.)' AS line
FROM {CLICKS} WHERE click_no = 101
UNION ALL
SELECT 'consecutive', seq, user_id, {_WARNING_PREFIX} || ',login fail in 2 seconds.)'
FROM {failure_pairs_sql(_LOGINS_TRUNCATED_TO_SECONDS, "seq", 2)}
UNION ALL
SELECT 'pattern', seq, user_id, {_WARNING_PREFIX} || ',login fail!)'
FROM {failure_pairs_sql(_ON_TIME_LOGINS, "us, seq", 3)} WHERE us + 5000000 <= (SELECT max(us) FROM {_LOGINS_TRUNCATED_TO_SECONDS})
"""
