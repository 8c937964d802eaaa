"""DuckDB reference queries for the access log jobs and reports."""

from clickweir.plans.sql import (
    archive,
    day_sql,
    valid_lines_sql,
    sliding_windows_sql,
    period_end_sql,
    ranking,
    with_max_event_time_sql,
)

_REQUESTS = archive("access_log", "url")
_WINDOWS_WITH_MAX_EVENT_TIME = sliding_windows_sql(
    with_max_event_time_sql(_REQUESTS), 600, 5
)
_ON_TIME = "(newest_us IS NULL OR newest_us < end_us + 1000000)"
_WITHIN_ALLOWED_LATENESS = "(newest_us IS NULL OR newest_us < end_us + 61000000)"

_STATIC_FILE_PATTERN = r"\.([cC][sS][sS]|[jJ][sS]|[iI][cC][oO]|[pP][nN][gG]|[jJ][pP][gG]|[gG][iI][fF]|[sS][vV][gG])$"
_PAGE_REQUESTS = f"""(
SELECT * FROM (SELECT *, regexp_extract(url, '^[^?#]*') AS page FROM {_REQUESTS})
WHERE page <> '' AND NOT regexp_matches(page, '{_STATIC_FILE_PATTERN}')
)"""

_FEED_WINDOWS = sliding_windows_sql(
    with_max_event_time_sql(valid_lines_sql("access_lines")), 600, 5
)

FEED_TOP_URLS = ranking(
    f"(SELECT * FROM {_FEED_WINDOWS} WHERE {_WITHIN_ALLOWED_LATENESS})", "url", 5
)

TOP_URLS = ranking(sliding_windows_sql(_REQUESTS, 600, 5), "url", 5)

TOP_URL_LEADERBOARDS = f"""
SELECT window_end,
    '时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
    || string_agg('No' || rank || ': url=' || url || ' 访问量=' || cnt, chr(10) ORDER BY rank)
    || chr(10) || repeat('=', 15) AS board
FROM ({TOP_URLS}) GROUP BY window_end
"""

URL_COUNTS = f"""
SELECT make_timestamp(end_us) AS window_end, url, count(*) FILTER ({_ON_TIME}) AS first_cnt, count(*) AS final_cnt
FROM {_WINDOWS_WITH_MAX_EVENT_TIME} WHERE {_WITHIN_ALLOWED_LATENESS} GROUP BY ALL
"""

REVISED_URL_COUNTS = f"SELECT * FROM ({URL_COUNTS}) WHERE final_cnt > first_cnt"

LATE_REQUESTS = f"""
SELECT seq, url, make_timestamp(us) AS ts, make_timestamp(newest_us) AS newest_ts,
    count(*) FILTER ({_ON_TIME})::INT AS on_time_windows,
    count(*) FILTER ({_WITHIN_ALLOWED_LATENESS} AND NOT {_ON_TIME})::INT AS revised_windows,
    count(*) FILTER (NOT {_WITHIN_ALLOWED_LATENESS})::INT AS lost_windows
FROM {_WINDOWS_WITH_MAX_EVENT_TIME} GROUP BY seq, url, us, newest_us HAVING on_time_windows < 120
"""

LATENESS_SWEEP = f"""
WITH losses AS (
    SELECT lateness_s, seq, count(*) FILTER (newest_us >= end_us + (1 + lateness_s::BIGINT) * 1000000) AS lost
    FROM (SELECT *, unnest([0, 15, 30, 60, 300, 1800, 7200]) AS lateness_s FROM {_WINDOWS_WITH_MAX_EVENT_TIME}) GROUP BY ALL
)
SELECT lateness_s, count(*) AS requests, count(*) FILTER (lost BETWEEN 1 AND 119) AS partly_lost,
    count(*) FILTER (lost = 120) AS wholly_lost, sum(lost) / (120 * count(*)) AS lost_share
FROM losses GROUP BY lateness_s
"""

SITE_VISITS = f"""
WITH marked AS (
    SELECT *, coalesce(us - lag(us) OVER (PARTITION BY ip ORDER BY us, seq) > 1800000000, true) AS opens
    FROM {archive("access_log", "ip", "url")}
), visits AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY us, seq) AS visit FROM marked
)
SELECT ip, make_timestamp(min(us)) AS visit_start, make_timestamp(max(us)) AS visit_end, count(*) AS requests,
    first(url ORDER BY us, seq) AS entry_url, last(url ORDER BY us, seq) AS exit_url
FROM visits GROUP BY ip, visit
"""

TOP_PAGES = f"""
WITH counts AS (
    SELECT {day_sql()} AS event_day, page, count(*) AS requests, count(DISTINCT ip) AS ips FROM {_PAGE_REQUESTS} GROUP BY ALL
)
SELECT event_day, row_number() OVER (PARTITION BY event_day ORDER BY requests DESC, page)::INT AS rank, page,
    requests, ips
FROM counts QUALIFY rank <= 20
"""

URL_SPIKES = f"""
WITH counts AS (SELECT {period_end_sql(600)} AS window_end, url, count(*) AS cnt FROM {_REQUESTS} GROUP BY ALL)
SELECT c.window_end, c.url, c.cnt, coalesce(sum(p.cnt), 0)::BIGINT AS prev_hour_cnt
FROM counts c
LEFT JOIN counts p ON p.url = c.url AND p.window_end < c.window_end AND p.window_end >= c.window_end - INTERVAL 1 HOUR
WHERE c.cnt >= 20 GROUP BY ALL HAVING 6 * c.cnt >= 5 * prev_hour_cnt
"""

RATE_OFFENDERS = f"""
WITH loads AS (
    SELECT ip, us, count(*) OVER (PARTITION BY ip ORDER BY us RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS load
    FROM {archive("access_log", "ip")}
)
SELECT ip, {day_sql()} AS event_day, count(*) AS over_requests, make_timestamp(min(us)) AS first_over_ts,
    max(load) AS peak_load
FROM loads WHERE load > 60 GROUP BY ALL
"""

PAGE_TRANSITIONS = f"""
WITH steps AS (
    SELECT page AS from_page, lead(page) OVER w AS to_page, lead(us) OVER w - us AS pause
    FROM {_PAGE_REQUESTS} WHERE ip IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY us, seq)
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps WHERE from_page <> to_page AND pause <= 1800000000 GROUP BY from_page, to_page
"""

PAGE_DEPTHS = f"""
WITH RECURSIVE pages AS MATERIALIZED (
    SELECT page, count(*) AS requests FROM {_PAGE_REQUESTS} WHERE ip IS NOT NULL GROUP BY page
), moves AS MATERIALIZED ({PAGE_TRANSITIONS}),
levels(depth, frontier, seen) AS (
    SELECT 0, ['/'], ['/']
    UNION ALL
    SELECT depth + 1, list(DISTINCT to_page), seen || list(DISTINCT to_page)
    FROM (SELECT depth, seen, unnest(frontier) AS from_page FROM levels) JOIN moves USING (from_page)
    WHERE NOT list_contains(seen, to_page) GROUP BY depth, seen
)
SELECT page, depth, requests FROM pages LEFT JOIN (SELECT depth, unnest(frontier) AS page FROM levels) USING (page)
"""

IDENTIFIED_REQUESTS = """
SELECT a.seq, a.ip, a.ts, a.method, a.url, first(l.user_id ORDER BY l.ts DESC, l.seq DESC) AS user_id,
    first(l.seq ORDER BY l.ts DESC, l.seq DESC) AS login_seq, count(DISTINCT l.user_id) AS accounts
FROM access_log a LEFT JOIN (
    SELECT * FROM login_log WHERE event_type = 'success' AND user_id IS NOT NULL AND ip NOT IN ('', '-')
) l ON l.ip = a.ip AND epoch_us(l.ts) BETWEEN epoch_us(a.ts) - 86400000000 AND epoch_us(a.ts)
GROUP BY a.seq, a.ip, a.ts, a.method, a.url
"""
