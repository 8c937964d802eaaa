"""DuckDB reference queries for the login jobs and reports."""

from clickweir.plans.sql import (
    LOGINS,
    archive,
    failure_pairs_sql,
    valid_lines_sql,
    sliding_windows_sql,
    with_max_event_time_sql,
)


def _numbered_attempts_sql(attempts: str) -> str:
    return f"""(SELECT *, coalesce(event_type = 'fail', false) AS failed,
        row_number() OVER (PARTITION BY user_id ORDER BY us, seq) AS n FROM {attempts})"""


def _failure_bursts_sql(attempts: str) -> str:
    """Build a recursive query over each user's attempts that tracks the current burst's start position and time."""
    return f"""
    WITH RECURSIVE attempts AS MATERIALIZED {_numbered_attempts_sql(attempts)},
    walk(user_id, n, failed, opened_n, opened_us, cancelled_n) AS (
        SELECT user_id, n, failed, if(failed, n, NULL), if(failed, us, NULL), NULL::BIGINT FROM attempts WHERE n = 1
        UNION ALL
        SELECT a.user_id, a.n, a.failed,
            CASE WHEN NOT a.failed THEN NULL WHEN a.us <= w.opened_us + 2000000 THEN w.opened_n ELSE a.n END,
            CASE WHEN NOT a.failed THEN NULL WHEN a.us <= w.opened_us + 2000000 THEN w.opened_us ELSE a.us END,
            CASE WHEN NOT a.failed AND a.us <= w.opened_us + 2000000 THEN w.opened_n END
        FROM walk w JOIN attempts a ON a.user_id = w.user_id AND a.n = w.n + 1
    )
    SELECT arg_min(a.seq, a.n) AS first_seq, w.user_id,
        make_timestamp(min(a.us)) AS first_fail_ts, make_timestamp(max(a.us)) AS last_fail_ts,
        count(*) AS fails, 'login fail in 2 seconds for ' || count(*) || ' times.' AS msg
    FROM walk w JOIN attempts a USING (user_id, n)
    WHERE w.failed AND NOT EXISTS (SELECT 1 FROM walk c WHERE c.user_id = w.user_id AND c.cancelled_n = w.opened_n)
    GROUP BY w.user_id, w.opened_n HAVING count(*) >= 2
    """


_FAILURE_TS_COLUMNS = (
    "make_timestamp(first_us) AS first_fail_ts, make_timestamp(us) AS last_fail_ts"
)
_FEED_LOGINS = valid_lines_sql("login_lines")
_ON_TIME_FEED_LOGINS = f"(SELECT * FROM {with_max_event_time_sql(_FEED_LOGINS)} WHERE newest_us IS NULL OR newest_us - us < 5000000)"
_NUMBERED_ATTEMPTS = _numbered_attempts_sql(LOGINS)

FEED_CONSECUTIVE_FAILURES = f"""
SELECT seq, user_id, {_FAILURE_TS_COLUMNS}, 'login fail in 2 seconds.' AS msg FROM {failure_pairs_sql(_FEED_LOGINS, "seq", 2)}
"""

FEED_FAILURE_PATTERNS = f"""
SELECT seq, user_id, {_FAILURE_TS_COLUMNS}, 'login fail!' AS msg FROM {failure_pairs_sql(_ON_TIME_FEED_LOGINS, "us, seq", 3)}
"""

COMBINED_DETECTOR_ALERTS = f"""
SELECT first_seq, seq AS last_seq, user_id, {_FAILURE_TS_COLUMNS}, bool_or(arrival) AS by_arrival,
    bool_or(NOT arrival) AS by_event_time
FROM (
    SELECT *, true AS arrival FROM {failure_pairs_sql(LOGINS, "seq", 2)}
    UNION ALL SELECT *, false FROM {failure_pairs_sql(LOGINS, "us, seq", 3)}
) GROUP BY ALL
"""

FAILURE_BURSTS = _failure_bursts_sql(LOGINS)

FEED_FAILURE_BURSTS = _failure_bursts_sql(_ON_TIME_FEED_LOGINS)

FAILURE_STREAKS = f"""
SELECT seq, user_id, {_FAILURE_TS_COLUMNS}, len(list_distinct(ips))::INT AS ips FROM (
    SELECT *, min(us) OVER five AS first_us, count(*) FILTER (failed) OVER five AS fails, list(ip) OVER five AS ips
    FROM {_NUMBERED_ATTEMPTS} WINDOW five AS (PARTITION BY user_id ORDER BY n ROWS 4 PRECEDING)
) WHERE fails = 5 AND us - first_us < 10000000
"""

TAKEOVERS = f"""
WITH attempts AS MATERIALIZED {_NUMBERED_ATTEMPTS}, successes AS (
    SELECT *, lag(us, 3) OVER w AS third_us,
        coalesce(max(n) FILTER (NOT failed) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS first_n
    FROM attempts WINDOW w AS (PARTITION BY user_id ORDER BY n)
)
SELECT s.seq, s.user_id, s.ip, make_timestamp(s.us) AS success_ts, make_timestamp(f.us) AS first_fail_ts,
    s.n - s.first_n AS fails
FROM successes s JOIN attempts f ON f.user_id = s.user_id AND f.n = s.first_n
WHERE s.event_type = 'success' AND s.n - s.first_n >= 3 AND s.us - s.third_us < 60000000
"""

PASSWORD_SPRAYS = f"""
SELECT make_timestamp(end_us) AS window_end, ip, count(DISTINCT user_id) AS accounts, count(*) AS fails
FROM {sliding_windows_sql(archive("login_log", "user_id", "ip", where="event_type = 'fail'"), 600, 60)}
GROUP BY ALL HAVING accounts >= 10
"""

INCIDENTS = f"""
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT user_id, seq, us, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS n
    FROM {failure_pairs_sql(LOGINS, "seq", 2)}
), walk(user_id, n, us, opened_seq, opened_us) AS (
    SELECT user_id, n, us, seq, us FROM alerts WHERE n = 1
    UNION ALL
    SELECT a.user_id, a.n, a.us,
        if(a.us >= w.opened_us + 900000000, a.seq, w.opened_seq), if(a.us >= w.opened_us + 900000000, a.us, w.opened_us)
    FROM walk w JOIN alerts a ON a.user_id = w.user_id AND a.n = w.n + 1
)
SELECT opened_seq AS first_seq, user_id, make_timestamp(opened_us) AS opened_ts,
    make_timestamp(max(us)) AS last_alert_ts, count(*) AS alerts
FROM walk GROUP BY ALL
"""

FAILING_ACCOUNT_CHANGES = f"""
WITH attempts AS (
    SELECT *, coalesce(event_type = 'fail', false) AS failed, lag(seq) OVER w AS last_seq, lag(us) OVER w AS last_us,
        count(*) FILTER (NOT failed) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell
    FROM {LOGINS} WINDOW w AS (PARTITION BY user_id ORDER BY seq)
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, spell ORDER BY seq) AS n FROM attempts
)
SELECT seq, user_id, CASE WHEN NOT failed THEN 'delete' WHEN n = 1 THEN 'insert' ELSE 'update' END AS change,
    if(failed, n, n - 1) AS fails, make_timestamp(if(failed, us, last_us)) AS last_fail_ts,
    if(n > 1, last_seq, NULL) AS prev_seq
FROM counted WHERE failed OR n > 1
"""
