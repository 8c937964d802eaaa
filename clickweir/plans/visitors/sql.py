"""DuckDB reference queries for the visitor jobs and reports."""

from clickweir.plans.sql import (
    archive,
    day_sql,
    valid_lines_sql,
    sliding_windows_sql,
    period_end_sql,
    views_sql,
)

_FEED_VIEWS = valid_lines_sql("behavior_lines", where="behavior = 'pv'")
_VISIT_DAYS = f"""(SELECT DISTINCT user_id, {day_sql()} AS event_day, min({day_sql()}) OVER (PARTITION BY user_id) AS cohort_day
    FROM {views_sql("user_id")})"""

FEED_PAGE_VIEWS = f"SELECT {period_end_sql(3600)} AS window_end, count(*) AS pv FROM {_FEED_VIEWS} GROUP BY ALL"

FEED_UNIQUE_VISITORS = f"""
SELECT {period_end_sql(3600)} AS window_end, count(DISTINCT user_id) AS uv FROM {_FEED_VIEWS} GROUP BY ALL
"""

HOURLY_TRAFFIC = f"""
SELECT {period_end_sql(3600)} AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv,
    count(*) / nullif(count(DISTINCT user_id), 0) AS views_per_visitor
FROM {views_sql()} GROUP BY ALL
"""

SLIDING_UNIQUE_VISITORS = f"""
SELECT make_timestamp(end_us) AS window_end, count(DISTINCT user_id) AS uv
FROM {sliding_windows_sql(views_sql("user_id"), 3600, 5)} GROUP BY ALL
"""

RUNNING_DAILY_VISITORS = f"""
WITH seen AS (SELECT user_id, {period_end_sql(3600)} AS window_end, {day_sql()} AS event_day FROM {views_sql()})
SELECT h.window_end, h.event_day, count(*) AS pv_so_far, count(DISTINCT s.user_id) AS uv_so_far
FROM (SELECT DISTINCT window_end, event_day FROM seen) h JOIN seen s
    ON s.event_day = h.event_day AND s.window_end <= h.window_end
GROUP BY ALL
"""

ABANDONED_CARTS = f"""
WITH actions AS {archive("behavior_log", "user_id", "item_id")}
SELECT seq, user_id, item_id, make_timestamp(us) AS cart_ts FROM actions c
WHERE behavior = 'cart' AND NOT EXISTS (
    SELECT 1 FROM actions b
    WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
        AND b.us BETWEEN c.us AND c.us + 3600000000
)
"""

DAILY_ACTIVE_VISITORS = f"""
WITH days AS {_VISIT_DAYS}
SELECT event_day, count(*) AS visitors, count(*) FILTER (event_day = cohort_day) AS new_visitors,
    count(*) FILTER (event_day > cohort_day) AS returning_visitors,
    (SELECT count(DISTINCT user_id) FROM days w
        WHERE w.event_day BETWEEN d.event_day - 6 AND d.event_day) AS visitors_7d
FROM days d GROUP BY event_day
"""

VISITOR_RETENTION = f"""
WITH days AS {_VISIT_DAYS}, sizes AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_size FROM days GROUP BY ALL)
SELECT cohort_day, (event_day - cohort_day)::INT AS days_later, count(*) AS visitors, cohort_size,
    count(*) / cohort_size AS retention
FROM days JOIN sizes USING (cohort_day) GROUP BY cohort_day, event_day, cohort_size
"""

VISITOR_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(us - lag(us) OVER (PARTITION BY user_id ORDER BY us, seq) > 1800000000, true) AS opens
    FROM {archive("behavior_log", "user_id")}
), sessions AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY us, seq) AS session FROM marked
)
SELECT user_id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us)) AS session_end, count(*) AS actions,
    count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
        count(DISTINCT item_id) AS distinct_items
FROM sessions GROUP BY user_id, session
"""
