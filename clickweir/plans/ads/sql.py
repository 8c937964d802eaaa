"""DuckDB reference queries for the expected output of the ad jobs and reports."""

from clickweir.plans.sql import (
    CLICKS,
    archive,
    day_sql,
    valid_lines_sql,
    sliding_windows_sql,
    numbered_clicks_sql,
    period_end_sql,
)

_FEED_CLICKS = numbered_clicks_sql(valid_lines_sql("ad_click_lines"))
_PASSED_CLICKS = f"(SELECT * FROM {CLICKS} WHERE click_no <= 100)"

FEED_WARNINGS = f"""
SELECT seq, user_id, ad_id, make_timestamp(us) AS ts, 'Click over 100 times today.' AS msg FROM {_FEED_CLICKS}
WHERE click_no = 101
"""

FEED_PROVINCE_COUNTS = f"""
SELECT make_timestamp(end_us) AS window_end, province, count(*) AS cnt
FROM {sliding_windows_sql(_FEED_CLICKS, 3600, 5)} WHERE click_no <= 100 GROUP BY ALL
"""

CLICK_VERDICTS = f"""
SELECT seq, user_id, ad_id, make_timestamp(us) AS ts, click_no,
    CASE WHEN click_no <= 100 THEN 'pass' WHEN click_no = 101 THEN 'warn' ELSE 'drop' END AS verdict
FROM {CLICKS}
"""

CAP_EFFECT = f"""
SELECT {period_end_sql(3600)} AS window_end, province, count(*) FILTER (click_no <= 100) AS passed,
    count(*) FILTER (click_no > 100) AS dropped, count(DISTINCT user_id) FILTER (click_no > 100) AS capped_users
FROM {CLICKS} GROUP BY ALL
"""

LIFETIME_CAP = f"""
SELECT user_id, ad_id, count(*) AS total_clicks, list(seq ORDER BY seq)[101] AS warn_seq,
    make_timestamp(list(us ORDER BY seq)[101]) AS warn_ts, count(*) - 100 AS dropped,
    count(*) FILTER (click_no > 100) AS dropped_with_reset
FROM {CLICKS} GROUP BY user_id, ad_id HAVING count(*) > 100
"""

LIMIT_SWEEP = f"""
SELECT click_limit, count(seq) AS dropped_clicks, count(*) FILTER (click_no = click_limit + 1) AS warnings,
    count(DISTINCT user_id) AS capped_users,
    count(DISTINCT user_id) FILTER (is_fraud AND NOT held_out) AS capped_fraud,
    count(DISTINCT user_id) FILTER (NOT is_fraud AND NOT held_out) AS capped_honest
FROM {CLICKS} LEFT JOIN ad_user_reviews USING (user_id)
RIGHT JOIN (SELECT unnest([5, 10, 20, 50, 100, 200, 500]) AS click_limit) ON click_no > click_limit
GROUP BY click_limit
"""

BLACKLIST_REGISTER = f"""
SELECT user_id, count(*) FILTER (click_no = 101) AS warnings, count(DISTINCT ad_id) AS warned_ads,
    count(DISTINCT {day_sql()}) AS warned_days,
    make_timestamp(min(us) FILTER (click_no = 101)) AS first_warn_ts,
    make_timestamp(max(us) FILTER (click_no = 101)) AS last_warn_ts, count(*) AS dropped_clicks
FROM {CLICKS} WHERE click_no > 100 GROUP BY user_id
"""

CONVERSIONS = f"""
SELECT b.seq AS buy_seq, b.user_id, b.item_id, make_timestamp(b.us) AS buy_ts, c.seq AS click_seq, c.ad_id,
    make_timestamp(c.us) AS click_ts
FROM {archive("behavior_log", "user_id", where="behavior = 'buy'")} b
JOIN {_PASSED_CLICKS} c ON c.user_id = b.user_id AND c.us BETWEEN b.us - 3600000000 AND b.us
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.us DESC, c.seq DESC) = 1
"""

TOP_ADS = f"""
WITH counts AS (
    SELECT {day_sql()} AS event_day, province, ad_id, count(*) AS cnt, count(DISTINCT user_id) AS users
    FROM {_PASSED_CLICKS} WHERE province IS NOT NULL GROUP BY ALL
)
SELECT event_day, province,
    row_number() OVER (PARTITION BY event_day, province ORDER BY cnt DESC, ad_id)::INT AS rank, ad_id, cnt, users
FROM counts QUALIFY rank <= 3
"""

GEO_ROLLUP = " UNION ALL ".join(
    f"""SELECT {day_sql()} AS event_day, '{grain}' AS grain, {province} AS province, {city} AS city,
        count(*) AS cnt, count(DISTINCT user_id) AS users
    FROM {_PASSED_CLICKS} c GROUP BY ALL"""
    for grain, province, city in (
        ("city", "c.province", "c.city"),
        ("province", "c.province", "NULL::VARCHAR"),
        ("total", "NULL::VARCHAR", "NULL::VARCHAR"),
    )
)

RESTATED_CLICKS = f"""
SELECT {day_sql()} AS event_day, ad_id, count(*) AS published, count(*) FILTER (is_fraud) AS withdrawn,
    published - withdrawn AS net, count(DISTINCT user_id) FILTER (is_fraud) AS fraud_users
FROM {_PASSED_CLICKS} LEFT JOIN ad_user_reviews USING (user_id) GROUP BY 1, 2
"""
