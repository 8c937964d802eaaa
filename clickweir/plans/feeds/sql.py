"""DuckDB reference queries for the expected output of the feed jobs."""

from clickweir.plans.sql import (
    PARSED_FEEDS,
    archive,
    valid_lines_sql,
    period,
    with_max_event_time_sql,
)

TYPED_BEHAVIOR = f"""
SELECT seq, user_id, item_id, category_id, behavior, make_timestamp(us) AS ts FROM {valid_lines_sql("behavior_lines")}
"""

TYPED_REQUESTS = f"""
SELECT seq, ip, user_id, make_timestamp(us) AS ts, method, url FROM {valid_lines_sql("access_lines")}
"""

TYPED_AD_CLICKS = f"""
SELECT seq, user_id, ad_id, province, city, make_timestamp(us) AS ts FROM {valid_lines_sql("ad_click_lines")}
"""

TYPED_LOGINS = f"""
SELECT seq, user_id, ip, event_type, make_timestamp(us) AS ts FROM {valid_lines_sql("login_lines")}
"""

REJECTED_LINES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, seq, line, reason FROM {parsed_sql} WHERE reason IS NOT NULL"
    for feed, parsed_sql in PARSED_FEEDS.items()
)

FEED_VALIDATION = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, count(*) AS total_lines, count(reason) AS bad_lines,
        min(seq) FILTER (reason IS NOT NULL) AS first_bad_seq,
        count(*) FILTER (reason IS NULL) - count(DISTINCT line) FILTER (reason IS NULL) AS repeated_lines
    FROM {parsed_sql}""" for feed, parsed_sql in PARSED_FEEDS.items()
)

PUBLISHED_MESSAGES = "SELECT line AS value FROM behavior_lines WHERE line IS NOT NULL"

REPLAYED_LINES = rf"""
SELECT seq, concat_ws(',', user_id, item_id, category_id, behavior, {period(1)}) AS line
FROM {archive("behavior_log", "user_id", "item_id", "category_id", "behavior")}
WHERE {period(1)} BETWEEN 0 AND 4102444799 AND NOT regexp_matches(behavior, '[,\r\n]')
"""

DEDUPLICATED_EVENTS = f"""
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, make_timestamp(us) AS ts
FROM {archive("behavior_log")} GROUP BY ALL
"""


def build_out_of_order_query(*feeds: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{feed}' AS feed, seq, make_timestamp(us) AS ts, make_timestamp(newest_us) AS newest_ts,
            (newest_us - us) // 1000000 AS behind_s, {period(3600, "newest_us")} > {period(3600)} AS hour_closed
        FROM {with_max_event_time_sql(archive(feed))} WHERE us < newest_us"""
        for feed in feeds
    )


OUT_OF_ORDER_EVENTS = build_out_of_order_query("behavior_log", "ad_click_log")
