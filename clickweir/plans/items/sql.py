"""DuckDB reference queries for the item jobs and reports."""

from clickweir.plans.sql import (
    archive,
    day_sql,
    valid_lines_sql,
    sliding_windows_sql,
    period,
    period_end_sql,
    ranking,
    views_sql,
    with_max_event_time_sql,
)

_FEED_VIEWS = valid_lines_sql("behavior_lines", where="behavior = 'pv'")
_WINDOWED_VIEWS = sliding_windows_sql(views_sql("item_id"), 3600, 5)

FEED_HOT_ITEMS = ranking(sliding_windows_sql(_FEED_VIEWS, 3600, 5), "item_id", 3)

_ON_TIME_VIEWS = f"""(SELECT * FROM {sliding_windows_sql(with_max_event_time_sql(valid_lines_sql("behavior_lines")), 3600, 5)}
    WHERE behavior = 'pv' AND (newest_us IS NULL OR newest_us < end_us))"""

FEED_HOT_ITEMS_ON_TIME = ranking(_ON_TIME_VIEWS, "item_id", 3)

HOT_ITEMS = ranking(_WINDOWED_VIEWS, "item_id", 3)

HOT_ITEMS_BY_VISITORS = ranking(
    sliding_windows_sql(views_sql("user_id", "item_id"), 3600, 5),
    "item_id",
    3,
    "count(DISTINCT user_id)",
    "visitors",
)

HOT_ITEM_LEADERBOARDS = f"""
SELECT window_end,
    '时间: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
    || string_agg('No.' || rank || ': 商品ID=' || item_id || ' 浏览量=' || cnt, chr(10) ORDER BY rank)
    || chr(10) || repeat('=', 23) AS board
FROM ({HOT_ITEMS}) GROUP BY window_end
"""

HOT_ITEM_STREAKS = f"""
WITH marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
        IS DISTINCT FROM window_end - INTERVAL 5 SECOND AS enters
    FROM ({HOT_ITEMS})
), spells AS (
    SELECT *, sum(enters::INT) OVER (PARTITION BY item_id ORDER BY window_end) AS spell FROM marked
)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end, min(rank) AS best_rank,
    max(cnt) AS peak_cnt
FROM spells GROUP BY item_id, spell
"""

ITEM_COUNT_HISTORY = f"""
WITH counts AS (
    SELECT item_id, end_us, count(*) AS cnt FROM {_WINDOWED_VIEWS} GROUP BY ALL
), stretches AS (
    SELECT *, end_us - 5000000 * row_number() OVER (PARTITION BY item_id, cnt ORDER BY end_us) AS stretch FROM counts
)
SELECT item_id, make_timestamp(min(end_us)) AS first_window_end, make_timestamp(max(end_us)) AS last_window_end, cnt
FROM stretches GROUP BY item_id, cnt, stretch
"""

ITEM_DAILY_STATS = f"""
SELECT {day_sql()} AS event_day, item_id, count(*) AS views, make_timestamp(max(us)) AS last_view_ts
FROM (SELECT item_id, us FROM {views_sql("item_id")} UNION ALL SELECT item_id, us FROM {_FEED_VIEWS})
GROUP BY ALL
"""

HOT_ITEMS_PER_CATEGORY = f"""
WITH counts AS (
    SELECT {period_end_sql(3600)} AS window_end, category_id, item_id, count(*) AS cnt
    FROM {views_sql("item_id", "category_id")} GROUP BY ALL
)
SELECT window_end, category_id,
    row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id)::INT AS rank,
    item_id, cnt, sum(cnt) OVER (PARTITION BY window_end, category_id)::BIGINT AS category_views
FROM counts QUALIFY rank <= 3
"""

RISING_ITEMS = f"""
WITH counts AS (
    SELECT {period_end_sql(3600)} AS window_end, item_id, count(*) AS cnt FROM {views_sql("item_id")} GROUP BY ALL
), gains AS (
    SELECT c.*, coalesce(p.cnt, 0) AS prev_cnt, c.cnt - coalesce(p.cnt, 0) AS gain
    FROM counts c LEFT JOIN counts p ON p.item_id = c.item_id AND p.window_end = c.window_end - INTERVAL 1 HOUR
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id)::INT AS rank, item_id, cnt,
    prev_cnt, gain
FROM gains WHERE gain > 0 QUALIFY rank <= 3
"""

MEAN_VIEW_TIMES = f"""
SELECT {period_end_sql(3600)} AS window_end, item_id, count(*) AS cnt,
    (sum({period(1)}) // count(*))::DOUBLE AS mean_epoch_s
FROM {views_sql("item_id")} GROUP BY ALL
"""

NEXT_VIEWED_ITEMS = f"""
WITH steps AS (
    SELECT user_id, item_id, lead(item_id) OVER w AS next_item_id, lead(us) OVER w - us AS pause
    FROM {views_sql("user_id", "item_id")} WINDOW w AS (PARTITION BY user_id ORDER BY us, seq)
), counts AS (
    SELECT item_id, next_item_id, count(DISTINCT user_id) AS users FROM steps
    WHERE item_id <> next_item_id AND pause <= 1800000000 GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, next_item_id)::INT AS rank, next_item_id,
    users
FROM counts QUALIFY rank <= 5
"""

PURCHASE_FUNNEL = f"""
WITH viewed AS (
    SELECT *, bool_or(behavior = 'pv') OVER (PARTITION BY user_id, item_id ORDER BY us, seq) AS has_viewed
    FROM {archive("behavior_log", "user_id", "item_id")}
), wanted AS (
    SELECT *, bool_or(has_viewed AND behavior IN ('cart', 'fav'))
        OVER (PARTITION BY user_id, item_id ORDER BY us, seq) AS has_wanted
    FROM viewed
)
SELECT item_id, count(DISTINCT user_id) AS viewers, count(DISTINCT user_id) FILTER (has_wanted) AS interested,
    count(DISTINCT user_id) FILTER (has_wanted AND behavior = 'buy') AS buyers
FROM wanted WHERE has_viewed GROUP BY item_id
"""

BASKET_RULES = """
WITH RECURSIVE chosen AS MATERIALIZED (
    SELECT DISTINCT user_id, item_id FROM behavior_log
    WHERE behavior IN ('cart', 'fav', 'buy') AND user_id IS NOT NULL AND item_id IS NOT NULL
), everyone AS (
    SELECT count(DISTINCT user_id) AS n, greatest(3, (count(DISTINCT user_id) + 999) // 1000) AS enough FROM chosen
), singles AS MATERIALIZED (
    SELECT item_id, list(user_id) AS users FROM chosen GROUP BY 1 HAVING count(*) >= (SELECT enough FROM everyone)
), sets(items, users) AS (
    SELECT [item_id], users FROM singles
    UNION ALL
    SELECT list_append(items, item_id), list_intersect(sets.users, singles.users)
    FROM sets JOIN singles ON item_id > items[-1]
    WHERE len(list_intersect(sets.users, singles.users)) >= (SELECT enough FROM everyone)
), members AS (
    SELECT items, len(users) AS baskets, unnest(items) AS item_id FROM sets
)
SELECT array_to_string(given.items, ',') AS given_items, m.item_id, baskets, baskets / n AS support,
    baskets / len(given.users) AS confidence, confidence / (len(singles.users) / n) AS lift
FROM members m
JOIN sets given ON given.items = [other FOR other IN m.items IF other != m.item_id]
JOIN singles ON singles.item_id = m.item_id, everyone
"""
