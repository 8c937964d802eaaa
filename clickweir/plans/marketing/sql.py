"""DuckDB reference queries for the marketing jobs and reports."""

from clickweir.plans.sql import (
    COUNTED_PROMOTIONS,
    PROMOTIONS,
    sliding_windows_sql,
    period_end_sql,
)

_WINDOW_BOUNDS = "make_timestamp(end_us - 3600000000) AS window_start, make_timestamp(end_us) AS window_end"
_WINDOWED_PROMOTIONS = sliding_windows_sql(COUNTED_PROMOTIONS, 3600, 10)
_PROMOTIONS_WITH_USER_ID = f"(SELECT * FROM {PROMOTIONS} WHERE user_id IS NOT NULL)"

SLIDING_TOTALS = f"""
SELECT {_WINDOW_BOUNDS}, 'app marketing' AS channel, 'total' AS behavior, count(*) AS cnt FROM {_WINDOWED_PROMOTIONS} GROUP BY end_us
"""

SLIDING_CHANNEL_COUNTS = f"SELECT {_WINDOW_BOUNDS}, channel, behavior, count(*) AS cnt FROM {_WINDOWED_PROMOTIONS} GROUP BY ALL"

HOURLY_ROLLUP = " UNION ALL ".join(
    f"""SELECT {period_end_sql(3600)} AS window_end, '{grain}' AS grain, {channel} AS channel, {behavior} AS behavior,
        count(*) AS cnt, count(DISTINCT user_id) AS users
    FROM {COUNTED_PROMOTIONS} e GROUP BY ALL"""
    for grain, channel, behavior in (
        ("channel_behavior", "e.channel", "e.behavior"),
        ("channel", "e.channel", "'total'"),
        ("behavior", "'app marketing'", "e.behavior"),
        ("total", "'app marketing'", "'total'"),
    )
)

INSTALL_STATES = f"""
SELECT user_id, behavior = 'INSTALL' AS installed, channel, make_timestamp(us) AS changed_ts
FROM {_PROMOTIONS_WITH_USER_ID} WHERE behavior IN ('INSTALL', 'UNINSTALL')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY us DESC, behavior DESC, channel NULLS LAST) = 1
"""

CHANNEL_FUNNEL = f"""
WITH events AS {_PROMOTIONS_WITH_USER_ID},
clicked AS (
    SELECT user_id, channel, us FROM events WHERE behavior = 'CLICK'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY us, channel NULLS LAST) = 1
), downloaded AS (
    SELECT user_id, min(e.us) AS us FROM events e JOIN clicked p USING (user_id)
    WHERE behavior = 'DOWNLOAD' AND e.us >= p.us GROUP BY ALL
), installed AS (
    SELECT user_id, min(e.us) AS us FROM events e JOIN downloaded p USING (user_id)
    WHERE behavior = 'INSTALL' AND e.us >= p.us GROUP BY ALL
), uninstalled AS (
    SELECT user_id, min(e.us) AS us FROM events e JOIN installed p USING (user_id)
    WHERE behavior = 'UNINSTALL' AND e.us >= p.us GROUP BY ALL
)
SELECT channel, count(*) AS clicked, count(d.us) AS downloaded, count(i.us) AS installed, count(u.us) AS uninstalled
FROM clicked LEFT JOIN downloaded d USING (user_id) LEFT JOIN installed i USING (user_id)
LEFT JOIN uninstalled u USING (user_id)
GROUP BY channel
"""

ATTRIBUTED_INSTALLS = f"""
WITH events AS {_PROMOTIONS_WITH_USER_ID},
installs AS (SELECT user_id, min(us) AS us FROM events WHERE behavior = 'INSTALL' GROUP BY ALL)
SELECT i.user_id, make_timestamp(i.us) AS install_ts, c.channel, make_timestamp(c.us) AS click_ts
FROM installs i LEFT JOIN (SELECT * FROM events WHERE behavior = 'CLICK' AND channel IS NOT NULL) c
    ON c.user_id = i.user_id AND c.us BETWEEN i.us - 86400000000 AND i.us
QUALIFY row_number() OVER (PARTITION BY i.user_id ORDER BY c.us DESC, c.channel) = 1
"""

INSTALL_SURVIVAL = f"""
WITH installs AS (
    SELECT user_id, us, channel FROM {_PROMOTIONS_WITH_USER_ID} WHERE behavior = 'INSTALL'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY us, channel NULLS LAST) = 1
), followed AS (
    SELECT *,
        (SELECT min(us) FROM {_PROMOTIONS_WITH_USER_ID} WHERE user_id = i.user_id AND behavior = 'UNINSTALL' AND us >= i.us) AS gone
    FROM installs i
), ages AS (
    SELECT channel, ((coalesce(gone, (SELECT max(us) FROM {_PROMOTIONS_WITH_USER_ID})) - us) // 3600000000)::INT AS age_hours,
        count(gone) AS uninstalled, count(*) - count(gone) AS censored
    FROM followed GROUP BY 1, 2
), risks AS (
    SELECT *, (sum(uninstalled + censored) OVER (PARTITION BY channel ORDER BY age_hours DESC))::BIGINT AS at_risk
    FROM ages
)
SELECT channel, age_hours, at_risk, uninstalled, censored,
    product(1 - uninstalled / at_risk) OVER (PARTITION BY channel ORDER BY age_hours) AS survival
FROM risks
"""
