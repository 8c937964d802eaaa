"""Shared SQL fragments for the brute-force DuckDB reference queries that define each job's and report's output.

The queries live in each domain's `sql` module and read the input tables as views of the same name.
They assume the default parameters and share no code with the Spark plans, so the tests can compare the
two. Timestamps are handled as epoch microseconds, `us`, which keeps them independent of any time zone setting.
"""


def period(seconds: int, epoch_us: str = "us") -> str:
    """Return SQL for the index of the epoch-aligned period containing a timestamp."""
    return f"floor({epoch_us} / {seconds * 1_000_000})::BIGINT"


def period_end_sql(seconds: int, epoch_us: str = "us") -> str:
    return f"make_timestamp(({period(seconds, epoch_us)} + 1) * {seconds * 1_000_000})"


def day_sql(epoch_us: str = "us") -> str:
    return f"make_timestamp({epoch_us})::DATE"


def archive(table: str, *required_cols: str, where: str = "true") -> str:
    """Return SQL for the archive rows that match `where` and have no nulls in `ts` or `required_cols`."""
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in ("ts", *required_cols)
    )
    return f"(SELECT * EXCLUDE (ts), epoch_us(ts) AS us FROM {table} WHERE {not_null_filter} AND {where})"


def views_sql(*required_cols: str) -> str:
    return archive("behavior_log", *required_cols, where="behavior = 'pv'")


def sliding_windows_sql(source: str, size: int, slide: int) -> str:
    """Return SQL that repeats each row for every sliding window containing it, with the window end as `end_us`."""
    slide_us = slide * 1_000_000
    return f"""(SELECT r.*, ({period(slide)} + n) * {slide_us} AS end_us
        FROM {source} r, generate_series(1, {size // slide}) AS later(n))"""


def ranking(
    windowed: str, key: str, top_n: int, measure: str = "count(*)", alias: str = "cnt"
) -> str:
    """Return SQL for the `top_n` values of `key` in each window produced by `sliding_windows_sql`."""
    return f"""SELECT make_timestamp(end_us) AS window_end,
            row_number() OVER (PARTITION BY end_us ORDER BY {measure} DESC, {key})::INT AS rank,
            {key}, {measure} AS {alias}
        FROM {windowed} GROUP BY end_us, {key} QUALIFY rank <= {top_n}"""


def with_max_event_time_sql(source: str) -> str:
    """Return SQL that adds `newest_us`, the maximum event time among rows with a lower `seq`."""
    window_spec = "ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"(SELECT *, max(us) OVER ({window_spec}) AS newest_us FROM {source})"


def numbered_clicks_sql(source: str) -> str:
    """Return SQL that adds `click_no`, each ad click's row number per user, ad and UTC day."""
    partition_by = f"PARTITION BY user_id, ad_id, {period(86_400)}"
    return f"(SELECT *, row_number() OVER ({partition_by} ORDER BY seq) AS click_no FROM {source})"


def failure_pairs_sql(source: str, order_by: str, within: int) -> str:
    """Return SQL for failures whose previous attempt by `order_by` also failed, under `within` seconds earlier."""
    return f"""(SELECT *, lag(seq) OVER w AS first_seq, lag(us) OVER w AS first_us FROM {source}
        WINDOW w AS (PARTITION BY user_id ORDER BY {order_by})
        QUALIFY event_type = 'fail' AND lag(event_type) OVER w = 'fail' AND us < first_us + {within * 1_000_000})"""


def _parse_csv_feed_sql(table: str, **fields: str) -> str:
    def parse_field(position: int, sql_type: str) -> str:
        field = (
            rf"regexp_replace(f[{position}], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
        )
        if sql_type == "VARCHAR":
            return field
        return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS {sql_type}) END"

    fields |= {"seconds": "BIGINT"}
    select_list = ", ".join(
        f"{parse_field(i, sql_type)} AS {name}"
        for i, (name, sql_type) in enumerate(fields.items(), 1)
    )
    bad_number = " OR ".join(
        f"{name} IS NULL" for name, sql_type in fields.items() if sql_type != "VARCHAR"
    )
    parsed_query = f"SELECT *, {select_list} FROM (SELECT *, string_split(line, ',') AS f FROM {table})"
    return _with_reject_reason_sql(parsed_query, len(fields), bad_number)


def _with_reject_reason_sql(parsed_query: str, width: int, bad_number: str) -> str:
    return rf"""(SELECT * EXCLUDE (f, seconds),
            CASE WHEN line IS NULL OR NOT regexp_matches(line, '[^\x00-\x20]') THEN 'empty'
                 WHEN len(f) < {width} THEN 'short'
                 WHEN {bad_number} THEN 'bad_number'
                 WHEN seconds IS NULL OR seconds NOT BETWEEN 0 AND 4102444799 THEN 'bad_time' END AS reason,
            CASE WHEN seconds BETWEEN 0 AND 4102444799 THEN seconds * 1000000 END AS us
        FROM ({parsed_query}))"""


PARSED_FEEDS = {
    "behavior_lines": _parse_csv_feed_sql(
        "behavior_lines",
        user_id="BIGINT",
        item_id="BIGINT",
        category_id="INT",
        behavior="VARCHAR",
    ),
    "ad_click_lines": _parse_csv_feed_sql(
        "ad_click_lines",
        user_id="BIGINT",
        ad_id="BIGINT",
        province="VARCHAR",
        city="VARCHAR",
    ),
    "login_lines": _parse_csv_feed_sql(
        "login_lines", user_id="BIGINT", ip="VARCHAR", event_type="VARCHAR"
    ),
    "access_lines": _with_reject_reason_sql(
        """SELECT *, f[1] AS ip, '' AS user_id, f[6] AS method, f[7] AS url,
            CASE WHEN regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                 THEN epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT END AS seconds
        FROM (SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM access_lines)""",
        width=7,
        bad_number="false",
    ),
}


def valid_lines_sql(feed: str, where: str = "true") -> str:
    return f"(SELECT * EXCLUDE (line, reason) FROM {PARSED_FEEDS[feed]} WHERE reason IS NULL AND {where})"


CLICKS = numbered_clicks_sql(archive("ad_click_log", "user_id", "ad_id"))
LOGINS = archive("login_log", "user_id")
PROMOTIONS = """(SELECT * EXCLUDE (ts_ms), ts_ms * 1000 AS us
    FROM marketing_events WHERE ts_ms BETWEEN 0 AND 4102444799999)"""
COUNTED_PROMOTIONS = (
    f"(SELECT * FROM {PROMOTIONS} WHERE behavior IS DISTINCT FROM 'UNINSTALL')"
)
