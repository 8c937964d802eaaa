"""Small synthetic tables that cover edge cases. They contain no real rows, addresses or accounts.

Each table has a hot key with a third of its rows. Timestamps include ties, fractional seconds, a midnight rollover,
events up to hours late, and pre-epoch values. Other values may be null, empty, duplicated or in the wrong case. Some
lines are deliberately corrupted, and rows are stored in random order.
"""

import random
from datetime import UTC, datetime

from tests.support import write_data_dir, midnight

START_TS = midnight(2024, 3, 9) - 2 * 3600

CORRUPTED_LINES = [
    *["", " \t", "a,b,c,d,e", "1,2", "1;2;3;pv;5"],
    *["1.0,2,3,pv,5", '"1",2,3,pv,5', "1,2,3,4,-1", "1,2,3,4,1709935200000"],
]
URLS = [
    *["/a", "/b", "/c", "/d", "/e", "/f", "/A", "/a?x=1", "/b#top", "?q", ""],
    *["/é", "/\U0001f600", "/￮", "/x.CSS", "/y.js?v=2"],
]


def write_tables(output_dir):
    rng = random.Random(7)
    behavior = _generate_behavior_events(rng)
    requests = _generate_requests(rng)
    clicks = _generate_clicks(rng)
    logins = _generate_logins(rng)
    tables = {
        "behavior_log": behavior,
        "access_log": requests,
        "ad_click_log": clicks,
        "login_log": logins,
        "behavior_lines": _render_feed_lines(rng, behavior, _format_csv_line)
        + [(None,)],
        "access_lines": _render_feed_lines(rng, requests, _format_access_line),
        "ad_click_lines": _render_feed_lines(rng, clicks, _format_csv_line),
        "login_lines": _render_feed_lines(rng, logins, _format_csv_line),
    }
    stored_tables = {name: _to_stored_rows(rng, rows) for name, rows in tables.items()}
    user_reviews = [
        (user, user % 3 != 0, user % 2 == 0) for user in (*range(1, 12), 99)
    ]
    return write_data_dir(
        output_dir,
        marketing_events=_generate_promotions(rng),
        ad_user_reviews=user_reviews,
        **stored_tables,
    )


def _generate_timestamps(rng, count, intervals):
    now = START_TS
    for _ in range(count):
        now += rng.choice(intervals)
        delay = rng.choices(
            [0, rng.randint(1, 7), rng.randint(55, 70), rng.randint(600, 9000)],
            [80, 12, 5, 3],
        )[0]
        yield rng.choices(
            [now - delay, now - delay + rng.choice([0.25, 0.999999]), None, -4.5],
            [900, 90, 8, 2],
        )[0]


def _pick_skewed_key(rng, hot_key, other_keys):
    return rng.choices([hot_key, rng.choice(other_keys), None], [33, 65, 2])[0]


def _with_duplicates(rng, rows):
    for _ in range(len(rows) // 25):
        source_index = rng.randrange(len(rows))
        rows.insert(rng.randint(source_index, len(rows)), rows[source_index])
    return rows


def _generate_behavior_events(rng):
    behaviors = ["pv"] * 12 + [
        "cart",
        "cart",
        "fav",
        "buy",
        "buy",
        "PV",
        "",
        "a,b",
        None,
    ]
    users = [*range(2, 14), 2**40]
    items = [-3, *range(10, 17)]
    rows = [
        (
            _pick_skewed_key(rng, 1, users),
            _pick_skewed_key(rng, 9, items),
            rng.choice([1, 1, 2, None]),
            rng.choice(behaviors),
            ts,
        )
        for ts in _generate_timestamps(
            rng, 900, [0, 0, 1, 4, 5, 15] * 25 + [1800, 3600]
        )
    ]
    return _with_duplicates(rng, rows)


def _generate_requests(rng):
    def build_requests(timestamps, ip=None):
        ips = [f"192.0.2.{n}" for n in range(2, 9)] + [""]
        return [
            (
                ip or _pick_skewed_key(rng, "192.0.2.1", ips),
                "",
                ts,
                "GET",
                _pick_skewed_key(rng, "/", URLS),
            )
            for ts in timestamps
        ]

    scraper_requests = build_requests(
        _generate_timestamps(rng, 200, [0, 0, 1]), ip="192.0.2.1"
    )
    return _with_duplicates(
        rng,
        scraper_requests
        + build_requests(
            _generate_timestamps(rng, 700, [0, 0, 1, 4, 5] * 25 + [1800, 1801])
        ),
    )


def _generate_clicks(rng):
    def pick_user_and_ad():
        random_pair = _pick_skewed_key(rng, 1, range(2, 14)), _pick_skewed_key(
            rng, 6, range(5, 10)
        )
        return rng.choices([(1, 5), (2, 5), random_pair], [35, 15, 50])[0]

    provinces = ["north", "north", "North", "süd", "", None]
    rows = [
        (
            *pick_user_and_ad(),
            rng.choice(provinces),
            rng.choice(["ford", "wick", None]),
            ts,
        )
        for ts in _generate_timestamps(rng, 1100, [0, 0, 1, 10, 60])
    ]
    return _with_duplicates(rng, rows)


def _generate_logins(rng):
    outcomes = ["fail"] * 14 + ["success"] * 4 + ["FAIL", None]
    ips = ["198.51.100.2", "198.51.100.3", "", None]
    rows = [
        (
            _pick_skewed_key(rng, 1, range(2, 14)),
            _pick_skewed_key(rng, "198.51.100.1", ips),
            rng.choice(outcomes),
            ts,
        )
        for ts in _generate_timestamps(rng, 1100, [0, 0, 0, 1, 1, 2] * 15 + [900])
    ]
    return _with_duplicates(rng, rows)


def _generate_promotions(rng):
    behaviors = [
        "CLICK",
        "CLICK",
        "DOWNLOAD",
        "INSTALL",
        "UNINSTALL",
        "uninstall",
        None,
    ]

    def pick_timestamp_ms():
        base_ms = (START_TS + rng.randrange(6) * 3600) * 1000 + rng.choice(
            [0, 0, 1, 9_999, 10_000]
        )
        return rng.choices(
            [base_ms, base_ms - 86_400_000, None, -1, 2**62], [85, 10, 2, 2, 1]
        )[0]

    users = [f"device-{n}" for n in range(60)]
    channels = ["store", "Store", "mail", "", None]
    rows = [
        (
            _pick_skewed_key(rng, "device", users),
            rng.choice(behaviors),
            rng.choice(channels),
            pick_timestamp_ms(),
        )
        for _ in range(700)
    ]
    return _with_duplicates(rng, rows)


def _format_csv_line(rng, row):
    *values, ts = row
    fields = [
        "" if value is None else str(value)
        for value in (*values, None if ts is None else int(ts))
    ]
    return (
        rng.choices([",", " ,\t"], [9, 1])[0].join(fields)
        + rng.choices(["", "\r", ",extra"], [18, 1, 1])[0]
    )


def _format_access_line(rng, row):
    ip, _, ts, method, url = row
    formatted_ts = (
        "30/02/2024:00:00:00"
        if ts is None
        else datetime.fromtimestamp(int(ts), UTC).strftime("%d/%m/%Y:%H:%M:%S")
    )
    return (
        f"{ip or ''} - - {formatted_ts} +0800 {method} {url or ''}"
        + rng.choices(["", "  ", " HTTP/1.1"], [8, 1, 1])[0]
    )


def _render_feed_lines(rng, rows, format_line):
    lines = [format_line(rng, row) for row in rows]
    for line in CORRUPTED_LINES:
        lines.insert(rng.randrange(len(lines)), line)
    return [(line,) for line in lines]


def _to_stored_rows(rng, rows):
    with_seq = [
        (10 * index + rng.randrange(10), *row) for index, row in enumerate(rows)
    ]
    rng.shuffle(with_seq)
    return with_seq
