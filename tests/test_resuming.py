"""Tests for resumed runs and subsequent micro-batches: arrival order, closed windows and write volume."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from clickweir.cli import OK, OUT_OF_ORDER, main
from clickweir.plans.ads.live import (
    AdClicksByProvince,
    ad_blacklist_job,
    ad_cap_wall_clock_reset,
)
from clickweir.plans.ads.restatement import FraudRestatement
from clickweir.plans.feeds.transport import BehaviorDedup
from clickweir.plans.items.live import HotItems
from clickweir.plans.logins.live import ConsecutiveFailures, FailingAccounts
from clickweir.plans.marketing.live import InstallState, MarketingTotal
from clickweir.plans.overview.live import AlertOutbox, ClosedWindows
from clickweir.plans.visitors.live import (
    EstimatedVisitors,
    RunningDailyVisitors,
    UniqueVisitors,
)
from clickweir.plans.web.live import SiteVisits, TopUrls
from clickweir.session import BATCH_BYTES_SETTING, TASK_ROWS_SETTING
from clickweir.sources.lines import stream_text
from clickweir.sources.tables import LINES_SCHEMA, SCHEMAS, stream_parquet
from clickweir.streaming import backlog, tables
from clickweir.streaming.backlog import OutOfOrderError
from clickweir.streaming.tables import BatchValue, KeyedTable
from tests.support import (
    create_arrow_table,
    write_data_dir,
    create_df,
    add_seq,
    collect_tuples,
)


def append_file(table_dir, schema, rows):
    """Append rows to a table as a new Parquet file and return the table path."""
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


def count_rows_by_file(directory):
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("*.parquet")
    }


@pytest.mark.parametrize(
    "run_stored, table",
    [(ad_blacklist_job, "passed"), (ad_cap_wall_clock_reset, "verdicts")],
)
def test_overwriting_source_with_more_rows_emits_each_click_once(
    spark, tmp_path, settings, run_stored, table
):
    for num_clicks, batch_bytes in ((60, 700), (90, 10**9), (90, 100)):
        settings({BATCH_BYTES_SETTING: str(batch_bytes)})
        data_dir = write_data_dir(
            tmp_path / "data", ad_click_lines=add_seq(["1,1,north,ford,5"] * num_clicks)
        )
        run_stored(spark, data_dir, output=f"{tmp_path}/job")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/job/{table}"), "seq") == [
        (seq,) for seq in range(1, 91)
    ]
    assert sum(count_rows_by_file(tmp_path / "job").values()) == 90


def test_large_batch_is_deduplicated_in_tasks_of_bounded_size(
    spark, tmp_path, settings, as_if_large, deliver
):
    settings({TASK_ROWS_SETTING: "50"})
    events = [(user or None, 1, None, "pv", user // 400) for user in range(1_000)]
    first_batch = events[:600] + events[:1] * 300
    second_batch = events[::-1] + events[-1:] * 300
    for rows in (first_batch, second_batch):
        result_df = deliver(BehaviorDedup.create(spark, f"{tmp_path}/job"), rows)

    input_rows = first_batch + second_batch
    assert collect_tuples(result_df) == sorted(
        (input_rows.index(event) + 1, *event) for event in events
    )
    assert max(count_rows_by_file(tmp_path / "job/events").values()) <= 100


def test_polling_picks_up_new_files(spark, tmp_path, monkeypatch):
    pending_batches = [[(2, "1,ip,fail,5")], []]

    def fake_sleep(_):
        if not pending_batches:
            raise KeyboardInterrupt
        append_file(tmp_path / "lines", LINES_SCHEMA, pending_batches.pop())

    monkeypatch.setattr(backlog, "sleep", fake_sleep)
    job = ConsecutiveFailures.create(spark)
    with pytest.raises(KeyboardInterrupt):
        job.run_tables(
            [append_file(tmp_path / "lines", LINES_SCHEMA, [(1, "1,ip,fail,5")])],
            every=60,
        )
    assert collect_tuples(job.result(), "seq") == [(2,)]


def test_interleaved_files_are_reordered_or_raise_out_of_order_error(
    spark, tmp_path, capsys
):
    append_file(
        tmp_path / "lines",
        LINES_SCHEMA,
        [(10, "1,ip,fail,5"), (30, "1,ip,fail,5"), (40, "1,ip,fail,5")],
    )
    input_dir = append_file(tmp_path / "lines", LINES_SCHEMA, [(20, "1,ip,success,5")])
    command = f"stream consecutive-failures --input {input_dir} --output {tmp_path}/job --max-files 1".split()
    assert main(command, spark) == OK
    assert collect_tuples(
        ConsecutiveFailures.create(spark, f"{tmp_path}/job").result(), "seq"
    ) == [(40,)]

    with pytest.raises(OutOfOrderError, match="had been applied"):
        ConsecutiveFailures.create(spark).run(
            stream_parquet(spark, input_dir, LINES_SCHEMA, max_files=1)
        )
    append_file(tmp_path / "lines", LINES_SCHEMA, [(15, "1,ip,fail,5")])
    assert main(command, spark) == OUT_OF_ORDER
    assert "at or below seq 40" in capsys.readouterr().err


@pytest.mark.parametrize("max_files", [None, 1])
def test_rotated_logs_are_read_in_mtime_order_regardless_of_batch_size(
    spark, tmp_path, max_files
):
    for number, outcome in {8: "fail", 9: "success", 10: "fail", 11: "fail"}.items():
        (tmp_path / f"log-{number}").write_text(f"1,ip,{outcome},{number}\n")
        os.utime(tmp_path / f"log-{number}", (number, number))
    alerts_df = ConsecutiveFailures.create(spark).run(
        stream_text(spark, str(tmp_path), max_files)
    )
    assert collect_tuples(alerts_df, "first_fail_ts", "last_fail_ts") == [(10, 11)]


def test_console_prints_every_alert(spark, deliver, capsys):
    deliver(ConsecutiveFailures.create(spark, console=True), ["1,ip,fail,5"] * 51)
    assert [line.split()[:2] for line in capsys.readouterr().out.splitlines()] == [
        ["alert>", f"seq={seq}"] for seq in range(2, 52)
    ]


@pytest.mark.parametrize(
    "job_class, options, event",
    [
        (HotItems, {}, lambda seq, ts: (seq, f"1,7,1,pv,{ts}")),
        (
            TopUrls,
            {"disorder": 0, "lateness": 0},
            lambda seq, ts: (seq, f"ip - - 01/01/1970:00:00:{ts:02} z GET /"),
        ),
        (AdClicksByProvince, {}, lambda seq, ts: (seq, f"1,1,north,ford,{ts}")),
        (MarketingTotal, {}, lambda seq, ts: ("device", "CLICK", "store", ts * 1000)),
    ],
)
def test_each_window_is_published_and_printed_once_when_it_closes(
    spark, tmp_path, capsys, job_class, options, event
):
    job = job_class.create(
        spark, size=10, slide=5, partition_seconds=10, console=True, **options
    )
    published = []
    for batch_id, (timestamps, newly_closed) in enumerate(
        [([1, 4], []), ([3, 9], [(5, 3)]), ([2, 40], [(10, 5), (15, 1)])]
    ):
        events = [
            event(10 * batch_id + offset, ts) for offset, ts in enumerate(timestamps)
        ]
        job.run_tables(
            [append_file(tmp_path / "input", SCHEMAS[job.inputs[0]], events)]
        )
        published += newly_closed
        assert collect_tuples(job.closed.read(), "window_end", "cnt") == published
        stdout = capsys.readouterr().out
        assert stdout.count("时间") + stdout.count("window_end=") == len(newly_closed)


def test_closed_windows_record_closing_event_and_are_never_updated(spark, tmp_path):
    views = [
        (1, 10, 1, "pv", 1),
        (1, 9, 1, "pv", 2),
        (None, None, None, "buy", 5),
        (1, 10, 1, "pv", 3),
    ]
    clicks = [
        (1, 1, "north", "ford", 1),
        (1, 1, "south", "wick", 2),
        (None, 1, "west", "wick", 5),
    ]
    job = ClosedWindows.create(spark, item_size=5, url_size=5, province_size=5, limit=1)
    job.run_stored(
        write_data_dir(
            tmp_path, behavior_log=add_seq(views[:3]), ad_click_log=add_seq(clicks[:2])
        )
    )
    items_window = ("items", 5, 3, ["9", "10"], [1, 1])
    assert collect_tuples(job.result()) == [items_window]

    job.run_stored(
        write_data_dir(
            tmp_path, behavior_log=add_seq(views), ad_click_log=add_seq(clicks)
        )
    )
    published_df = spark.read.parquet(job.published.path)
    assert collect_tuples(published_df, *job.published.columns) == [
        items_window,
        ("provinces", 5, 3, ["north"], [1]),
    ]


def test_outbox_defers_pattern_alert_until_match_is_final(spark, tmp_path):
    logins = [
        (7, "ip", "fail", 100.9),
        (7, "ip", "fail", 101),
        (8, "ip", "success", 105.9),
        (8, "ip", "success", 106),
    ]
    clicks = add_seq([(7, 3, "north", "ford", 1)] * 2)
    job = AlertOutbox.create(spark, limit=1)
    lines = [
        "BlackListWarning(7,3,Click over 1 times today.)",
        "Warning(7,100,101,login fail in 2 seconds.)",
    ]
    for num_logins, expected in (
        (3, lines),
        (4, [*lines, "Warning(7,100,101,login fail!)"]),
    ):
        outbox_df = job.run_stored(
            write_data_dir(
                tmp_path, login_log=add_seq(logins[:num_logins]), ad_click_log=clicks
            )
        )
        assert (
            collect_tuples(outbox_df, "line")
            == collect_tuples(spark.read.text(f"{job.output}/lines"), "value")
            == list(zip(expected))
        )


def test_duplicate_fraud_verdict_retracts_clicks_once(spark, tmp_path):
    clicks = add_seq(
        [(1, 5, "north", "ford", 1)] * 3 + [(2, 5, "north", "ford", 86_400)]
    )
    job = FraudRestatement.create(
        spark,
        archive=write_data_dir(tmp_path / "archive", ad_click_log=clicks),
        limit=2,
    )
    for verdicts, expected_net in (
        ([(2, False, False)], 2),
        ([(1, True, True), (3, True, False)], 0),
        ([(1, True, True)], 0),
    ):
        daily_df = job.run_tables(
            [append_file(tmp_path / "verdicts", SCHEMAS["ad_user_reviews"], verdicts)]
        )
        assert collect_tuples(daily_df, "published", "net") == [
            (1, 1),
            (2, expected_net),
        ]
    assert collect_tuples(job.ledger.read(), "user_id", "ad_id", "clicks") == [
        (1, 5, 2)
    ]


@pytest.mark.parametrize(
    "job_class, event",
    [
        (InstallState, lambda seq, user: (f"device-{user}", "INSTALL", "store", seq)),
        (ConsecutiveFailures, lambda seq, user: (seq, f"{user},ip,fail,5")),
        (FailingAccounts, lambda seq, user: (seq, user, "ip", "fail", 5)),
        (UniqueVisitors, lambda seq, user: (seq, f"{user},1,1,pv,5")),
        (RunningDailyVisitors, lambda seq, user: (seq, user, 1, 1, "pv", 5)),
    ],
)
def test_write_volume_scales_with_batch_size_not_state_size(
    spark, tmp_path, job_class, event
):
    job = job_class.create(spark, f"{tmp_path}/job")
    schema = SCHEMAS[job_class.inputs[0]]
    job.run_tables(
        [
            append_file(
                tmp_path / "input",
                schema,
                [event(user, user) for user in range(200_000)],
            )
        ]
    )
    files_before = count_rows_by_file(job.output)
    job.run_tables(
        [
            append_file(
                tmp_path / "input",
                schema,
                [event(200_000 + n, 2_500 * n) for n in range(100)],
            )
        ]
    )
    assert (
        0
        < sum(
            count
            for path, count in count_rows_by_file(job.output).items()
            if path not in files_before
        )
        <= 300
    )


def test_new_view_does_not_rewrite_spans_of_other_items(spark, deliver):
    job = HotItems.create(spark, size=10, slide=5, top=2)
    deliver(job, [f"1,{item},1,pv,1" for item in [*range(500), 1, 2]])
    spans_path = job.tables["state/spans"].path
    files_before = count_rows_by_file(spans_path)
    ranking_df = deliver(job, ["1,0,1,pv,6"])
    assert [
        count
        for path, count in count_rows_by_file(spans_path).items()
        if path not in files_before
    ] == [1]
    assert collect_tuples(ranking_df) == [
        (5, 1, 1, 2),
        (5, 2, 2, 2),
        (10, 1, 0, 2),
        (10, 2, 1, 2),
        (15, 1, 0, 1),
    ]


def test_late_request_does_not_reprocess_subsequent_visits(spark, deliver):
    job = SiteVisits.create(spark)
    deliver(job, [("ip", "", hour * 3600, "GET", "/") for hour in range(100, 110)])
    requests_df = create_df(spark, "ts timestamp", [(5,), (109 * 3600,)])
    assert job._periods_in_reach(requests_df, job.longest.read()) == [108, 109]


def test_views_past_allowed_lateness_go_to_late_table(spark, deliver):
    job = EstimatedVisitors.create(spark, lateness=60)
    deliver(job, [(1, 1, 1, "pv", 5), (1, 1, 1, "pv", 7200)])
    assert collect_tuples(
        deliver(job, [(2, 1, 1, "pv", 6), (2, 1, 1, "pv", 7201)])
    ) == [(3600, 1, 1), (10800, 2, 2)]
    assert collect_tuples(job.late.read()) == [(2, 1, 6)]


def test_keyed_table_compacts_folders_and_upserts_idempotently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_LEVEL", 2)
    monkeypatch.setattr(tables, "FEW_KEYS", 2)
    schema = "key bigint, value bigint"
    table, expected = KeyedTable(spark, str(tmp_path), schema, ["key"]), {}
    for batch_id in sorted([*range(14), 2, 8]):
        deleted_keys_df = create_df(spark, "key bigint", [((batch_id + 2) % 5,)])
        table.upsert(
            create_df(spark, schema, [(batch_id % 5, batch_id)]),
            batch_id,
            instead_of=deleted_keys_df,
        )
        expected = {
            key: value for key, value in expected.items() if key != (batch_id + 2) % 5
        }
        expected[batch_id % 5] = batch_id
        assert dict(collect_tuples(table.read())) == expected
    assert len(list(tmp_path.glob("part=0/*"))) == len(table.folders()) == 4
    for count in (2, 4):
        keys_df = spark.range(count).select(col("id").alias("key"))
        assert dict(collect_tuples(table.lookup(keys_df))) == {
            key: value for key, value in expected.items() if key < count
        }


def test_batch_value_deletes_only_its_own_superseded_files(spark, tmp_path):
    BatchValue(spark, str(tmp_path)).write("first", 0)
    restarted = BatchValue(spark, str(tmp_path))
    for batch_id in (1, 2, 2, 5):
        restarted.write(batch_id, batch_id)
    assert [restarted.read(before_batch_id) for before_batch_id in (0, 5, None)] == [
        None,
        2,
        5,
    ]
    assert restarted.superseded() == [f"{tmp_path}/0.json"]
