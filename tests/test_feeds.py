"""Tests for parsing, ingesting and transporting raw lines. Lines are synthetic, and many are deliberately malformed."""

from dataclasses import replace
from datetime import datetime

import pytest

from clickweir.plans.feeds.ingest import ingest, read_quarantine
from clickweir.plans.feeds.transport import TopicTail, behavior_archive_replay
from clickweir.sources.feeds import (
    ACCESS_FEED,
    BEHAVIOR_FEED,
    LOGIN_FEED,
    MalformedLineError,
)
from clickweir.sources.lines import assign_line_seq, read_text
from clickweir.sources.tables import LINES_SCHEMA, read_table
from clickweir.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.support import create_df, midnight, add_seq, collect_tuples

BEHAVIOR_REJECT_REASONS = {
    "1,2,3,pv,4": None,
    " +1\t,-002, 3 ,\x00 pv\r,4\r": None,
    "1,2,3,,4102444799,extra,": None,
    "-9223372036854775808,9223372036854775807,2147483647,pv,-0": None,
    "0" * 40 + "1,2,3,pv,4": None,
    None: "empty",
    " \t\r": "empty",
    " ": "short",
    "1,2,3,pv": "short",
    ",,,,": "bad_number",
    "1,2,2147483648,pv,4": "bad_number",
    "9223372036854775808,2,3,pv,4": "bad_number",
    "x,2,3,pv,-1": "bad_number",
    "1,2,3,pv,-1": "bad_time",
    "1,2,3,pv,4102444800": "bad_time",
    "1,2,3,pv,9223372036854775807": "bad_time",
}
INVALID_INTEGERS = [
    "1.",
    "1.0",
    ".",
    "+",
    "+-1",
    "- 1",
    "1 1",
    "1e3",
    "1L",
    "0x1",
    '"1"',
    "１",
    "١",
    "1 ",
    "1\x7f",
    "\x851",
]
INVALID_TIMESTAMPS = [
    "30/02/2024:00:00:00",
    "1/03/2024:00:00:00",
    "01/Mar/2024:00:00:00",
    "01/03/2024:24:00:00",
    "01/03/2024:00:00:60",
    "01/03/2024:00:00:00.5",
    "31/12/1969:23:59:59",
    "01/01/2100:00:00:00",
    "01/01/0000:00:00:00",
    "29/02/1500:00:00:00",
    "00/00/2024:00:00:00",
]


def create_lines_df(spark, lines):
    return create_df(spark, LINES_SCHEMA, add_seq(lines))


def test_behavior_lines_get_first_matching_reject_reason(spark):
    reasons = BEHAVIOR_REJECT_REASONS | {
        f"{number},2,3,pv,4": "bad_number" for number in INVALID_INTEGERS
    }
    assert (
        dict(
            collect_tuples(
                BEHAVIOR_FEED.parse(create_lines_df(spark, reasons)), "line", "reason"
            )
        )
        == reasons
    )


def test_access_lines_with_invalid_timestamps_are_rejected(spark):
    lines = [
        f"192.0.2.1 - - {timestamp} +0000 GET /" for timestamp in INVALID_TIMESTAMPS
    ]
    assert collect_tuples(
        ACCESS_FEED.parse(create_lines_df(spark, lines)), "reason"
    ) == [("bad_time",)] * len(lines)


def test_access_lines_are_split_on_single_spaces_and_not_trimmed(spark):
    time = "29/02/2024:00:00:07"
    lines = [
        f" - - {time} +0800 get /a\r",
        f"ip - - {time} z GET  HTTP/1.1",
        f"ip - - {time} z GET   ",
        "\t " * 9,
    ]
    ts = midnight(2024, 2, 29) + 7
    events_df = ACCESS_FEED.events(create_lines_df(spark, lines))
    assert collect_tuples(events_df) == [
        (1, "", "", ts, "get", "/a\r"),
        (2, "ip", "", ts, "GET", ""),
    ]
    assert collect_tuples(
        ACCESS_FEED.rejected(create_lines_df(spark, lines)), "seq", "reason"
    ) == [(3, "short"), (4, "empty")]


def test_access_timestamps_are_parsed_in_configured_time_zone(spark):
    lines_df = create_lines_df(spark, ["ip - - 01/03/2024:08:00:00 +0000 GET /"])
    assert collect_tuples(
        replace(ACCESS_FEED, zone="Asia/Shanghai").events(lines_df), "ts"
    ) == [(midnight(2024, 3, 1),)]


def test_access_timestamps_respect_daylight_saving_time(spark):
    lines_df = create_lines_df(
        spark, [f"ip - - {day}/03/2024:12:00:00 +0000 GET /" for day in (30, 31)]
    )
    expected = [
        (midnight(2024, 3, 30) + 11 * 3600,),
        (midnight(2024, 3, 31) + 10 * 3600,),
    ]
    assert (
        collect_tuples(
            replace(ACCESS_FEED, zone="Europe/Berlin").events(lines_df), "ts"
        )
        == expected
    )


def test_text_lines_are_numbered_across_files_and_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {n} é\r" if n % 7 else "" for n in range(900)]
    for name, file_lines in {
        "c": lines[500:],
        "a": lines[:20],
        "b": lines[20:500],
    }.items():
        (tmp_path / f"{name}.log").write_bytes(
            "".join(f"{line}\n" for line in file_lines).encode()
        )
    assert collect_tuples(read_text(spark, str(tmp_path))) == add_seq(lines)


def test_ingest_is_idempotent_and_preserves_other_loads(spark, tmp_path):
    morning_df = create_df(
        spark, LINES_SCHEMA, [(1, "1,ip,fail,5"), (2, "broken"), (3, "1,ip,fail,5")]
    )
    evening_df = create_df(
        spark, LINES_SCHEMA, [(4, "2,ip,success,86399"), (5, "2,ip,success,86400")]
    )
    for load_id, lines_df in [
        ("morning", morning_df),
        ("evening", evening_df),
        ("morning", morning_df),
    ]:
        ingested_df = ingest(lines_df, LOGIN_FEED, str(tmp_path), load_id)

    assert collect_tuples(ingested_df, "seq") == [(1,), (3,), (4,), (5,)]
    assert collect_tuples(read_quarantine(spark, str(tmp_path))) == [
        ("login_lines", 2, "broken", "short")
    ]
    partitions = sorted(
        path.name for path in tmp_path.glob("login_log.parquet/event_day=*")
    )
    assert partitions == ["event_day=1970-01-01", "event_day=1970-01-02"]


@pytest.mark.parametrize("strict", [False, True])
def test_corrected_load_replaces_its_ingested_and_quarantined_rows(
    spark, tmp_path, strict
):
    load_id = "week 1/[a]*"
    ingest(
        create_df(spark, LINES_SCHEMA, [(7, "1,ip,fail,5"), (8, "broken")]),
        LOGIN_FEED,
        str(tmp_path),
        "other",
    )
    ingest(
        create_lines_df(spark, ["1,ip,fail,5", "broken"]),
        LOGIN_FEED,
        str(tmp_path),
        load_id,
    )
    ingested_df = ingest(
        create_lines_df(spark, ["1,ip,fail,86405", "2,ip,fail,86406"]),
        LOGIN_FEED,
        str(tmp_path),
        load_id,
        strict,
    )
    assert collect_tuples(ingested_df, "seq", "ts") == [
        (1, 86_405),
        (2, 86_406),
        (7, 5),
    ]
    assert collect_tuples(read_quarantine(spark, str(tmp_path)), "seq") == [(8,)]


def test_strict_ingest_raises_on_first_malformed_line_and_writes_nothing(
    spark, tmp_path
):
    with pytest.raises(MalformedLineError, match="line 2 is malformed"):
        ingest(
            create_lines_df(spark, ["1,ip,fail,5", "x,ip,fail,5", ""]),
            LOGIN_FEED,
            str(tmp_path),
            "load",
            strict=True,
        )
    assert not list(tmp_path.iterdir())


def test_archive_replay_round_trips_through_text(spark, awkward_dir, tmp_path):
    written_seqs = {
        seq
        for (seq,) in collect_tuples(
            behavior_archive_replay(spark, awkward_dir, str(tmp_path)), "seq"
        )
    }
    archive_rows = collect_tuples(read_table(spark, awkward_dir, "behavior_log"))
    expected_rows = sorted(
        (row for row in archive_rows if row[0] in written_seqs),
        key=lambda row: (row[5] // 86_400, row[0]),
    )

    parsed_rows = collect_tuples(
        BEHAVIOR_FEED.events(read_text(spark, f"{tmp_path}/lines"))
    )
    assert [row[1:] for row in parsed_rows] == [
        (*row[1:5], int(row[5])) for row in expected_rows
    ]
    unwritable_seqs = collect_tuples(
        spark.read.parquet(f"{tmp_path}/unwritable"), "seq"
    )
    assert unwritable_seqs == [
        row[:1] for row in archive_rows if row[0] not in written_seqs
    ]


def test_topic_tail_skips_backlog_and_resumes_after_restart(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for messages in (["backlog"], ["one", "", None, "two\r\nlines"], ["one", "é"]):
        topic.publish(create_lines_df(spark, messages).coalesce(1))
        job = TopicTail.create(spark, f"{tmp_path}/job")
        consumed_df = job.run(job.attach(topic))
    assert [line for _, line in collect_tuples(consumed_df)] == [
        "one",
        "",
        "two\r\nlines",
        "one",
        "é",
    ]


def test_kafka_url_is_parsed_into_connector_options():
    topic = open_topic(
        "kafka://one.invalid:9092,two.invalid:9092/views?startingOffsets=earliest"
    )
    assert topic.connector_options(subscribe=topic.name, startingOffsets="latest") == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "views",
        "startingOffsets": "earliest",
    }
    assert open_topic("some/folder") == FolderTopic("some/folder")
    with pytest.raises(ValueError):
        open_topic("kafka://one.invalid:9092")


def test_kafka_records_preserve_offset_order_with_out_of_order_timestamps(spark):
    records = [
        (11, 0, 8, None),
        (10, 0, 7, "é".encode()),
        (12, 0, 6, b"first"),
        (9, 1, 3, b"early"),
        (13, 1, 4, b"late"),
    ]
    rows = [(datetime(2024, 3, 1, hour), *fields) for hour, *fields in records]
    records_df = spark.createDataFrame(
        rows, "timestamp timestamp, partition int, offset bigint, value binary"
    )
    assert collect_tuples(assign_line_seq(KafkaTopic.decode(records_df))) == add_seq(
        ["early", "first", "é", None, "late"]
    )
