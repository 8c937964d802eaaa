"""End-to-end CLI tests, from text input to output tables. All log lines are synthetic."""

import shutil
from pathlib import Path

import pytest

from clickweir.catalog import JOBS, REPORTS
from clickweir.cli import BAD_LINES, OK, build_parser, main
from clickweir.plans.ads.live import AdBlacklist
from clickweir.plans.items.live import HotItems, ItemDailyStats
from clickweir.session import get_shared_dir
from tests.support import write_data_dir, add_seq, collect_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding `~` to the test's temporary directory."""
    return lambda command: main(command.replace("~", str(tmp_path)).split(), spark)


def test_commands_print_help(capsys):
    parser = build_parser()
    for command in (
        [["stream", name] for name in JOBS]
        + [["report", name] for name in REPORTS]
        + [["report"], []]
    ):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage: clickweir" in capsys.readouterr().out


def test_validate_ingest_and_report_from_text_input(spark, run, tmp_path, capsys):
    (tmp_path / "good.csv").write_text("1,7,1,pv,1\n2,7,1,pv,2\n")
    (tmp_path / "bad.csv").write_text("3,8,1,pv,3\n3,8\n")
    assert run("validate behavior_lines --format text --input ~/good.csv") == OK
    assert run("validate behavior_lines --format text --input ~/bad.csv") == BAD_LINES
    assert "bad_lines=1 first_bad_seq=2" in capsys.readouterr().out

    assert (
        run(
            "ingest behavior_lines --format text --input ~/bad.csv --output ~/data --strict"
        )
        == BAD_LINES
    )
    assert (
        run(
            "ingest behavior_lines --format text --input ~/good.csv --output ~/data --strict"
        )
        == OK
    )
    assert run("report mean-event-time --data ~/data --size 60 --output ~/means") == OK
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/means")) == [(60, 7, 2, 1.0)]


def test_text_loads_preserve_arrival_order_on_rerun(spark, run, tmp_path):
    for name, timestamps in {"first": [9, 8], "second": [7, 3]}.items():
        (tmp_path / name).write_text(
            "".join(f"1,1,north,ford,{ts}\n" for ts in timestamps)
        )
    for name in ("first", "second", "first"):
        assert (
            run(f"ingest ad_click_lines --format text --input ~/{name} --output ~/data")
            == OK
        )

    assert (
        run("report ad-click-verdicts --data ~/data --output ~/audit --limit 2") == OK
    )
    verdicts = collect_tuples(
        spark.read.parquet(f"{tmp_path}/audit/verdicts"), "click_no", "ts", "verdict"
    )
    assert verdicts == [(1, 9, "pass"), (2, 8, "pass"), (3, 7, "warn"), (4, 3, "drop")]


def test_hot_items_job_consumes_published_lines(spark, run, tmp_path):
    (tmp_path / "views.csv").write_text("1,7,1,pv,1\n2,8,1,pv,2\nbroken\n3,8,1,pv,3\n")
    assert run("publish --format text --input ~/views.csv --topic ~/topic") == OK
    assert (
        run(
            "stream hot-items --format topic --input ~/topic --output ~/job --size 5 --top 1"
        )
        == OK
    )

    job = HotItems.create(spark, f"{tmp_path}/job")
    assert collect_tuples(job.result()) == [(5, 1, 8, 2)]
    assert collect_tuples(job.quarantine.read(), "seq", "line") == [(3, "broken")]


def test_export_excludes_older_table_versions(spark, run, tmp_path, capsys):
    (tmp_path / "logs").mkdir()
    for name in ("first", "second"):
        (tmp_path / "logs" / name).write_text(f"1,7,1,pv,1\n{name}\n")
        run("stream page-views --format text --input ~/logs --output ~/job --size 60")

    assert run("export --job ~/job --output ~/copy") == OK
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/copy")) == [(60, 2)]
    assert run("export --job ~/job --table quarantine") == OK
    assert "|second|short" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="choose from counts, late, quarantine"):
        run("export --job ~/job --table rankings")


def test_job_resumes_after_superseded_versions_are_deleted(
    spark, run, tmp_path, capsys
):
    def stream_page_view(name):
        (tmp_path / "logs" / name).write_text("1,7,1,pv,1\n")
        assert (
            run("stream item-daily-stats --format text --input ~/logs --output ~/job")
            == OK
        )

    (tmp_path / "logs").mkdir()
    for name in ("first", "second", "third"):
        stream_page_view(name)
    assert run("superseded --job ~/job") == OK
    oldest_version_dir = tmp_path / "job/stats/part=0/batch=0"
    assert capsys.readouterr().out.split() == [str(oldest_version_dir)]

    shutil.rmtree(oldest_version_dir)
    stream_page_view("fourth")
    assert collect_tuples(
        ItemDailyStats.create(spark, f"{tmp_path}/job").result(), "views"
    ) == [(4,)]


def test_report_cleans_up_shared_dir(spark, run, tmp_path):
    write_data_dir(
        tmp_path / "data",
        access_log=add_seq([("ip", "", 1, "GET", "/"), ("ip", "", 2, "GET", "/a")]),
    )
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    assert run("report page-click-depth --data ~/data --output ~/depths") == OK
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/depths")) == [
        ("/", 0, 1),
        ("/a", 1, 1),
    ]
    assert set(shared_dir.iterdir()) == paths_before


def test_click_cap_follows_text_line_order_across_restarts(spark, run, tmp_path):
    (tmp_path / "logs").mkdir()
    for name, timestamps in {"first": [9, 8], "second": [7, 3, 5]}.items():
        (tmp_path / "logs" / name).write_text(
            "".join(f"1,1,north,ford,{ts}\n" for ts in timestamps)
        )
        assert (
            run(
                "stream ad-blacklist --format text --input ~/logs --output ~/job --limit 3"
            )
            == OK
        )
    assert collect_tuples(
        AdBlacklist.create(spark, f"{tmp_path}/job").result(), "ts"
    ) == [(3,)]


def test_backfill_overwrites_exactly_the_requested_days(spark, run, tmp_path):
    def make_views(*days):
        return add_seq([(1, 7, 1, "pv", day * 86_400 + 86_399) for day in days])

    write_data_dir(tmp_path / "before", behavior_log=make_views(0, 1, 2))
    write_data_dir(tmp_path / "after", behavior_log=make_views(0, 0, 1, 1))
    run("report hourly-traffic-backfill --data ~/before --output ~/table")
    run(
        "report hourly-traffic-backfill --data ~/after --output ~/table --days 1970-01-02..1970-01-03"
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/table"), "window_end", "pv"
    ) == [(86_400, 1), (172_800, 2)]
