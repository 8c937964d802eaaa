"""Tests for the event store: compaction must preserve every row, even with concurrent appends or failures."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from clickweir.cli import OK, main
from clickweir.plans.feeds.store import open_behavior_store, event_store_compaction_job
from clickweir.session import TASK_ROWS_SETTING
from clickweir.sources import store as store_module
from clickweir.sources.store import CompactionError, EventStore
from clickweir.sources.tables import SCHEMAS
from tests.support import (
    write_data_dir,
    create_df,
    get_executed_plan,
    query,
    collect_tuples,
)

FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


@pytest.fixture
def append(spark):
    """Return a helper that appends a batch with one event per timestamp."""

    def append_batch(store, batch_id, *timestamps):
        events = [
            (1000 * batch_id + offset, 1, 1, None, "pv", ts)
            for offset, ts in enumerate(timestamps)
        ]
        store.append(
            create_df(spark, SCHEMAS["behavior_log"], events).coalesce(1), batch_id
        )

    return append_batch


@pytest.fixture
def store(spark, tmp_path, append):
    event_store = open_behavior_store(spark, str(tmp_path))
    append(event_store, 0, 5, None, 86_400)
    append(event_store, 1, 6, None)
    return event_store


def test_compacts_archive_to_one_file_per_day(spark, awkward_dir):
    daily_stats = collect_tuples(event_store_compaction_job(spark, awkward_dir))
    expected_sql = "SELECT ts::DATE, count(*), min(seq), max(seq) FROM behavior_log GROUP BY 1 ORDER BY 1 NULLS FIRST"
    assert [row[:4] for row in daily_stats] == query(awkward_dir, expected_sql)
    assert max(row[4] for row in daily_stats) == 3 and {
        row[5] for row in daily_stats
    } == {1}


def test_empty_archive_returns_no_rows(spark, tmp_path):
    assert event_store_compaction_job(spark, write_data_dir(tmp_path)).collect() == []


def test_skips_compacted_partitions_and_ignores_replayed_batch(store, append, tmp_path):
    rows = collect_tuples(store.read())
    second_day_files = list(tmp_path.glob(f"event_day={SECOND_DAY}/*/*.parquet"))
    assert store.compact() == {FIRST_DAY: (2, 1), SECOND_DAY: (1, 1), None: (2, 1)}
    assert len(list(tmp_path.rglob("*.parquet"))) == 3 and all(
        path.exists() for path in second_day_files
    )
    append(store, 1, 6, None)
    assert collect_tuples(store.read()) == rows


def test_large_partition_is_split_by_target_file_size(store, append, tmp_path):
    for batch_id in range(2, 8):
        append(store, batch_id, *range(100))
    partition_bytes = sum(
        path.stat().st_size
        for path in tmp_path.glob(f"event_day={FIRST_DAY}/*/*.parquet")
    )
    assert store.compact(partition_bytes // 3 + 1)[FIRST_DAY] == (8, 3)
    assert store.read().count() == 605


def test_large_batches_are_sorted_in_bounded_ranges_and_compacted_in_order(
    spark, append, settings, tmp_path
):
    settings(
        {TASK_ROWS_SETTING: "50", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    store = open_behavior_store(spark, str(tmp_path))
    for batch_id in (1, 0):
        append(store, batch_id, *[0.000_001, 7, None, 86_400] * 150)
    rows = collect_tuples(store.read())
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        <= 100
    )

    assert {day: num_files for day, (_, num_files) in store.compact().items()} == {
        FIRST_DAY: 1,
        SECOND_DAY: 1,
        None: 1,
    }
    assert len(rows) == 1_200 and collect_tuples(store.read()) == rows
    for path in tmp_path.rglob("*.parquet"):
        seqs = pq.ParquetFile(path).read()["seq"].to_pylist()
        assert seqs == sorted(seqs)


def test_large_file_task_sorts_blocks_instead_of_rows(store, settings):
    settings({TASK_ROWS_SETTING: "1"})
    repartitioned_df = store_module._one_task_per_file(
        store.read().filter(f"event_day = '{FIRST_DAY}'"), {str(FIRST_DAY): 1}
    )
    last_stage = get_executed_plan(repartitioned_df).partition("Exchange")[0]
    assert "Sort [first" in last_stage and "Sort [seq" not in last_stage
    assert [row.seq for row in repartitioned_df.collect()] == [0, 1000]


def test_rows_appended_during_compaction_are_preserved(store, append, monkeypatch):
    original_commit = store._commit
    monkeypatch.setattr(
        store, "_commit", lambda *args: append(store, 2, 7) or original_commit(*args)
    )
    store.compact()
    assert collect_tuples(store.read(), "seq") == [
        (0,),
        (1,),
        (2,),
        (1000,),
        (1001,),
        (2000,),
    ]


def test_compacted_files_that_fail_validation_are_not_committed(
    spark, store, tmp_path, monkeypatch
):
    rows = collect_tuples(store.read())
    with monkeypatch.context() as patch, pytest.raises(CompactionError):
        patch.setattr(store_module, "_one_task_per_file", lambda df, _: df.fillna(0))
        store.compact()
    assert collect_tuples(store.read()) == rows
    EventStore(spark, str(tmp_path), SCHEMAS["behavior_log"]).compact()
    assert collect_tuples(store.read()) == rows


def test_compact_command_does_not_delete_files_from_other_runs(
    spark, store, tmp_path, capsys
):
    assert main(["compact", "--store", str(tmp_path)], spark) == OK
    assert (
        f"event_day={FIRST_DAY} files_before=2 files_after=1" in capsys.readouterr().out
    )
    assert len(store.superseded()) == 4 and store.read().count() == 5
