import os

import pyarrow.parquet as pq
import pytest

from clickweir.operators.skew import MIN_SLICE_ROWS_SETTING
from clickweir.session import (
    LARGE_INPUT_BYTES_SETTING,
    SHARED_DIR_SETTING,
    build_session,
)
from clickweir.sources.tables import SCHEMAS, stream_parquet
from tests import awkward
from tests.support import create_arrow_table, add_seq


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone with a half-hour offset and daylight saving, to expose time zone dependencies."""
    session = build_session(
        "clickweir tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            SHARED_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    yield session
    session.stop()


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def large_dir():
    """Path to the largest sample of the e-commerce logs."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the mid-sized sample of the e-commerce logs."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Path to the smallest sample of the e-commerce logs."""
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to small synthetic tables that cover edge cases. See `tests.awkward`."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of a test."""
    overridden_keys = set()

    def set_conf(overrides):
        overridden_keys.update(overrides)
        for name, value in overrides.items():
            spark.conf.set(name, value)

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def as_if_large(settings):
    """Force hot-key splitting and the other large-input code paths, even for small tables."""
    settings({MIN_SLICE_ROWS_SETTING: "5", LARGE_INPUT_BYTES_SETTING: "0"})


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a job's input, continuing the sequence numbers, and run the job until they are processed."""
    input_dir, all_rows = tmp_path / "inbox", []
    input_dir.mkdir()

    def append_and_run(job, rows):
        schema = SCHEMAS[job.inputs[0]]
        offset = len(all_rows)
        all_rows.extend(rows)
        if rows:
            pq.write_table(
                create_arrow_table(schema, add_seq(all_rows)[offset:]),
                input_dir / f"{offset}.parquet",
            )
        return job.run(stream_parquet(spark, str(input_dir), schema))

    return append_and_run
