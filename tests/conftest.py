import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pulseloom.plans.segments import MIN_ROWS_SETTING
from pulseloom.session import build_session, default_settings
from tests.support.logs import append_log_file
from tests.support.odd_logs import write_edge_case_logs

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "3",
        # On a local file system, the default checkpoint manager spawns a process for every rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with build_session("tests", "local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_logs(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def small_segments(spark) -> Iterator[None]:
    """Lower the minimum segment size so that small inputs exercise hot-key splitting."""
    with default_settings(spark, {MIN_ROWS_SETTING: "5"}):
        yield


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def log(inbox):
    """Return a helper that writes rows to a log table, assigning `seq` starting from 1."""
    return lambda table, rows: append_log_file(
        inbox, table, [(seq, *row) for seq, row in enumerate(rows, 1)]
    )
