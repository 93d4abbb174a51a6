"""Shared fixtures for the Spark session, test data directories and fault injection."""

import itertools
import os
from contextlib import ExitStack, contextmanager

import pytest

from playtally.operators.skew import HOT_GROUP_ROWS_SETTING
from playtally.runtime import get_session, session_settings
from playtally.sources.filesystem import FileSystem
from tests.helpers import write_data_dir
from tests.odd_data import generate_edge_case_tables


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Each plan runs once on a small input, so the optimizing JIT is not worth its overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))


@pytest.fixture
def split_small_groups(settings):
    """Lower the hot-group threshold so that small inputs exercise the skew-handling paths."""
    settings({HOT_GROUP_ROWS_SETTING: "2"})


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that injects a failure at the nth file move and asserts it is raised.

    Only moves whose target path contains `into` are counted.
    """

    @contextmanager
    def fail_on_nth_move(nth, into=""):
        original_move = FileSystem.move
        move_counter = itertools.count(1)

        def move_or_fail(self, source, target):
            if into in target and next(move_counter) == nth:
                raise SimulatedJobFailure("killed by the test")
            original_move(self, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="killed by the test"
        ):
            patch.setattr(FileSystem, "move", move_or_fail)
            yield

    return fail_on_nth_move
