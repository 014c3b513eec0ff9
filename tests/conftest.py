from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pytest

from ringback.operators.skew import MIN_HOT_KEY_ROWS_SETTING
from ringback.session import build_session
from ringback.sources import batch_table
from tests import odd_rows
from tests.tables import write_tables

# The tests run many short queries, which are fastest with only the C1 JIT compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC and with DST to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.stage.maxConsecutiveAttempts": "1000",
            # Some tests read stage metrics, and Spark evicts skipped stages first.
            "spark.ui.retainedStages": "100000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_keys_are_busy(configure):
    """Lower the hot key threshold so that small tables exercise skew handling."""
    configure(MIN_HOT_KEY_ROWS_SETTING, 5)


@pytest.fixture
def fail_commit(monkeypatch):
    """Simulate a crash by failing a table's next commit after its data is written."""

    def inject_failure(table_name):
        original_create_marker = batch_table.create_marker

        def fail_once(spark, path):
            if f"/{table_name}/_commits/" in path:
                monkeypatch.setattr(
                    batch_table, "create_marker", original_create_marker
                )
                raise OSError("made-up crash")
            original_create_marker(spark, path)

        monkeypatch.setattr(batch_table, "create_marker", fail_once)

    return inject_failure


@pytest.fixture
def shuffle_output_keeps_vanishing(spark):
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = Event()
    executor_id = spark._jsc.sc().env().executorId()

    def drop_shuffle_output():
        while not stop_event.wait(0.7):
            tracker.removeOutputsOnExecutor(executor_id)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(drop_shuffle_output)
        yield
        stop_event.set()
        future.result()


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes rows as input tables in a new directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )
