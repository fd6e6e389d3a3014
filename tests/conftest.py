"""Shared fixtures for the Spark session and input tables."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from metercast.session import build_session
from metercast.sources.schemas import SCHEMAS
from metercast.sources.tables import Table
from tests.awkward import make_edge_case_tables
from tests.tables import add_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, so favour fast startup over JIT optimisation and large buffers.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            "-XX:MetaspaceSize=512m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a time zone with DST transitions, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Helsinki",
        # Keep tiny inputs in multiple partitions to exercise cross-partition logic.
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def smallest():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return add_files(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return add_files(tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS})


@pytest.fixture
def data(tmp_path):
    """Return a per-test input directory, initialised with an empty holiday calendar."""
    return add_files(tmp_path / "data", holiday_calendar=[])


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def crash_before(monkeypatch):
    """Return a context manager that fails appends to the named table and expects the job to raise."""

    @contextmanager
    def inject_write_failure(table_name):
        original_append = Table.append

        def failing_append(table, *args):
            if table.path.endswith(f"/{table_name}"):
                raise OSError("planned crash")
            original_append(table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="planned crash"
        ):
            patch.setattr(Table, "append", failing_append)
            yield

    return inject_write_failure
