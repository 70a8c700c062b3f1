"""Shared fixtures for the Spark session, export directories and warehouse."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.storage.warehouse import Warehouse
from tests import samples

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local session in a non-UTC time zone, since results must not depend on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "4",
        # At this data size, compression would hide the partition skew caused by a hot key.
        "spark.shuffle.compress": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    with SparkSession.builder.master("local[4]").config(
        map=settings
    ).getOrCreate() as session:
        yield session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Provide a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path) -> Iterator[Warehouse]:
    """Provide an empty warehouse, then drop its catalog tables so tests can reuse the names."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    yield warehouse
    for table in spark.sql(f"SHOW TABLES LIKE '{warehouse.prefix}_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")


@pytest.fixture
def new_process(monkeypatch) -> Callable[[], None]:
    """Provide a function that simulates a restart, attributing existing files to an earlier run."""
    return lambda: monkeypatch.setattr("orderloom.storage.commits._own_ids", set())


@pytest.fixture(scope="session")
def tiny_exports() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_exports() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_exports() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_exports(tmp_path_factory) -> str:
    return samples.write_exports(
        tmp_path_factory.mktemp("odd"), samples.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0)
        for name, table in samples.generate_dirty_tables().items()
    }
    return samples.write_exports(tmp_path_factory.mktemp("empty"), tables)


def _get_test_data_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
