"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matchspark.plans import folder
from matchspark.session import build_session
from matchspark.sources import files, workspace
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[4]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, str], None]) -> None:
    """Disable partition coalescing so that small inputs span several shuffle partitions, as large tables do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "7")


@pytest.fixture
def count_work_tables(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[], int]:
    """Give the test a scratch directory isolated from other sessions and return a function that counts its tables."""
    scratch_dir = workspace.new_scratch_path(spark, "test")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: scratch_dir)
    return lambda: len(files.list_names(spark, f"{scratch_dir}/matchspark"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def features_path(spark: SparkSession, medium_dir: str) -> str:
    return folder.stored_features(spark, medium_dir, columns=["*"])
