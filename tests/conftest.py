"""Shared fixtures. Sample tables are read from the directory set in TEST_DATA_DIR."""

import contextlib
import os
from pathlib import Path

import pytest

from caseload.session import (
    BROADCAST_BYTES,
    RESULTS_DIR,
    SLICE_ROWS,
    build_session,
    session_setting,
)
from caseload.sources.datasets import DatasetStore
from tests.support.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a local SparkSession in an empty directory so that, as on a cluster, workers can't import the package.

    Failed tasks are retried once.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        RESULTS_DIR: str(tmp_path_factory.mktemp("results")),
    }
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(samples, tmp_path_factory) -> str:
    """Copy the smallest sample tables, adding nulls, edge-case values and hot keys that hold a third of the rows."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(samples / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def store(spark, tmp_path) -> DatasetStore:
    return DatasetStore.at(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths: disable lookup broadcasts and split groups into small slices."""
    with session_setting(spark, BROADCAST_BYTES, "0"), session_setting(
        spark, SLICE_ROWS, "20"
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def broadcast_rows(spark, monkeypatch) -> list[int]:
    """Record the row count of each DataFrame that receives a broadcast hint during the test."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_hint = dataframe_cls.hint

    def recording_hint(df, name, *parameters):
        if name == "broadcast":
            row_counts.append(df.count())
        return original_hint(df, name, *parameters)

    monkeypatch.setattr(dataframe_cls, "hint", recording_hint)
    return row_counts
