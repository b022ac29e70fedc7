"""Shared fixtures: a single local SparkSession and the test datasets."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from citytraits.session import build_session
from tests import awkward
from tests.rows import write_tables
from tests.runs import BackgroundJobRunner

_SETTINGS = {
    "spark.driver.memory": "6g",
    # Tests run many small plans once each; the optimizing JIT compiler would cost more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "3",
    # Disable AQE partition coalescing so that tests exercise multiple partitions.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Results must not depend on the session time zone, so use one with an unusual UTC offset.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Allow two attempts per task so that tests can inject a task failure.
    session = build_session("local[4,2]", _SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def pool(spark) -> Iterator[ThreadPoolExecutor]:
    """Provide a thread pool to run small jobs concurrently, since query planning dominates their runtime."""
    thread_pool = ThreadPoolExecutor(5)
    yield thread_pool
    thread_pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def runs(spark, pool, tmp_path_factory) -> BackgroundJobRunner:
    return BackgroundJobRunner(spark, pool, tmp_path_factory.mktemp("runs"))


@pytest.fixture
def checkpoint_sizes(spark, monkeypatch) -> list[int]:
    """Record the row count of each checkpoint created on the test's thread."""
    dataframe_cls = type(spark.range(0))
    test_thread = threading.current_thread()
    row_counts = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        if threading.current_thread() is test_thread:
            row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_count)
    return row_counts


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))
