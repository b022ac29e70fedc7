"""Tests for write-once folders, incremental keyed tables and storage of intermediate results."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from citytraits.execution import (
    append_and_compact,
    create_local_df,
    materialize_with_metrics,
    union_all,
)
from citytraits.session import checkpoint_folder
from citytraits.sources.folders import Folder, stored_by
from citytraits.sources.stored import KeyedTable
from tests.compare import to_sorted_rows

SCHEMA = "key int, value string"


class FakeClusterContext:
    """Minimal fake of a cluster SparkContext for testing checkpoint directory selection."""

    master = "yarn"
    folder = None

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, folder: str) -> None:
        self.folder = folder


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=FakeClusterContext(), conf={}))
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        checkpoint_folder(SimpleNamespace(sparkContext=FakeClusterContext(), conf=conf))
        == "hdfs:///shared"
    )


def test_checkpoint_metrics_are_not_double_counted_on_task_retry(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise MemoryError("the task is lost")

    checkpoint_dir = Path(urlparse(checkpoint_folder(spark)).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    df = spark.range(0, 100, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    materialized_df, count, max_id = materialize_with_metrics(
        df, F.count("*"), F.max("id")
    )
    assert (materialized_df.count(), count, max_id) == (100, 100, 99)
    assert set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints


def test_output_is_published_atomically_and_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path)) / "table"

    def write_then_fail(path: str) -> None:
        spark.range(3).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        folder.publish(write_then_fail)
    assert not list(tmp_path.iterdir())
    assert (
        to_sorted_rows(folder.write_table(spark.range(1)))
        == to_sorted_rows(folder.write_table(spark.range(5)))
        == [(0,)]
    )
    assert to_sorted_rows(
        folder.stage(lambda: pytest.fail("a finished stage was built again"))
    ) == [(0,)]


def test_keyed_table_returns_latest_row_per_key_as_of_any_batch(spark, tmp_path):
    table = KeyedTable(Folder(spark, str(tmp_path)), SCHEMA, ["key"], snapshot_every=2)
    batches = [
        [(1, "a"), (2, "a")],
        [(2, None)],
        [],
        [(3, "d"), (1, "d")],
        [(3, "e")],
        [(4, "f")],
    ]
    for batch_id, rows in enumerate(batches):
        table.write(batch_id, create_local_df(spark, rows, SCHEMA))
    table.write(1, create_local_df(spark, [(9, "a replay changes nothing")], SCHEMA))

    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "batch=2",
        "batch=4",
    ]
    for before_batch_id in range(len(batches) + 1):
        assert to_sorted_rows(table.read(before_batch_id)) == sorted(
            dict(row for rows in batches[:before_batch_id] for row in rows).items()
        )


def test_temp_table_is_deleted_on_context_exit(spark):
    with stored_by(
        create_local_df(spark, [(1, "a"), (2, "b")], SCHEMA), "key"
    ) as partitioned_df:
        files = [Path(urlparse(file).path) for file in partitioned_df.inputFiles()]
        assert sorted(file.parent.name for file in files if file.exists()) == [
            "key=1",
            "key=2",
        ]
    assert not any(file.exists() for file in files)


def test_append_and_compact_reduces_dataframe_count_and_preserves_rows(spark):
    dfs = []
    for i in range(20):
        dfs = append_and_compact(dfs, spark.range(i, i + 1, numPartitions=1))
    assert len(dfs) < 20
    assert to_sorted_rows(union_all(dfs)) == [(i,) for i in range(20)]
