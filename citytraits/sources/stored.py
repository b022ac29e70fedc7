"""Incrementally written tables that persist across runs.

Each batch is a write-once Parquet folder, ``batch=<id>``. Writes are idempotent, and reading with
``before`` returns the table as of the start of that batch. A micro-batch replayed after a restart
therefore computes the same rows, and they are stored exactly once.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citytraits.execution import create_local_df
from citytraits.operators.ordering import latest_per_key
from citytraits.sources.folders import Folder

_BATCH_PREFIX = "batch="
_RANGES_PER_FILTER = 32


def batch_folder(table_folder: Folder, batch_id: int) -> Folder:
    """Return the folder for one batch of a table."""
    return table_folder / f"{_BATCH_PREFIX}{batch_id}"


def list_batch_ids(table_folder: Folder, before: int | None = None) -> list[int]:
    """Return a table's batch IDs in ascending order, optionally only those below ``before``."""
    ids = (
        int(name.removeprefix(_BATCH_PREFIX))
        for name in table_folder.names()
        if name.startswith(_BATCH_PREFIX)
    )
    return sorted(batch_id for batch_id in ids if before is None or batch_id < before)


def next_batch_id(table_folder: Folder) -> int:
    """Return a table's next batch ID, or 0 if it has no batches."""
    return max(list_batch_ids(table_folder), default=-1) + 1


def read_key_columns(table_folder: Folder) -> list[str] | None:
    """Return the key columns if the folder holds a ``KeyedTable``, otherwise None."""
    return batch_folder(table_folder, 0).stored_recipe().get("keys")


def compute_covering_ranges(df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return a few tight ranges covering all values of an integer column. An outlier gets its own range."""
    value = F.col(column)
    values_df = df.select(column).dropna()
    min_value, max_value = values_df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return []
    bucket = F.floor(
        (value - min_value) / ((max_value - min_value) // _RANGES_PER_FILTER + 1)
    )
    return sorted(
        (low, high)
        for _, low, high in values_df.groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )


def build_range_filter(
    column: str, ranges: Sequence[tuple[int, int]], margin: int
) -> Column:
    """Build a predicate for values within ``margin`` of any range. Pushdown lets Parquet skip files and pages."""
    predicates = [
        F.col(column).between(low - margin, high + margin) for low, high in ranges
    ]
    return reduce(operator.or_, predicates, F.lit(False))


class BatchTable:
    """An append-only table."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it already exists, and return its stored rows."""
        return batch_folder(self.folder, batch_id).write_table(df.select(*self.columns))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self._scan(list_batch_ids(self.folder, before)).drop("batch")

    def since(self, start_id: int) -> DataFrame:
        """Read the rows of batch ``start_id`` and all later batches."""
        return self._scan(
            [
                batch_id
                for batch_id in list_batch_ids(self.folder)
                if batch_id >= start_id
            ]
        ).drop("batch")

    def last_batch(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for tables where each batch is a full snapshot."""
        return self._scan(list_batch_ids(self.folder, before)[-1:]).drop("batch")

    def read_stream(self) -> DataFrame:
        """Read the table's batches as a stream."""
        self.folder.create()
        reader = self.folder.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.folder.path)

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return create_local_df(spark, [], schema)
        paths = [batch_folder(self.folder, batch_id).path for batch_id in batch_ids]
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, where the latest batch takes precedence.

    A batch holds only changed rows, one per key, so an upsert never rewrites unchanged rows.
    A full snapshot is written after ``snapshot_every`` batches and then each time the batch count doubles,
    and reads start from the latest snapshot. The amortized cost per batch does not grow with the table.
    """

    def __init__(
        self, folder: Folder, schema: str, keys: Sequence[str], snapshot_every: int = 32
    ):
        super().__init__(
            replace(folder, recipe={**folder.recipe, "keys": list(keys)}), schema
        )
        self.keys = list(keys)
        self._snapshots = BatchTable(folder / "snapshots", schema)
        self._snapshot_every = snapshot_every

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert a batch unless it already exists, and return its stored rows."""
        stored_df = super().write(batch_id, df)
        last_snapshot_id = max(list_batch_ids(self._snapshots.folder), default=0)
        if batch_id - last_snapshot_id >= max(self._snapshot_every, last_snapshot_id):
            self._snapshots.write(batch_id, self.read(before=batch_id + 1))
        return stored_df

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key, either now or before the given batch."""
        batch_ids = list_batch_ids(self.folder, before)
        snapshot_ids = list_batch_ids(self._snapshots.folder, before)[-1:]
        base_ids = snapshot_ids or batch_ids[:1]
        base_df = (
            (self._snapshots if snapshot_ids else self)._scan(base_ids).drop("batch")
        )
        later_ids = [batch_id for batch_id in batch_ids if batch_id > base_ids[0]]
        if not later_ids:
            return base_df
        changes_df = self._scan(later_ids)
        unchanged_df = base_df.join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return (
            latest_per_key(changes_df, self.keys, ["batch"])
            .select(*self.columns)
            .unionByName(unchanged_df)
        )
