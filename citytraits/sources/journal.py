"""A durable log of service responses that survives task failures.

Spark commits a task's output only if the task succeeds. Here each task persists its own responses in
chunks through PyArrow file systems, which need their own access to storage. Files are named by
partition ID and row offset, so a retried task skips the chunks that are already saved.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citytraits.execution import materialize
from citytraits.sources.folders import Folder
from citytraits.sources.stored import BatchTable, batch_folder, next_batch_id

RequestHandler = Callable[[dict], dict]


@dataclass(frozen=True)
class Journal:
    """Logs responses with ``schema`` in ``folder``, then commits each run's to ``table`` through ``convert``."""

    folder: Folder
    schema: str
    table: BatchTable
    convert: Callable[[DataFrame], DataFrame]

    def land(self) -> None:
        """Commit pending journal entries to the table. Call this first to recover from an interrupted run."""
        batch_id = next_batch_id(self.table.folder)
        if (pending := batch_folder(self.folder, batch_id)).exists():
            self.table.write(
                batch_id,
                self.convert(
                    pending.spark.read.schema(self.schema).parquet(pending.path)
                ),
            )

    def call_each(
        self,
        requests_df: DataFrame,
        handler: RequestHandler,
        chunk_size: int,
        in_doubt: RequestHandler | None = None,
        check: Callable[[], None] | None = None,
    ) -> None:
        """Call ``handler`` for each row of ``requests_df`` and commit the responses. Each task runs ``check`` first.

        Without ``in_doubt``, calls are at-least-once: a killed task's chunk is retried. With it, calls are
        at-most-once: its placeholder responses are saved for the whole chunk first, and remain until the
        actual responses replace them. If a call raises, only that call keeps its placeholder.
        """
        if chunk_size < 1:
            raise ValueError(f"A chunk must hold at least one user, not {chunk_size}.")
        if in_doubt:
            check_speculation_disabled(requests_df.sparkSession)
        pending = batch_folder(self.folder, next_batch_id(self.table.folder))
        uri = re.sub("^s3[an]:", "s3:", pending.uri())
        schema = to_arrow_schema(StructType.fromDDL(self.schema))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if check:
                check()
            rows = (
                batch.slice(i, 1).to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            )
            (fs, path), offset = FileSystem.from_uri(uri), 0
            while True:
                file = _ChunkFile(
                    fs,
                    path,
                    f"part-{TaskContext.get().partitionId()}-{offset}.parquet",
                    schema,
                )
                num_saved = file.count()
                if not (chunk := list(itertools.islice(rows, num_saved or chunk_size))):
                    return iter(())
                if not num_saved:
                    _process_chunk(chunk, handler, in_doubt, file)
                offset += len(chunk)

        # Checkpoint so that every task attempt sees the same rows in the same order.
        requests_df = materialize(requests_df)
        pending.create()
        requests_df.mapInArrow(process_partition, "nothing int").write.format(
            "noop"
        ).mode("append").save()
        self.land()


def check_speculation_disabled(spark: SparkSession) -> None:
    """Raise if speculative execution is enabled, since it can run two attempts of a task concurrently."""
    if spark.conf.get("spark.speculation", "false") == "true":
        raise RuntimeError(
            "Turn spark.speculation off: two copies of a task must not call a service side by side."
        )


@dataclass(frozen=True)
class _ChunkFile:
    store: FileSystem
    folder: str
    name: str
    schema: pa.Schema

    def count(self) -> int:
        path = f"{self.folder}/{self.name}"
        return (
            pq.read_metadata(path, filesystem=self.store).num_rows
            if self.store.get_file_info(path).is_file
            else 0
        )

    def save(self, responses: list[dict]) -> None:
        staging_path = f"{self.folder}/_{TaskContext.get().taskAttemptId()}-{self.name}"
        pq.write_table(
            pa.Table.from_pylist(responses, self.schema),
            staging_path,
            filesystem=self.store,
        )
        self.store.move(staging_path, f"{self.folder}/{self.name}")


def _process_chunk(
    chunk: list[dict],
    handler: RequestHandler,
    in_doubt: RequestHandler | None,
    file: _ChunkFile,
) -> None:
    placeholders = [in_doubt(request) for request in chunk] if in_doubt else []
    responses = []
    if placeholders:
        file.save(placeholders)
    try:
        for request in chunk:
            responses.append(handler(request))
    finally:
        if entries := responses + placeholders[len(responses) : len(responses) + 1]:
            file.save(entries)
