"""Running streams into stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citytraits.sources.folders import Folder
from citytraits.sources.stored import BatchTable, batch_folder

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Pace:
    """How a stream is consumed.

    ``files_per_batch`` bounds the size of a micro-batch. With an ``interval`` such as "1 minute",
    the job keeps looking for new files until one of its queries is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Stage:
    """A stream and what to do with each of its micro-batches. ``store`` must be safe to repeat."""

    name: str
    stream: DataFrame
    store: Callable[[int, DataFrame], object]
    mode: str = "append"


def run(folder: Folder, pace: Pace, *stages: Stage) -> None:
    """Run stages of which each may read what the earlier ones store, with their checkpoints in ``folder``."""

    def start(stage: Stage) -> StreamingQuery:
        trigger = (
            {"processingTime": pace.interval}
            if pace.interval
            else {"availableNow": True}
        )
        return (
            stage.stream.writeStream.outputMode(stage.mode)
            .option("checkpointLocation", (folder / f"checkpoints/{stage.name}").path)
            .trigger(**trigger)
            .foreachBatch(lambda rows, batch: stage.store(batch, rows))
            .start()
        )

    queries: list[StreamingQuery] = []
    try:
        for stage in stages:
            queries.append(start(stage))
            if not pace.interval:
                queries[-1].awaitTermination()
        while pace.interval and not any(
            query.awaitTermination(_POLL_SECONDS) for query in queries
        ):
            continue
    finally:
        for query in queries:
            query.stop()


def upsert_into(table: BatchTable) -> Callable[[int, DataFrame], DataFrame]:
    """A ``store`` for the output of a stateful stream.

    State is committed by computing the micro-batch. So a replayed batch is computed even though
    its rows are stored already.
    """

    def store(batch: int, rows: DataFrame) -> DataFrame:
        if batch_folder(table.folder, batch).exists():
            rows.write.format("noop").mode("append").save()
        return table.write(batch, rows)

    return store
