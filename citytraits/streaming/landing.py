"""Line numbering for incoming message files. A streaming query cannot number rows, so this is a separate stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytraits.execution import materialize
from citytraits.operators import messages
from citytraits.plans.inputs import Inputs
from citytraits.sources import lines
from citytraits.sources.folders import Folder
from citytraits.sources.stored import BatchTable
from citytraits.sources.tables import (
    SCHEMAS,
    DataPaths,
    has_raw_line_input,
    stream_reader,
    table_path,
)
from citytraits.streaming.runner import Pace, Stage

_LANDING_SCHEMA = f"{SCHEMAS['stream_messages']}, file_name string, line_no bigint"


def build_message_stream(
    inputs: Inputs, folder: Folder, pace: Pace
) -> tuple[list[Stage], DataFrame]:
    """Return any required upstream stages and the ``stream_messages`` streaming DataFrame."""
    if not has_raw_line_input(inputs.spark, inputs.data):
        return [], inputs.spread_stream("stream_messages", pace.files_per_batch)
    landing_table = BatchTable(folder / "numbered_messages", SCHEMAS["stream_messages"])

    def write_batch(batch_id: int, numbered_df: DataFrame) -> None:
        landing_table.write(batch_id, lines.to_stream_messages(numbered_df))

    return [
        _build_numbering_stage(
            "numbered_messages", folder, inputs.data, pace, write_batch
        )
    ], landing_table.read_stream()


class LineLandingZone:
    """Raw lines, sorted into the valid ``messages`` and ``quarantine/lines`` of a folder."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._valid = BatchTable(
            folder / "messages",
            f"{_LANDING_SCHEMA}, screen_name string, protected boolean",
        )
        self._invalid = BatchTable(
            folder / "quarantine/lines", f"{_LANDING_SCHEMA}, reason string"
        )

    def stage(self, data: DataPaths, pace: Pace) -> Stage:
        """Build the stage that ingests the ``stream_messages`` files."""
        return _build_numbering_stage("lines", self._folder, data, pace, self._land)

    def verdicts(self) -> DataFrame:
        """Return each ingested line with its line and arrival numbers, and ``valid`` or its rejection reason."""
        return (
            self._valid.read()
            .unionByName(self._invalid.read(), allowMissingColumns=True)
            .withColumnsRenamed(
                {"seq": "arrival_no", "payload": "line", "reason": "verdict"}
            )
            .fillna("valid", ["verdict"])
            .select(
                "file_name",
                "line_no",
                "arrival_no",
                "line",
                "verdict",
                "screen_name",
                "protected",
            )
        )

    def _land(self, batch_id: int, numbered_df: DataFrame) -> None:
        raw_df = numbered_df.withColumnRenamed("arrival_no", "seq").withColumn(
            "payload", F.col("line")
        )
        parsed_df = messages.parse_messages(raw_df, fields=())
        parsed_df = materialize(
            parsed_df.drop("payload").withColumnRenamed("line", "payload")
        )
        self._invalid.write(batch_id, parsed_df.filter("reason IS NOT NULL"))
        self._valid.write(batch_id, parsed_df.filter("reason IS NULL"))


def _build_numbering_stage(
    name: str,
    folder: Folder,
    data: DataPaths,
    pace: Pace,
    write_batch: Callable[[int, DataFrame], None],
) -> Stage:
    counter = BatchTable(folder / f"counters/{name}", "n_lines bigint")

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        (offset,) = counter.last_batch(before=batch_id).first() or (0,)
        numbered_df = lines.number_lines(batch_df, after=offset)
        write_batch(batch_id, numbered_df)
        counter.write(
            batch_id, numbered_df.agg((F.count("*") + offset).alias("n_lines"))
        )

    reader = stream_reader(folder.spark, pace.files_per_batch)
    return Stage(
        name,
        lines.read_lines(reader, table_path(data, "stream_messages")),
        process_batch,
    )
