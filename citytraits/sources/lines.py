"""JSON Lines message files. Lines are read as text, so a malformed line does not affect the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from citytraits.execution import prepare_lookup, materialize
from citytraits.functions.strict_json import json_root, with_parsed_json

_SPLIT_COLUMNS = ["file_name", "file_path", "file_block_start"]


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each ``line`` under ``path`` with its split metadata. ``received_at`` is the file modification time."""
    return reader.load(path, "text", lineSep="\n", recursiveFileLookup=True).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        *[f"_metadata.{name}" for name in _SPLIT_COLUMNS],
    )


def number_lines(lines_df: DataFrame, after: int = 0) -> DataFrame:
    """Add a per-file ``line_no`` and a global ``arrival_no`` that starts at ``after + 1``, in file name order.

    A scan preserves line order within a split, so only the per-split counts need a cumulative sum.
    """

    def count_preceding_lines(window: WindowSpec) -> Column:
        return F.sum("n").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("n")

    lines_df = materialize(lines_df.withColumn("row", F.monotonically_increasing_id()))
    splits_df = lines_df.groupBy(*_SPLIT_COLUMNS).agg(
        F.count("*").alias("n"), F.min("row").alias("first_row")
    )
    splits_df = splits_df.withColumns(
        {
            "in_file": count_preceding_lines(
                Window.partitionBy("file_path").orderBy("file_block_start")
            ),
            "in_all": count_preceding_lines(Window.orderBy(*_SPLIT_COLUMNS)) + after,
        }
    )
    position_in_split = F.col("row") - F.col("first_row") + 1
    return lines_df.join(prepare_lookup(splits_df), _SPLIT_COLUMNS).select(
        "file_name",
        (F.col("in_file") + position_in_split).alias("line_no"),
        (F.col("in_all") + position_in_split).alias("arrival_no"),
        "received_at",
        "line",
    )


def to_stream_messages(numbered_df: DataFrame) -> DataFrame:
    """Convert numbered lines to the ``stream_messages`` schema.

    A line is treated as a raw payload unless it is a JSON-serialized ``stream_messages`` row: an object
    with an integer ``seq``, a ``received_at`` timestamp and no ``user`` object.
    """
    row = json_root("_row")
    seq = row.at(".seq").integer()
    received_at = row.at(".received_at").string().try_cast("timestamp")
    is_envelope = (
        seq.isNotNull() & received_at.isNotNull() & ~row.at(".user").is_object()
    )
    return with_parsed_json(
        numbered_df, "_row", F.when(F.col("line").contains('"seq"'), F.col("line"))
    ).select(
        F.when(is_envelope, seq).otherwise(F.col("arrival_no")).alias("seq"),
        F.when(is_envelope, received_at)
        .otherwise(F.col("received_at"))
        .alias("received_at"),
        F.when(is_envelope, row.at(".payload").string())
        .otherwise(F.col("line"))
        .alias("payload"),
    )
