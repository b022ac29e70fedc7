"""Input table schemas and their batch and streaming readers."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from citytraits.execution import create_local_df
from citytraits.sources import lines
from citytraits.sources.folders import Folder
from citytraits.sources.stored import KeyedTable, read_key_columns

# Either a folder containing ``<table>.parquet`` for each table, or a mapping from table name to path.
DataPaths = str | os.PathLike | Mapping[str, str]

_BOX_SCHEMA = "west double, south double, east double, north double"
SCHEMAS = {
    "stream_messages": "seq bigint, received_at timestamp, payload string",
    "city_boxes": f"city_pos bigint, city string, {_BOX_SCHEMA}",
    "districts": f"district_id bigint, district string, city_pos bigint, {_BOX_SCHEMA}",
    "roster_lines": "file_name string, line string",
    "fetch_log": (
        "call_id bigint, screen_name string, app string, requested_at timestamp, page_no int, http_code int"
    ),
    "statuses": (
        "id bigint, screen_name string, user_id bigint, created_at timestamp, lang string, text string,"
        " in_reply_to_status_id bigint"
    ),
    "timeline_pages": "page_id bigint, screen_name string, fetched_at timestamp, http_code int, body string",
    "profile_responses": (
        "response_id bigint, screen_name string, scored_at timestamp, http_code int, body string"
    ),
    "trait_lexicon": "term string, facet string, weight double",
}
# Output schema of ``messages_parsed``, for jobs that read it instead of the raw messages.
_DERIVED_SCHEMAS = {
    "parsed_messages": (
        "seq bigint, received_at timestamp, id bigint, created_at timestamp, user_id bigint, screen_name string,"
        " protected boolean, lon double, lat double, redelivery boolean"
    ),
}

# Default city bounding boxes: collection order, name, and west, south, east and north bounds in degrees.
DEFAULT_CITIES = (
    (0, "Chicago", -88.0, 41.6, -87.5, 42.0),
    (1, "Rio", -43.8, -23.0, -43.1, -22.7),
    (2, "California", -124.4, 32.5, -114.1, 42.0),
    (3, "NewYork", -74.2, 40.5, -73.7, 40.9),
)

_FORMATS = {".parquet": "parquet", ".csv": "csv", ".json": "json", ".jsonl": "json"}
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "enforceSchema": "false",
}
_SUBSTITUTE_TABLES = {"stream_messages": "parsed_messages", "roster_lines": "members"}
_ROWS_PER_RUN = 64


class MissingTableError(LookupError):
    """Raised when no path is configured for a table that a job requires."""

    def __init__(self, table: str):
        super().__init__(f"This job reads {table}, but no path was given for it.")
        self.table = table


def has_explicit_path(data: DataPaths, table: str) -> bool:
    """Return whether ``data`` maps this table to an explicit path."""
    return isinstance(data, Mapping) and table in data


def table_path(data: DataPaths, table: str) -> str:
    """Resolve a table's path from ``data``."""
    if not isinstance(data, Mapping):
        return f"{os.fspath(data).rstrip('/')}/{table}.parquet"
    if table not in data:
        raise MissingTableError(table)
    return os.fspath(data[table])


def read_table(spark: SparkSession, data: DataPaths, table: str) -> DataFrame:
    """Read a file or folder with the table's declared schema.

    The format (Parquet, CSV with a header, or JSON Lines) is inferred from the extension of the path or its
    files, falling back to plain text for the roster and Parquet for other tables. For an upserted table,
    only the latest row per key is returned. ``city_boxes`` defaults to ``DEFAULT_CITIES`` if it has no path.
    """
    if table == "city_boxes" and isinstance(data, Mapping) and table not in data:
        return create_local_df(spark, DEFAULT_CITIES, SCHEMAS[table])
    source = Folder(spark, table_path(data, table))
    if keys := read_key_columns(source):
        return KeyedTable(source, SCHEMAS[table], keys).read()
    if table == "stream_messages" and has_raw_line_input(spark, data):
        return lines.to_stream_messages(
            lines.number_lines(lines.read_lines(spark.read, source.path))
        )
    return _load(spark.read, table, source)


def has_raw_line_input(spark: SparkSession, data: DataPaths) -> bool:
    """Return whether ``stream_messages`` is provided as JSON Lines files."""
    return (
        _infer_format(
            "stream_messages", Folder(spark, table_path(data, "stream_messages"))
        )
        == "json"
    )


def compute_fingerprints(
    spark: SparkSession, data: DataPaths, tables: Iterable[str]
) -> dict[str, str | None]:
    """Fingerprint the files of each table or its parsed substitute. Tables without a path map to None."""

    def fingerprint_table(table: str) -> str | None:
        table = (
            _SUBSTITUTE_TABLES[table]
            if has_explicit_path(data, _SUBSTITUTE_TABLES.get(table))
            else table
        )
        if isinstance(data, Mapping) and table not in data:
            return None
        return Folder(spark, table_path(data, table)).fingerprint()

    return {table: fingerprint_table(table) for table in tables}


def repartition_if_needed(df: DataFrame, data: DataPaths, table: str) -> DataFrame:
    """Repartition a batch or streaming DataFrame across all cores if its scan would leave half of them idle.

    Rows are distributed round-robin in small blocks by row index, which avoids skew and keeps adjacent rows together.
    """
    spark = df.sparkSession
    path = table_path(data, table)
    source = Folder(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        _infer_format(table, source) == "parquet"
        and source.exists()
        and source.is_cramped(num_cores // 2 + 1)
    ):
        block_id = F.floor(F.col("_metadata.row_index") / _ROWS_PER_RUN).cast("int")
        return (
            df.withColumn("_run", block_id)
            .repartitionById(num_cores, "_run")
            .select(*df.columns)
        )
    return df


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Create a streaming reader that processes files as they arrive, oldest first."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_stream(
    spark: SparkSession, data: DataPaths, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream."""
    return _load(
        stream_reader(spark, files_per_batch),
        table,
        Folder(spark, table_path(data, table)),
    )


def _infer_format(table: str, source: Folder) -> str:
    def infer_from_extension(name: str) -> str | None:
        return _FORMATS.get(os.path.splitext(name.rstrip("/").removesuffix(".gz"))[1])

    if path_format := infer_from_extension(source.path):
        return path_format
    file_formats = (
        infer_from_extension(name)
        for name in source.names()
        if not name.startswith(("_", "."))
    )
    return next(
        filter(None, file_formats), "text" if table == "roster_lines" else "parquet"
    )


def _load(
    reader: DataFrameReader | DataStreamReader, table: str, source: Folder
) -> DataFrame:
    file_format = _infer_format(table, source)
    reader = reader.option("recursiveFileLookup", "true")
    if file_format == "text":
        return reader.text(source.path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("value").alias("line"),
        )
    schema = StructType.fromDDL((SCHEMAS | _DERIVED_SCHEMAS)[table])
    if file_format == "csv":
        return _load_csv_by_header(reader, source, schema)
    return reader.load(source.path, file_format, schema, mode="FAILFAST")


def _load_csv_by_header(
    reader: DataFrameReader | DataStreamReader, source: Folder, schema: StructType
) -> DataFrame:
    """Read CSV columns by name. A non-numeric bound becomes null, so its box matches nothing and is reported."""
    header_schema = source.spark.read.load(
        source.path, "csv", recursiveFileLookup=True, **_CSV_OPTIONS
    ).schema
    bounds = StructType.fromDDL(_BOX_SCHEMA).names
    columns = [
        (
            F.col(field.name).try_cast(field.dataType)
            if field.name in bounds
            else F.col(field.name).cast(field.dataType)
        )
        for field in schema
    ]
    return (
        reader.load(source.path, "csv", header_schema, **_CSV_OPTIONS)
        .select(*columns)
        .toDF(*schema.names)
    )
