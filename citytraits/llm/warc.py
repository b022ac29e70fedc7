"""Read and write web archives with per-record Zstandard compression (``.warc.zst``)."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits.execution import join_lookup, salted_join
from citytraits.llm.batches import parse_column_type, iter_text_slices
from citytraits.llm.documents import text_or_empty
from citytraits.llm.warc_records import read_record, write_record
from citytraits.llm.zstd_frames import (
    EMPTY_SKIPPABLE_FRAME,
    FormatError,
    build_dictionary_frame,
    read_frames,
    train_dictionary,
)
from citytraits.sources.folders import Folder

SUFFIX = ".warc.zst"
RECORD_SCHEMA = (
    "file string, offset long, frame_bytes long, error string, record_id string, record_type string, date string,"
    " url string, page_id long, refers_to string, http_status int, payload_digest string, payload_bytes long,"
    " payload binary"
)

_BATCH_BYTES = 2 << 20
_DICTIONARY_BYTES = 64 << 10


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 30,
    streamed_from: int = 128 << 20,
) -> DataFrame:
    """Read the archives under ``path`` into one ``RECORD_SCHEMA`` row per frame. Files are not split across tasks.

    The payload is the raw HTTP body, or the whole block for non-HTTP records; it is null for revisits.
    Corrupt frames, malformed records and records over ``max_record_bytes`` do not fail the job: their rows
    contain only the frame location and an ``error``. An empty file or folder produces no rows.

    Spark loads files smaller than ``streamed_from`` bytes into memory. Larger files are streamed so that a
    task holds one record at a time. Streaming uses Arrow file systems, which need their own storage access.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    is_small = F.col("length") < streamed_from
    small_files = files.filter(is_small).select("path", "content")
    large_files = files.filter(~is_small).select("path")
    read = partial(
        _read_files,
        schema=pa.schema(parse_column_type(RECORD_SCHEMA)[1]),
        max_record_bytes=max_record_bytes,
    )
    return small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        read, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's ``payload_bytes`` and ``original_page_id`` from the response it refers to.

    Both are null if the response is not in ``records``. The input is scanned several times, so it is best
    materialized first. The join is salted to avoid skew from heavily duplicated pages.
    """
    originals = records.filter("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = originals.agg(
        F.max("page_id").alias("original_page_id"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    records = records.drop("original_page_id")
    revisits = salted_join(
        records.filter(is_revisit).drop("payload_bytes"),
        originals,
        ["refers_to"],
        "left",
    )
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 3,
) -> None:
    """Write a record for each ``page_id, url, html`` row to a new folder, one archive per partition.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the copy with the largest ``page_id`` is stored
    and the others become revisit records. A null ``html`` becomes an empty payload, a null ``url`` becomes
    ``about:blank``, and a page without an id is always stored. Duplicate rows produce duplicate records, and
    other columns are ignored. Each archive's compression dictionary is trained on its first records.
    The folder is published atomically.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.exists():
        raise FileExistsError(f"{path} exists already.")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    compress = partial(_compress_records, date=date, level=level)
    frames = _plan_records(pages, min_revisit_bytes).mapInArrow(
        compress, "frame binary"
    )

    def write_frames(staging_path: str) -> None:
        # The text writer passes bytes through, commits each task once and supports all of Spark's file systems.
        # Use a skippable frame as the line separator so that readers ignore it.
        options = {
            "lineSep": EMPTY_SKIPPABLE_FRAME.decode(),
            "compression": "none",
            "maxRecordsPerFile": 0,
        }
        frames.select(F.col("frame").cast("string")).write.options(**options).text(
            staging_path
        )
        Folder(pages.sparkSession, staging_path).change_suffix(".txt", SUFFIX)

    folder.publish(write_frames)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    def build_record_id(id_col: str) -> Column:
        digest = F.md5(F.concat_ws("/", id_col, "content_key"))
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content_key", F.sha2("payload", 256))
    pages = pages.withColumn(
        "revisit_key",
        F.when(F.length("payload") >= min_revisit_bytes, F.col("content_key")),
    )
    duplicates = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("revisit_key")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_lookup(
        pages, duplicates, "revisit_key", "left", F.col("copies")
    ).select(
        "page_id",
        "url",
        "payload",
        build_record_id("page_id").alias("record_id"),
        F.when(
            F.col("page_id") < F.col("stored_id"), build_record_id("stored_id")
        ).alias("refers_to"),
    )


def _compress_records(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, len(texts))
        for batch in batches
        for start, texts in iter_text_slices(batch["payload"])
    )
    records = (write_record(page, date) for rows in slices for page in rows.to_pylist())
    groups = _batch_by_size((record, len(record)) for record in records)
    first_group = next(groups, [])
    if dictionary := train_dictionary(first_group, _DICTIONARY_BYTES):
        yield pa.record_batch({"frame": [build_dictionary_frame(dictionary)]})
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    for group in filter(None, chain([first_group], groups)):
        yield pa.record_batch(
            {"frame": [compressor.compress(record) for record in group]}
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    files = (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"], strict=True)
    )
    rows = (
        row
        for path, content in files
        for row in _read_file(path, content, max_record_bytes)
    )
    return (
        pa.RecordBatch.from_pylist(batch_rows, schema)
        for batch_rows in _batch_by_size(rows)
    )


def _read_file(
    path: str, content: pa.BinaryScalar, max_record_bytes: int
) -> Iterator[tuple[dict, int]]:
    with (
        pa.BufferReader(content.as_buffer()) if content.is_valid else _open_stream(path)
    ) as file:
        for frame in read_frames(file, max_record_bytes):
            try:
                fields = (
                    {"error": frame.error}
                    if frame.error
                    else read_record(frame.content)
                )
            except FormatError as error:
                fields = {"error": str(error)}
            row = {
                "file": path,
                "offset": frame.offset,
                "frame_bytes": frame.size,
                **fields,
            }
            yield row, len(path) + len(frame.content or b"")


def _open_stream(path: str) -> BinaryIO:
    filesystem, fs_path = pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
    return io.BufferedReader(filesystem.open_input_file(fs_path), _BATCH_BYTES)


def _batch_by_size(sized_items: Iterator[tuple[object, int]]) -> Iterator[list]:
    batch, total_bytes = [], 0
    for item, size in sized_items:
        batch.append(item)
        if (total_bytes := total_bytes + size) >= _BATCH_BYTES:
            yield batch
            batch, total_bytes = [], 0
    if batch:
        yield batch
