"""Helpers for processing a task's Arrow batches in small slices to limit the size of temporary arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 1 << 19


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start index, UTF-8 texts)`` slices without splitting any text. ``texts`` must not contain nulls."""
    boundaries = np.flatnonzero(
        np.diff(_byte_offsets(texts) // _SLICE_BYTES, prepend=-1)
    ).tolist()
    for start, end in pairwise([*boundaries, len(texts)]):
        yield start, texts[start:end].cast(pa.large_binary()).to_pylist()


def parse_column_type(ddl: str) -> tuple[DataType, pa.DataType]:
    """Parse a DDL type string into the corresponding Spark and Arrow types."""
    spark_type = DataType.fromDDL(ddl)
    return spark_type, to_arrow_type(spark_type)


def make_text_udf(
    func: Callable[[list[bytes]], Iterable], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from ``func``, which returns one value per UTF-8 text. Use tuples for struct values."""
    spark_type, arrow_type = parse_column_type(return_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(list(func(chunk)), arrow_type)
            for _, chunk in iter_text_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each group of consecutive rows with equal integer ``keys``."""
    key_changed = [np.diff(batch[key].to_numpy()) != 0 for key in keys]
    return np.flatnonzero(np.r_[True, np.any(key_changed, axis=0)])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys`` into small slices, sized by ``text_col`` bytes, without splitting a group."""
    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        starts = find_group_starts(rows, keys)
        boundaries = starts[
            np.diff(_byte_offsets(rows[text_col])[starts] // _SLICE_BYTES, prepend=-1)
            > 0
        ]
        yield from (
            rows[start:end]
            for start, end in pairwise([*boundaries, starts[-1]])
            if start < end
        )
        pending_group = rows[starts[-1] :]
    if pending_group is not None:
        yield pending_group


def _byte_offsets(texts: pa.Array) -> np.ndarray:
    sizes = pc.binary_length(texts).to_numpy()
    return np.cumsum(sizes, dtype=np.int64) - sizes
