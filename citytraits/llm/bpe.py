"""Column functions for byte-level BPE encoding and decoding."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from citytraits.llm.batches import parse_column_type, iter_text_slices
from citytraits.llm.pieces import SPLIT_PATTERN, make_splitter
from citytraits.llm.transducer import Transducer
from citytraits.llm.utf8 import StreamDecoder

_PIECES_PER_CHUNK = 1 << 17
_IDS_PER_CHUNK = 1 << 16


def load_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Load a rank file with one base64-encoded token and its id per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """BPE tokenizer with a broadcast vocabulary. Each Python worker compiles it once and caches it across tasks.

    Encoding and decoding are row-wise and need no shuffle, so document ids, duplicates and other columns
    have no effect. Special tokens are treated as ordinary text. The pattern's letter and number classes
    follow Unicode 16.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        Transducer.check(ranks)
        self._shared = spark.sparkContext.broadcast(
            {"ranks": dict(ranks), "pattern": pattern}
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as an array of token ids. Null or empty text returns an empty array."""
        broadcast = self._shared

        def encode(texts: pa.Array) -> pa.Array:
            transducer = _get_or_build_cached(broadcast, "transducer", Transducer)
            ids = [
                _encode_texts(transducer, broadcast.value["pattern"], chunk)
                for _, chunk in iter_text_slices(texts)
            ]
            return pa.chunked_array(ids, pa.list_(pa.int32())).combine_chunks()

        return F.arrow_udf(encode, "array<int>")(
            F.coalesce(text.cast("string"), F.lit(""))
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. Null decodes to an empty string; unknown ids and invalid UTF-8 become U+FFFD."""
        return self.decode_into(ids, lambda _, text: text, "binary").cast("string")

    def decode_into(
        self, ids: Column, func: Callable[[np.ndarray, bytes], object], return_type: str
    ) -> Column:
        """Apply ``func(ids, decoded_bytes)`` to each array of token ids, for callers that don't need the full text.

        When chained directly after ``encode``, both UDFs run in one worker and avoid a JVM round trip.
        """
        broadcast, (spark_type, arrow_type) = self._shared, parse_column_type(
            return_type
        )

        def decode(id_lists: pa.Array) -> pa.Array:
            decoder = _get_or_build_cached(broadcast, "decoder", StreamDecoder)
            return pa.array(
                [
                    func(row, _decode_ids(decoder, row))
                    for row in _iter_id_arrays(id_lists)
                ],
                arrow_type,
            )

        return F.arrow_udf(decode, spark_type)(ids)


def _encode_texts(
    transducer: Transducer, pattern: str, texts: list[bytes]
) -> pa.ListArray:
    pieces, piece_offsets, split = [], [0], make_splitter(pattern)
    for text in texts:
        pieces += split(text.decode(errors="replace"))
        piece_offsets.append(len(pieces))
    starts = range(0, max(len(pieces), 1), _PIECES_PER_CHUNK)
    ids, counts = zip(
        *(
            transducer.encode(pieces[start : start + _PIECES_PER_CHUNK])
            for start in starts
        ),
        strict=True,
    )
    id_offsets = np.cumsum(np.concatenate([[0], *counts]))
    return pa.ListArray.from_arrays(id_offsets[piece_offsets], np.concatenate(ids))


def _get_or_build_cached(broadcast: Broadcast, cache_key: str, factory: Callable):
    """Lazily build and cache an object in the broadcast value, which Spark keeps in the worker while tasks use it."""
    if cache_key not in broadcast.value:
        broadcast.value[cache_key] = factory(broadcast.value["ranks"])
    return broadcast.value[cache_key]


def _iter_id_arrays(id_lists: pa.ListArray) -> Iterator[np.ndarray]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
    return (ids[start:end] for start, end in pairwise(offsets))


def _decode_ids(decoder: StreamDecoder, ids: np.ndarray) -> bytes:
    chunks = [
        decoder.feed(ids[start : start + _IDS_PER_CHUNK])
        for start in range(0, len(ids), _IDS_PER_CHUNK)
    ]
    return b"".join([*chunks, decoder.finish()])
