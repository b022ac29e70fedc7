"""Builders for test input rows and files. All users, posts and scores are synthetic."""

from __future__ import annotations

import datetime
import json
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citytraits.functions.traits import TRAITS
from citytraits.sources.tables import SCHEMAS

START = datetime.datetime(2024, 3, 4)
KEY_FACETS = (
    "Openness_f3",
    "Conscientiousness_f2",
    "Extraversion_f5",
    "Agreeableness_f1",
    "Neuroticism_f4",
)


def at(seconds: float) -> datetime.datetime:
    """Return the UTC timestamp ``seconds`` after ``START`` (midnight on a Monday)."""
    return START + datetime.timedelta(seconds=seconds)


def format_api_timestamp(seconds: int) -> str:
    """Format ``at(seconds)`` as the ISO 8601 string used by the APIs."""
    return f"{at(seconds).isoformat()}Z"


def make_message(
    name: object,
    point: Sequence | None = (0.5, 0.5),
    protected: object = False,
    **fields: object,
) -> str:
    """Build the JSON payload of a stream message."""
    user = {"id": 7, "screen_name": name, "protected": protected}
    coordinates = (
        None if point is None else {"type": "Point", "coordinates": list(point)}
    )
    return json.dumps(
        {"text": "made up", "coordinates": coordinates, "user": user, **fields}
    )


def make_stream_rows(payloads: Iterable[str | None], first: int = 1) -> list[tuple]:
    """Build ``stream_messages`` rows received one minute apart."""
    return [
        (seq, at(60 * seq), payload)
        for seq, payload in enumerate(payloads, start=first)
    ]


def make_trait_node(
    name: str, facet_scores: Sequence[object], trait_score: object = 0.5
) -> dict:
    """Build a trait node with one facet per score."""
    facets = [
        {"id": f"{name}_f{position}", "percentage": score}
        for position, score in enumerate(facet_scores)
    ]
    return {"id": name, "percentage": trait_score, "children": facets}


def profile(trait_nodes: Sequence[object]) -> str:
    """Build a scoring response body containing the given trait nodes."""
    group = {"id": "group", "children": list(trait_nodes)}
    return json.dumps(
        {
            "tree": {
                "id": "root",
                "children": [{"id": "personality", "children": [group]}],
            }
        }
    )


def make_uniform_profile(*scores: float) -> str:
    """Build a profile in which all facets of a trait share one score. A single score applies to all traits."""
    trait_scores = scores * len(TRAITS) if len(scores) == 1 else scores
    return profile(
        [
            make_trait_node(name, [score] * 6)
            for name, score in zip(TRAITS, trait_scores, strict=True)
        ]
    )


def status(
    status_id: int,
    name: str,
    text: str | None = "made up",
    reply_to: int | None = None,
    **fields,
) -> tuple:
    """Build a ``statuses`` row."""
    return (
        status_id,
        name,
        7,
        at(fields.get("seconds", 0)),
        fields.get("lang", "en"),
        text,
        reply_to,
    )


def make_timeline_item(
    status_id: object, text: object = "made up", **fields: object
) -> dict:
    """Build one item of a timeline page."""
    return {
        "id": status_id,
        "created_at": format_api_timestamp(0),
        "user": {"id": 7},
        "lang": "en",
        "text": text,
        **fields,
    }


def write_file(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows of an input table as one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]), timestamp_utc=False)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> Path:
    """Write all input tables to a directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        write_file(data_dir / f"{table}.parquet", table, tables.get(table, ()))
    return data_dir


def land(data_dir: Path, table: str, *batches: Iterable[Sequence]) -> None:
    """Add one file per batch to a table's landing directory, with increasing modification times."""
    landing_dir = data_dir / f"{table}.parquet"
    landing_dir.mkdir(parents=True, exist_ok=True)
    for file_index, rows in enumerate(batches, start=len(list(landing_dir.iterdir()))):
        staging_path = landing_dir / "_loading"
        write_file(staging_path, table, rows)
        os.utime(staging_path, (START.timestamp() + file_index,) * 2)
        staging_path.rename(landing_dir / f"load-{file_index}.parquet")


def read_text_lines(directory: Path) -> list[str]:
    """Return the sorted lines of all text part files under a directory."""
    return sorted(
        line
        for path in directory.rglob("part-*.txt")
        for line in path.read_text().splitlines()
    )
