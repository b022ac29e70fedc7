"""Pipeline stages that turn raw documents into a tokenised training corpus.

Each stage takes the Spark session, the previous stage's output and the data folder. All but the last
preserve their input columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits.execution import (
    join_sized_lookup,
    materialize_with_metrics,
    estimate_size_bytes,
)
from citytraits.llm import decontamination, quality
from citytraits.llm.documents import (
    unused_column_prefix,
    text_or_empty,
    with_struct_fields,
)
from citytraits.llm.jaccard_join import cluster_near_duplicates
from citytraits.llm.line_dedup import remove_repeated_lines
from citytraits.llm.queries import load_default_tokenizer, read_corpus_table
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Output
from citytraits.sources.tables import DataPaths

Stage = Callable[[SparkSession, DataFrame, DataPaths], DataFrame]


def run_stages(
    spark: SparkSession,
    data: DataPaths,
    stages: Sequence[tuple[str, Stage]],
    output: Output = None,
) -> DataFrame:
    """Run the stages on ``documents``. Each writes a Parquet table under its name, which the next stage reads.

    Given the same ``output`` and input tables, an interrupted run resumes after its last completed stage.
    """
    output_dir = Inputs(spark, data).output(output, "documents", "benchmark")
    docs = read_corpus_table(spark, data, "documents")
    for name, stage in stages:
        docs = (output_dir / name).stage(partial(stage, spark, docs, data))
    return docs


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, data: DataPaths
) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from a rejected host."""
    scored_docs = quality.with_host_quality(
        quality.apply_rules(_pack_passthrough_columns(docs, "source"))
    )
    return _unpack_passthrough_columns(scored_docs.filter("kept"), docs)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data: DataPaths
) -> DataFrame:
    """Remove later duplicates of runs of lines, drop documents this leaves blank, and update ``n_chars`` if present."""
    deduped_docs = remove_repeated_lines(_pack_passthrough_columns(docs))
    result = _unpack_passthrough_columns(
        deduped_docs.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")),
        docs,
    )
    return (
        result.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else result
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data: DataPaths
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    canonical_docs = cluster_near_duplicates(_pack_passthrough_columns(docs)).filter(
        F.col("component_id").eqNullSafe(F.col("doc_id"))
    )
    return _unpack_passthrough_columns(
        _deduplicate_documents(canonical_docs.select("doc_id", "text", "others"), docs),
        docs,
    )


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, data: DataPaths
) -> DataFrame:
    """Drop documents that contain all or part of an item from the data folder's ``benchmark`` table."""
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data, "benchmark")
    )
    return decontamination.drop_leaks(docs, leaks)


def tokenise(spark: SparkSession, docs: DataFrame, data: DataPaths) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text)."""

    def build_token_row(ids: np.ndarray, decoded: bytes) -> tuple[np.ndarray, int, str]:
        return ids, len(ids), hashlib.sha256(decoded).hexdigest()

    tokenizer = load_default_tokenizer(spark)
    digest_col = f"{unused_column_prefix(docs)}_digest"
    schema = f"token_ids array<int>, n_tokens long, {digest_col} string"
    encoded = with_struct_fields(
        docs,
        tokenizer.decode_into(tokenizer.encode(F.col("text")), build_token_row, schema),
    )
    return encoded.withColumn(
        "lossless", F.col(digest_col) == F.sha2(text_or_empty(), 256)
    ).drop("text", digest_col)


def _deduplicate_documents(packed_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep one row per id and text. Texts are compared only for ids that occur more than once in ``docs``."""
    duplicate_ids = (
        docs.groupBy("doc_id")
        .agg(F.count("doc_id").alias("n_rows"))
        .filter("n_rows > 1")
    )
    duplicate_ids, size_bytes = materialize_with_metrics(
        duplicate_ids, estimate_size_bytes()
    )
    if not size_bytes:
        return packed_docs
    unique_id_docs, duplicate_id_docs = (
        join_sized_lookup(
            packed_docs, duplicate_ids, size_bytes, "doc_id", how, F.col("n_rows")
        )
        for how in ("anti", "semi")
    )
    min_passthrough = F.min_by("others", F.col("others").cast("string")).alias("others")
    return unique_id_docs.unionByName(
        duplicate_id_docs.groupBy("doc_id", "text").agg(min_passthrough)
    )


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``required_cols``; pack all but ``text`` into ``others`` to avoid name collisions."""
    aliases = {name: f"column{index}" for index, name in enumerate(docs.columns)}
    renamed = docs.toDF(*aliases.values())
    passthrough = F.struct(
        *[alias for name, alias in aliases.items() if name != "text"]
    ).alias("others")
    return renamed.select(
        *[
            F.col(aliases[name]).alias(name)
            for name in ("doc_id", "text", *required_cols)
        ],
        passthrough,
    )


def _unpack_passthrough_columns(packed_docs: DataFrame, docs: DataFrame) -> DataFrame:
    fields = [
        "text" if name == "text" else f"others.column{index}"
        for index, name in enumerate(docs.columns)
    ]
    return packed_docs.select(*fields).toDF(*docs.columns)
