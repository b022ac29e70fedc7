"""Document keys, and helpers for joining results to documents that may have arbitrary extra columns."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits.functions.once import compute_once
from citytraits.sources.folders import Folder

# ``version`` is a hash of the text. It only needs to distinguish the few texts that may share an id.
KEY = ("doc_id", "version")

Materializer = Callable[[DataFrame], DataFrame]


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text`` for rows with a non-null id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.hash(text_or_empty()).alias("version"),
        text_or_empty().alias("text"),
    )


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    prefixes = (f"_result{i}" for i in itertools.count())
    return next(
        prefix
        for prefix in prefixes
        if not any(column.lower().startswith(prefix) for column in df.columns)
    )


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column. The struct is evaluated once, even if filtered on."""
    struct_col = unused_column_prefix(df)
    df = df.withColumn(struct_col, compute_once(result))
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def matches_document_key(key: Column, version: Column | None = None) -> Column:
    """Build a null-safe join condition between a document row and a struct with the ``KEY`` fields."""
    version = F.hash(text_or_empty()) if version is None else version
    return F.col("doc_id").cast("bigint").eqNullSafe(
        key["doc_id"]
    ) & version.eqNullSafe(key["version"])


def join_documents(
    docs: DataFrame, results: DataFrame, struct_col: str, how: str
) -> DataFrame:
    """Join ``results``, which has at most one row per ``KEY``, to ``docs`` as the struct column ``struct_col``.

    The narrow results are the build side of a shuffle hash join, so texts are never sorted, and are shuffled only
    if the caller uses them. Inner and outer joins shuffle ``docs`` identically, so a plan with both reuses the exchange.
    """
    version_col = f"{struct_col}_version"
    result_structs = results.select(F.struct("*").alias(struct_col)).hint(
        "shuffle_hash"
    )
    versioned_docs = docs.withColumn(version_col, F.hash(text_or_empty()))
    return versioned_docs.join(
        result_structs, matches_document_key(F.col(struct_col), F.col(version_col)), how
    ).drop(version_col)


def with_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from each document's ``results`` row (null if unmatched)."""
    struct_col = unused_column_prefix(docs)
    return (
        join_documents(docs, results, struct_col, "left")
        .withColumns(build_columns(F.col(struct_col)))
        .drop(struct_col)
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as tables in the shared checkpoint folder, deleted on exit."""
    table_ids = itertools.count()
    with Folder.scratch(spark) as scratch:
        yield lambda df: (scratch / f"table-{next(table_ids)}").write_table(df)
