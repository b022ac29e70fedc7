"""Execution helpers for checkpointing, size-checked broadcasts, skewed joins and partitioning."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citytraits.session import checkpoint_folder

# Broadcast thresholds. The row limit assumes narrow rows of a few numeric columns.
BROADCAST_BYTES = 64 << 20
BROADCAST_ROWS = 1_000_000

# Per-row hash table overhead, on top of the values themselves.
_ROW_BYTES = 48
_PARTS_PER_UNION = 12
# Only the N most frequent join keys can be salted. Any other key has less than 1/N of the rows.
_MAX_SALTED_KEYS = 256
# Hash partitioning can send several salt buckets to one task. Smaller buckets even out the load.
_SALTS_PER_SHARE = 4


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory, so it survives executor loss."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize ``df`` and return it with the value of each aggregate, computed in the same pass."""
    observation = Observation()
    metrics = {f"measure_{i}": expr for i, expr in enumerate(aggregates)}
    materialized_df = materialize(
        df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    metric_values = observation.get
    return materialized_df, *[metric_values[name] for name in metrics]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    return materialize_with_metrics(df, F.count("*"))


def estimate_size_bytes() -> Column:
    """Return an aggregate that estimates the size in bytes of a hash table holding all rows."""
    return F.coalesce(
        F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_BYTES), F.lit(0)
    )


def broadcast_if_fits(
    df: DataFrame, size_bytes: int, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Broadcast ``df`` if ``size_bytes`` is within the threshold; otherwise hint a sort-merge join."""
    return F.broadcast(df) if size_bytes <= broadcast_bytes else df.hint("merge")


def prepare_lookup(df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Prepare ``df`` as the lookup side of a join with a skewed table.

    The lookup is materialized, and broadcast if small enough. Otherwise it stays a plain table, which
    lets adaptive query execution (AQE) split the skewed partitions on the other side.
    """
    return broadcast_if_fits(
        *materialize_with_metrics(df, estimate_size_bytes()), broadcast_bytes
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting each hot key of ``df`` in proportion to its row count.

    A top-k sketch finds keys with more rows than an average partition; only their lookup rows are replicated.
    This costs an extra scan of the keys unless ``counts``, a column of ``lookup_df``, gives per-key row counts.
    The salt is a hash of the row, so it is deterministic across task retries and identical rows stay together.
    """
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(f"Both sides must have the same types in {', '.join(keys)}.")
    key_hash = F.xxhash64(*keys)
    n_partitions = get_shuffle_partitions(df)
    salt_col = f"{keys[0]}_salt"
    top_keys, n_rows = (
        _estimate_top_keys(df, key_hash)
        if counts is None
        else _get_top_keys_from_counts(lookup_df, key_hash, counts)
    )
    target_rows = math.ceil(n_rows / n_partitions)
    hot_keys = {
        key: math.ceil(_SALTS_PER_SHARE * n / target_rows)
        for key, n in top_keys
        if n > target_rows
    }
    if not hot_keys and counts is None:
        return df.join(lookup_df, list(keys), how)
    salts_by_key = F.map_from_arrays(
        F.lit([*hot_keys]).cast("array<bigint>"),
        F.lit([*hot_keys.values()]).cast("array<int>"),
    )
    n_salts = F.try_element_at(salts_by_key, key_hash)
    row_hash = F.hash(F.struct("*").cast("string"))
    has_null_key = reduce(operator.or_, map(F.isnull, keys))
    # Null join keys never match, so those rows can go to any partition.
    row_salt = (
        F.when(has_null_key, row_hash)
        .when(n_salts.isNotNull(), F.pmod(row_hash, n_salts))
        .otherwise(0)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(n_salts - 1, F.lit(0))))
    salted_df = df.withColumn(salt_col, row_salt)
    replicated_df = lookup_df.withColumn(salt_col, all_salts)
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a non-null flag for keys frequent enough to skew a shuffle. Scans the keys with a top-k sketch."""
    key_hash = F.xxhash64(key)
    top_keys, n_rows = _estimate_top_keys(df, key_hash)
    threshold = n_rows / get_shuffle_partitions(df) / _SALTS_PER_SHARE
    return key_hash.isin(
        [hash_value for hash_value, count in top_keys if count > threshold]
    )


def _estimate_top_keys(df: DataFrame, key_hash: Column) -> tuple[list[Row], int]:
    top_keys = F.call_function(
        "approx_top_k", key_hash, F.lit(_MAX_SALTED_KEYS), F.lit(16 * _MAX_SALTED_KEYS)
    )
    return tuple(df.agg(top_keys, F.count("*")).first())


def _get_top_keys_from_counts(
    lookup_df: DataFrame, key_hash: Column, counts: Column
) -> tuple[list[Row], int]:
    counts_df = lookup_df.select(key_hash, counts.alias("n"))
    return (
        counts_df.orderBy(F.desc("n")).take(_MAX_SALTED_KEYS),
        counts_df.agg(F.sum("n")).first()[0] or 0,
    )


def join_sized_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    size_bytes: int,
    key: str,
    how: str = "inner",
    counts: Column | None = None,
) -> DataFrame:
    """Broadcast join ``lookup_df`` if its ``size_bytes`` is within the threshold; otherwise use ``salted_join``."""
    if size_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df.hint("merge"), [key], how, counts)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    counts: Column | None = None,
) -> DataFrame:
    """Materialize ``lookup_df``, estimate its size and join it using ``join_sized_lookup``."""
    return join_sized_lookup(
        df,
        *materialize_with_metrics(lookup_df, estimate_size_bytes()),
        key,
        how,
        counts,
    )


def post_join_group_key(*columns: Column | str) -> Column:
    """Wrap the columns in a struct to use as the grouping key after a skewed join.

    Grouping by the join key itself would reuse the join's partitioning and stop Spark from splitting skewed partitions.
    """
    return F.struct(*columns)


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Broadcast a narrow numeric DataFrame if its row count bound is within the threshold; otherwise add no hint."""
    return F.broadcast(df) if row_count_bound <= BROADCAST_ROWS else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed count, so AQE doesn't coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def repartition_by_size(
    df: DataFrame, total_size: int, partition_size: int, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` to a multiple of the core count, with at most about ``partition_size`` per task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * max(math.ceil(total_size / partition_size / cores), 1), *keys
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small or empty local relation, so the optimizer knows its size and no Python worker is started."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df if records else df.limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def append_and_compact(dfs: Sequence[DataFrame], new_df: DataFrame) -> list[DataFrame]:
    """Return ``dfs`` with ``new_df`` appended, compacting them periodically to keep the union plan small."""
    if len(dfs) < _PARTS_PER_UNION:
        return [*dfs, new_df]
    return [materialize(union_all([*dfs, new_df]).hint("rebalance"))]
