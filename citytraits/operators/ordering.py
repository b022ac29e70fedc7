"""Order-dependent operations that tolerate key skew.

``Window.partitionBy(key)`` sends all of a key's rows to one task, and one city or feed account
can hold a third of a table. The operations here range-partition the rows into slices of roughly
equal size, so that a hot key spans many slices. Each slice is processed independently, and only
per-key aggregates from earlier slices are carried forward.

Keys must not be null, and ``order`` must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from citytraits.execution import materialize_with_metrics, get_shuffle_partitions

_SLICE = "_slice"


def first_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Up to the window group limit threshold, Spark applies the limit in every map task before it
    shuffles by key. Above the threshold, a salted first pass reduces the hot keys instead.
    """

    def limit_per_group(frame: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return frame.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df)))
        df = limit_per_group(df, *keys, salt).drop(rank_col)
    return limit_per_group(df, *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's latest row by ``order``, plus any ``extra_aggs``. Aggregates map-side before the shuffle."""
    non_key_struct = F.struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(
        F.max_by(non_key_struct, F.struct(*order)).alias("_latest"), *extra_aggs
    )
    return latest.select(*keys, "_latest.*", *latest.columns[len(keys) + 1 :])


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **sums: Column
) -> DataFrame:
    """Add a column per keyword argument with its running sum within the key, including the current row."""
    slice_aggs = {name: F.sum(value) for name, value in sums.items()}
    sliced, window = _with_slice_prefixes(df, keys, order, slice_aggs, F.sum)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        name: F.coalesce(name, F.lit(0)) + F.sum(value).over(running_window)
        for name, value in sums.items()
    }
    return sliced.withColumns(totals).select(*df.columns, *sums)


def with_place(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rank_col: str = "place"
) -> DataFrame:
    """Add a 1-based row number per key, or over the whole table if ``keys`` is empty."""
    return with_running_sums(df, keys, order, **{rank_col: F.lit(1)})


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column per keyword argument with its last non-null value among the key's preceding rows."""
    slice_aggs = {
        name: F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))
        for name, value in values.items()
    }
    sliced, window = _with_slice_prefixes(df, keys, order, slice_aggs, _last_non_null)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    previous = {
        name: F.coalesce(_last_non_null(value).over(preceding_rows), name)
        for name, value in values.items()
    }
    return sliced.withColumns(previous).select(*df.columns, *values)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    value: str,
) -> DataFrame:
    """Join each row to the ``value`` of its key's latest version at or before ``time_col``, or null if none.

    Versions with equal timestamps are ordered by ``tiebreak_col``. Both sides are unioned into one timeline,
    so the cost grows with the sum of their sizes rather than the product. ``df`` must have no duplicate rows.
    """
    other_cols = [name for name in df.columns if name not in (key, time_col)]
    timeline = versions.select(
        key,
        time_col,
        F.lit(False).alias("_asks"),
        F.col(tiebreak_col).alias("_tie"),
        F.col(value).alias("_value"),
    ).unionByName(df.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    filled = with_previous(
        timeline,
        [key],
        [time_col, "_asks", "_tie", *other_cols],
        **{value: F.col("_value")},
    )
    return filled.filter("_asks").select(*df.columns, value)


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


def _with_slice_prefixes(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_aggs: Mapping[str, Column],
    combine: Callable[[str], Column],
) -> tuple[DataFrame, WindowSpec]:
    """Return the rows with the combined aggregates of their key's preceding slices, and the per-slice window."""
    # Range boundaries are sampled, so checkpoint the slices to keep them consistent across both uses.
    sliced = df.repartitionByRange(*keys, *order).withColumn(
        _SLICE, F.spark_partition_id()
    )
    sliced, max_slice_id = materialize_with_metrics(
        sliced, F.coalesce(F.max(_SLICE), F.lit(0))
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*[agg_expr.alias(name) for name, agg_expr in slice_aggs.items()])
        .select(
            *keys,
            _SLICE,
            F.count("*").over(preceding_slices).alias("_earlier_slices"),
            *[combine(name).over(preceding_slices).alias(name) for name in slice_aggs],
        )
        .filter(F.col("_earlier_slices") > 0)
    )
    # Only a slice's first key can continue from an earlier slice, so this broadcasts at most one row per partition.
    joined = sliced.join(F.broadcast(prefix_aggs), [*keys, _SLICE], "left")
    # Repartition by slice id, since hash partitioning could co-locate several slices of a hot key again.
    repartitioned = joined.repartitionById(max_slice_id + 1, _SLICE)
    return repartitioned, Window.partitionBy(*keys, _SLICE).orderBy(*order)
