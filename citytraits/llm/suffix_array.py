"""Suffix array and longest common prefix (LCP) array of many integer sequences, using only DataFrame operations.

Each suffix is a row with its ``sequence`` (any orderable key), its ``offset`` in that sequence, and its ``length``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytraits.execution import salted_join, union_all
from citytraits.llm.documents import Materializer

_END_SENTINEL = -1


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    index: str,
    agg_fn: Callable[[str], Column],
    value_col: str,
    block_size: int,
) -> DataFrame:
    """Add ``running``: the cumulative sum, minimum or maximum of ``value_col`` per key, ordered by ``index``.

    Indexes must be unique within a key. Rows are partitioned into blocks of ``block_size`` indexes, each preceded
    by a carry-in row that aggregates all earlier blocks, so no single task has to sort a hot key.
    """
    df = df.withColumn("block", F.expr(f"{index} div {block_size}"))
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        df.groupBy(*keys, "block")
        .agg(agg_fn(value_col).alias(value_col))
        .withColumn(value_col, agg_fn(value_col).over(preceding_blocks))
    )
    block_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(index)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combined = df.unionByName(
        carry_rows.filter(F.col(value_col).isNotNull()), allowMissingColumns=True
    )
    return (
        combined.withColumn("running", agg_fn(value_col).over(block_window))
        .filter(F.col(index).isNotNull())
        .drop("block")
    )


def sort_suffixes(
    suffixes: DataFrame, block_size: int, materialize: Materializer
) -> DataFrame:
    """Rank all suffixes by prefix doubling, starting from each one's first ``symbol``, which must be non-negative.

    ``rank`` is the number of smaller suffixes, i.e. the position in the suffix array; equal suffixes share a
    rank. ``ranks[k]`` is the rank by the first ``2 ** k`` symbols only. A sequence leaves the loop once
    all its suffixes have their final rank, so later iterations process only the long repeats.
    """
    unsorted = suffixes.withColumnRenamed("symbol", "next").withColumns(
        {"rank": F.lit(0).cast("bigint"), "ranks": F.array().cast("array<bigint>")}
    )
    resolved_dfs: list[DataFrame] = []
    while not resolved_dfs or not unsorted.isEmpty():
        refined = materialize(
            _refine_ranks(unsorted, 2 ** len(resolved_dfs), block_size)
        )
        resolved_dfs.append(refined.filter("NOT tied"))
        unsorted = refined.filter("tied")
    padded_ranks = F.concat(
        "ranks", F.array_repeat("rank", len(resolved_dfs) - F.size("ranks"))
    )
    return (
        union_all(resolved_dfs).withColumn("ranks", padded_ranks).drop("next", "tied")
    )


def _refine_ranks(
    suffixes: DataFrame, prefix_length: int, block_size: int
) -> DataFrame:
    """Break rank ties by ``next``, so that suffixes are ranked by their first ``prefix_length`` symbols."""
    groups = suffixes.groupBy("rank", "next").agg(F.count("*").alias("size"))
    rank = F.col("rank") + F.col("running") - F.col("size")
    sequence_window = Window.partitionBy("sequence")
    updated_columns = {
        "ranks": F.array_append("ranks", F.col("rank")),
        "next": F.lead("rank", prefix_length, _END_SENTINEL).over(
            sequence_window.orderBy("offset")
        ),
        "tied": F.max((F.col("size") > 1) & (F.col("length") >= prefix_length)).over(
            sequence_window
        ),
    }
    ranked = salted_join(
        suffixes,
        with_running_aggregate(groups, ["rank"], "next", F.sum, "size", block_size),
        ["rank", "next"],
    )
    return (
        ranked.withColumn("rank", rank)
        .withColumns(updated_columns)
        .drop("size", "running")
    )


def build_lcp_array(ranked: DataFrame, materialize: Materializer) -> DataFrame:
    """Build the LCP array from ``sort_suffixes`` output, keeping the lowest sequence and offset per distinct suffix.

    ``lcp_before`` and ``lcp_after`` are the LCP lengths with the previous and next entries in the
    suffix array. ``bucket`` is the same for all suffixes that start with the same symbol.
    """
    other_cols = [
        name for name in ranked.columns if name not in ("sequence", "offset", "rank")
    ]
    first_occurrence = F.min(F.struct("sequence", "offset", *other_cols)).alias("first")
    entries = materialize(
        ranked.groupBy("rank")
        .agg(first_occurrence, F.count("*").alias("size"))
        .select("rank", "size", "first.*")
    )

    def select_join_side(side: str, join_key: Column) -> DataFrame:
        return entries.select(
            join_key.alias("meeting"),
            F.struct("rank", "sequence", "offset", "length").alias(side),
            F.col("ranks").alias(f"{side}_ranks"),
        )

    adjacent_pairs = select_join_side("a", F.col("rank") + F.col("size")).join(
        select_join_side("b", F.col("rank")), "meeting"
    )
    pair_lcps = _compute_pairwise_lcp(
        adjacent_pairs.filter("a_ranks[0] = b_ranks[0]"), ranked, materialize
    )
    return (
        entries.join(
            pair_lcps.select("b.rank", F.col("lcp").alias("lcp_before")), "rank", "left"
        )
        .join(
            pair_lcps.select("a.rank", F.col("lcp").alias("lcp_after")), "rank", "left"
        )
        .fillna(0, ["lcp_before", "lcp_after"])
        .withColumn("bucket", F.col("ranks")[0])
        .drop("ranks", "size")
    )


def _compute_pairwise_lcp(
    pairs: DataFrame, ranked: DataFrame, materialize: Materializer
) -> DataFrame:
    """Compute the ``lcp`` of suffixes ``a`` and ``b`` by repeatedly skipping the longest prefix with equal ranks."""
    n_equal_levels = F.size(
        F.filter(
            F.zip_with("a_ranks", "b_ranks", lambda a, b: a == b),
            lambda is_equal: is_equal,
        )
    )
    min_length = F.least("a.length", "b.length")
    lcp = F.least(
        F.col("lcp") + F.floor(F.pow(2, n_equal_levels - 1)).cast("int"), min_length
    )
    pairs = pairs.withColumn("lcp", F.lit(0))
    resolved_dfs = []
    while True:
        extended = materialize(
            pairs.select(
                "a",
                "b",
                lcp.alias("lcp"),
                ((n_equal_levels > 1) & (lcp < min_length)).alias("open"),
            )
        )
        resolved_dfs.append(extended.filter("NOT open"))
        pairs = extended.filter("open")
        if pairs.isEmpty():
            return union_all(resolved_dfs)
        for side in ("a", "b"):
            rank_lookup = ranked.select(
                "sequence", "offset", F.col("ranks").alias(f"{side}_ranks")
            )
            join_condition = F.expr(
                f"sequence = {side}.sequence AND offset = {side}.offset + lcp"
            )
            pairs = pairs.join(rank_lookup, join_condition).drop("sequence", "offset")
