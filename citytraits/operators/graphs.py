"""Tree roots and connected components, computed in a number of iterations logarithmic in the depth."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytraits.execution import BROADCAST_ROWS, materialize, salted_join, union_all
from citytraits.sources.folders import scratch_table

_BROADCAST_HOPS = 7
_EDGES_PER_TASK = 100_000


def find_roots(
    parent_links: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent`` in a forest.

    Uses pointer jumping: each hop points a node at its ancestor's ancestor, doubling the distance covered.
    Resolved nodes leave the loop unless an unresolved node still points at them. Once the remaining
    nodes are small enough to broadcast, each iteration makes several hops without a shuffle. Until then,
    each hop is a salted join, which spreads the descendants of a hot ancestor across many tasks.
    """
    unresolved = materialize(
        parent_links.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("depth"),
        )
    ).withColumn("arrived", F.lit(False))
    resolved_ancestors = unresolved.limit(0)
    resolved_batches = [resolved_ancestors]
    while n_unresolved := unresolved.count():
        can_broadcast = 2 * n_unresolved <= broadcast_rows
        if len(resolved_batches) > 1:
            referenced = unresolved.select(F.col("root").alias("node"))
            referenced = (
                F.broadcast(referenced) if can_broadcast else referenced.distinct()
            )
            resolved_ancestors = materialize(
                resolved_ancestors.unionByName(resolved_batches[-1]).join(
                    referenced, "node", "left_semi"
                )
            )
        ancestor_lookup = unresolved.unionByName(resolved_ancestors).select(
            F.struct("root", "depth", "arrived").alias("next"),
            F.col("node").alias("root"),
        )
        for _ in range(_BROADCAST_HOPS if can_broadcast else 1):
            if can_broadcast:
                joined = unresolved.join(F.broadcast(ancestor_lookup), "root", "left")
            else:
                joined = salted_join(unresolved, ancestor_lookup, ["root"], "left")
            unresolved = joined.select(
                "node",
                F.coalesce("next.root", "root").alias("root"),
                (F.col("depth") + F.coalesce("next.depth", F.lit(0))).alias("depth"),
                F.coalesce("next.arrived", F.lit(True)).alias("arrived"),
            )
        updated = scratch_table(unresolved)
        resolved_batches.append(updated.filter("arrived"))
        unresolved = updated.filter("not arrived")
    return union_all(resolved_batches).drop("arrived")


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Given edges ``a, b``, return each ``node`` with the smallest node of its component as ``root``.

    Root nodes are omitted. Each iteration links every node that has a smaller neighbor to the smallest
    one and contracts the resulting trees. Once few enough edges remain, a single task merges them.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.filter("a != b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        return scratch_table(ordered.distinct())

    def merge_remaining_edges(edge_table: pa.Table) -> pa.Table:
        roots = local_connected_components(
            zip(edge_table["a"].to_pylist(), edge_table["b"].to_pylist(), strict=True)
        )
        return pa.table({"node": list(roots), "root": list(roots.values())})

    edges, root_mappings = normalize_edges(edges), []
    while edges.count() > edges_per_task:
        parent_links = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        root_mappings.append(find_roots(parent_links).select("node", "root"))
        for endpoint, persist_fn in (("a", scratch_table), ("b", normalize_edges)):
            edges = salted_join(
                edges,
                root_mappings[-1].withColumnRenamed("node", endpoint),
                [endpoint],
                "left",
            )
            edges = persist_fn(
                edges.withColumn(endpoint, F.coalesce("root", endpoint)).drop("root")
            )
    remaining_roots = edges.groupBy(F.lit("last")).applyInArrow(
        merge_remaining_edges, "node bigint, root bigint"
    )
    if not root_mappings:
        return remaining_roots
    return find_roots(
        union_all([*root_mappings, remaining_roots]).withColumnRenamed("root", "parent")
    ).drop("depth")


def local_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Compute ``connected_components`` with in-memory union-find, for edges that fit in one task."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}
