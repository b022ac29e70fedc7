"""Reply graph analysis: conversation summaries and city inference for authors who are not on a roster."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytraits.execution import (
    append_and_compact,
    broadcast_if_fits,
    join_lookup,
    join_sized_lookup,
    materialize,
    materialize_with_metrics,
    salted_join,
    estimate_size_bytes,
    union_all,
)
from citytraits.operators.graphs import find_roots
from citytraits.operators.timelines import deduplicate_statuses


def summarize_conversations(statuses: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each reply tree's size, depth and number of statuses from the root author's city.

    A reply whose parent is missing, or is not older than the reply, is treated as a new conversation root.
    """
    unique_statuses = materialize(
        deduplicate_statuses(statuses, F.col("in_reply_to_status_id").alias("parent"))
    )
    edges = unique_statuses.filter(F.col("parent") < F.col("id")).select(
        F.col("id").alias("node"), "parent"
    )
    replies = find_roots(
        salted_join(
            edges,
            unique_statuses.select(F.col("id").alias("parent")),
            ["parent"],
            "left_semi",
        )
    )
    roots = replies.filter(F.col("depth") == 1).select("root").distinct()
    threads = replies.unionByName(
        roots.withColumns({"node": F.col("root"), "depth": F.lit(0)})
    )
    author_stats = (
        threads.join(
            unique_statuses.select(F.col("id").alias("node"), "screen_name"), "node"
        )
        .groupBy("root", "screen_name")
        .agg(
            F.count("*").alias("n"),
            F.max("depth").alias("depth"),
            (F.min("depth") == 0).alias("began"),
        )
    )
    city_stats = (
        join_lookup(
            author_stats, members.select("screen_name", "city"), "screen_name", "left"
        )
        .groupBy("root", "city")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_users"),
            F.max("depth").alias("depth"),
            (F.bool_or("began") & F.col("city").isNotNull()).alias("local"),
        )
    )
    return city_stats.groupBy(F.col("root").alias("root_id")).agg(
        F.max(F.when(F.col("local"), F.col("city"))).alias("city"),
        F.sum("n").alias("n_statuses"),
        F.sum("n_users").alias("n_users"),
        F.max("depth").alias("max_depth"),
        F.sum(F.when(F.col("local"), F.col("n")).otherwise(0)).alias("n_local"),
    )


def propagate_city_labels(statuses: DataFrame, members: DataFrame) -> DataFrame:
    """Infer each non-member's city by plurality vote of their reply neighbours, breadth-first from the members.

    ``round_no`` is the number of hops to the nearest member. Unreachable authors get nulls.
    """
    replies = statuses.select(
        F.col("in_reply_to_status_id").alias("id"),
        F.col("screen_name").alias("replier"),
    )
    members, frontier_bytes = materialize_with_metrics(
        members.select("screen_name", "city"), estimate_size_bytes()
    )
    bidirectional_edges = F.array(
        F.struct(F.col("replier").alias("voter"), F.col("author").alias("screen_name")),
        F.struct(F.col("author").alias("voter"), F.col("replier").alias("screen_name")),
    )
    user_count_metric = F.approx_count_distinct("screen_name")
    authors = deduplicate_statuses(statuses).withColumnRenamed("screen_name", "author")
    reply_pairs = salted_join(
        materialize(replies.dropna().distinct()), authors, ["id"]
    ).filter("replier != author")
    edges = materialize(reply_pairs.select(F.inline(bidirectional_edges)).distinct())
    edges, n_unlabelled = materialize_with_metrics(
        join_sized_lookup(edges, members, frontier_bytes, "screen_name", "left_anti"),
        user_count_metric,
    )

    label_batches = []
    frontier = members
    previous_frontier = members.limit(0)
    previous_bytes = n_labelled_since_pruning = 0
    for distance in itertools.count(1):
        voters = frontier.select(F.col("screen_name").alias("voter"), "city")
        # Edges are bidirectional, so a neighbour of the frontier is either in the last two frontiers or unlabelled.
        visited = frontier.select("screen_name").union(
            previous_frontier.select("screen_name")
        )
        new_labels, n_labelled, new_labels_bytes = materialize_with_metrics(
            join_sized_lookup(edges, voters, frontier_bytes, "voter")
            .groupBy("screen_name", "city")
            .agg(F.count("*").alias("n_votes"))
            .groupBy("screen_name")
            .agg(
                F.min(F.struct(-F.col("n_votes"), "city"))["city"].alias("city"),
                F.lit(distance).alias("round_no"),
                F.max("n_votes").alias("n_votes"),
            )
            .join(
                broadcast_if_fits(visited, frontier_bytes + previous_bytes),
                "screen_name",
                "left_anti",
            ),
            F.count("*"),
            estimate_size_bytes(),
        )
        label_batches = append_and_compact(label_batches, new_labels)
        if not n_labelled:
            break
        frontier, previous_frontier, frontier_bytes, previous_bytes = (
            new_labels,
            frontier,
            new_labels_bytes,
            frontier_bytes,
        )
        # Each time half the remaining users are labelled, prune the edges to them so that later rounds scan less data.
        if (
            2 * (n_labelled_since_pruning := n_labelled_since_pruning + n_labelled)
            >= n_unlabelled
        ):
            remaining_edges = salted_join(
                edges, union_all(label_batches), ["screen_name"], "left_anti"
            )
            edges, n_unlabelled = materialize_with_metrics(
                remaining_edges, user_count_metric
            )
            n_labelled_since_pruning = 0

    non_members = (
        statuses.select("screen_name")
        .distinct()
        .join(members, "screen_name", "left_anti")
    )
    return non_members.join(union_all(label_batches), "screen_name", "left")
