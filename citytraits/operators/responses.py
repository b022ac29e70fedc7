"""Parse, validate and deduplicate scoring service responses, and extract their scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits.execution import (
    materialize_with_metrics,
    repartition_by_keys,
    union_all,
)
from citytraits.functions.http import is_success
from citytraits.functions.once import compute_once
from citytraits.functions.strict_json import Json, with_parsed_json
from citytraits.functions.traits import (
    N_TRAITS,
    NODE_FIELDS,
    PROFILE,
    TRAITS,
    scores_by_trait,
    with_key_facets,
)
from citytraits.operators.ordering import latest_per_key

RESPONSE_ORDER = ("scored_at", "response_id")

_LEVELS_PER_PASS = 5


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's parsed ``profile`` and key ``facets``, and a ``reason`` if any trait lacks a facet."""
    reason = (
        F.when(~is_success(), "http_error")
        .when(~PROFILE.is_object(), "corrupt")
        .when(~F.col("has_traits"), "no_traits")
        .when(F.size("missing_traits") > 0, "incomplete")
    )
    return (
        with_key_facets(
            with_parsed_json(responses, "profile", F.when(is_success(), F.col("body")))
        )
        .withColumn(
            "missing_traits",
            F.array_except(F.lit(sorted(TRAITS)), F.col("facets.trait")),
        )
        .withColumn("reason", reason)
        .drop("has_traits")
    )


def filter_usable_responses(
    parsed_responses: DataFrame, *columns: Column | str
) -> DataFrame:
    """Keep responses with at least one key facet, selecting the user, timestamp, id and given columns."""
    return parsed_responses.filter(F.size("facets") > 0).select(
        "screen_name", *RESPONSE_ORDER, *columns
    )


def get_latest_responses(
    parsed_responses: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return each user's latest usable response. Bodies are parsed first so that only scores are shuffled."""
    return latest_per_key(
        filter_usable_responses(parsed_responses, *columns),
        ["screen_name"],
        RESPONSE_ORDER,
    )


def get_rejected_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the distinct responses missing any of the five key facets, including their raw bodies."""
    return (
        parsed_responses.filter(F.col("reason").isNotNull())
        .select(
            "response_id",
            "screen_name",
            "reason",
            F.size("facets").alias("n_facets"),
            "missing_traits",
            "body",
        )
        .distinct()
    )


def explode_facet_scores(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode ``facets`` into rows with the given columns, ``trait``, ``facet`` and ``score``."""
    return responses.select(*columns, F.inline("facets"))


def trait_vectors(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and a score ``vector`` for responses that have a key facet for every trait."""
    complete_responses = responses.filter(
        F.size(F.array_distinct("facets.trait")) == N_TRAITS
    )
    return complete_responses.select(
        *columns, scores_by_trait(F.col("facets")).alias("vector")
    )


def tree_nodes(responses: DataFrame) -> DataFrame:
    """Flatten profile trees of any depth into one row per node.

    Each pass flattens several levels without a shuffle, which is enough for typical trees. Only
    deeper branches need another pass.
    """
    # Deduplicating and repartitioning on the same keys takes a single shuffle, whose partitions are sized by AQE.
    keys = ("response_id", "body")
    bodies = repartition_by_keys(
        responses.filter(is_success()).select(*keys).distinct(), *keys
    )
    branches = with_parsed_json(bodies, "profile", F.col("body")).select(
        "response_id",
        F.lit("0").alias("node_path"),
        F.lit(0).alias("depth"),
        F.lit(None).cast("string").alias("parent_id"),
        compute_once(PROFILE.at(".tree").typed(_branch_schema(_LEVELS_PER_PASS))).alias(
            "node"
        ),
    )
    pass_results = []
    while True:
        branches = branches.filter(F.col("node").isNotNull())
        nodes, n_unexpanded = materialize_with_metrics(
            _flatten_branches(branches), F.count_if(F.size("deeper") > 0)
        )
        pass_results.append(nodes.drop("deeper"))
        if not n_unexpanded:
            return union_all(pass_results)
        branches = nodes.select(
            "*", F.posexplode("deeper").alias("place", "child")
        ).select(
            "response_id",
            F.concat_ws(".", "node_path", "place").alias("node_path"),
            (F.col("depth") + 1).alias("depth"),
            F.col("node_id").alias("parent_id"),
            Json("child").typed(_branch_schema(_LEVELS_PER_PASS)).alias("node"),
        )


def _branch_schema(levels: int) -> str:
    """Build the DDL schema for a subtree that is ``levels`` deep. Deeper nodes remain variants."""
    if levels == 0:
        return "variant"
    return f"struct<{NODE_FIELDS}, children: array<{_branch_schema(levels - 1)}>>"


def _flatten_branches(branches: DataFrame) -> DataFrame:
    """Flatten each branch into one row per node. Nodes at the last level keep their children in ``deeper``.

    At each level, a row with a ``node`` is exploded into that node's output row, at position 0, followed
    by one row per child. Output rows have a null ``node`` and pass through the remaining levels.
    """
    node, position = F.col("node"), F.col("place")
    is_child = F.coalesce(position, F.lit(0)) > 0

    def build_node_attributes(children: Column) -> Column:
        attributes = F.struct(
            node["id"].cast("string").alias("node_id"),
            F.col("parent_id"),
            Json(node["percentage"]).number().alias("percentage"),
            F.coalesce(~F.exists(children, F.isnotnull), F.lit(True)).alias("is_leaf"),
        )
        return F.when(node.isNotNull(), attributes).otherwise(F.col("facts"))

    nodes = branches.withColumn("facts", F.lit(None))
    for _ in range(_LEVELS_PER_PASS - 1):
        node_and_children = F.posexplode_outer(
            F.array_prepend(node["children"], F.lit(None))
        )
        nodes = (
            nodes.withColumn("facts", build_node_attributes(node["children"]))
            .select(
                "response_id",
                "node_path",
                "depth",
                "facts",
                node_and_children.alias("place", "node"),
            )
            .filter(~is_child | node.isNotNull())
            .withColumns(
                {
                    "node_path": F.concat_ws(
                        ".", "node_path", F.when(is_child, position - 1)
                    ),
                    "depth": F.col("depth") + is_child.cast("int"),
                    "parent_id": F.col("facts.node_id"),
                }
            )
        )
    child_objects = F.transform(
        node["children"], lambda child: Json(child).typed("struct<>")
    )
    return nodes.withColumn("facts", build_node_attributes(child_objects)).select(
        "response_id", "node_path", "depth", "facts.*", node["children"].alias("deeper")
    )
