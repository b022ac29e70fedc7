"""Extract traits and facets from a profile tree.

Each node is ``{"id", "percentage", "children"}``. The five traits are among the first five
nodes under ``tree.children[0].children[0]``, and a trait's children are its facets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits.functions.once import compute_all_once, compute_once, bind_once
from citytraits.functions.strict_json import Json, json_root

# The five traits in vector order, each mapped to the zero-based index of its representative facet.
KEY_FACET_POSITION = {
    "Openness": 3,
    "Conscientiousness": 2,
    "Extraversion": 5,
    "Agreeableness": 1,
    "Neuroticism": 4,
}
TRAITS = tuple(KEY_FACET_POSITION)
N_TRAITS = len(TRAITS)

PROFILE = json_root("profile")
NODE_FIELDS = "id: binary, percentage: variant"

_TRAIT_NODES = PROFILE.at(".tree.children[0].children[0].children")


def with_key_facets(profiles_df: DataFrame) -> DataFrame:
    """Add ``has_traits`` and the key ``facets`` of the parsed ``profile`` as ``(trait, facet, score)`` structs.

    Reads only the five required child nodes and avoids higher-order functions, so the whole extraction
    supports codegen. This is several times faster than selecting them from ``all_facets``.
    """
    trait_cols, child_cols, candidates, output_cols = _build_key_facet_steps()
    candidates_df = (
        profiles_df.select("*", *trait_cols)
        .select("*", *child_cols)
        .select("*", candidates)
    )
    return candidates_df.select(*profiles_df.columns, *output_cols)


def all_facets() -> Column:
    """Return all facets of the parsed ``profile`` as ``(trait, facet, score)`` structs."""
    nested_facets = F.transform(
        _get_trait_nodes(f"children: array<struct<{NODE_FIELDS}>>"),
        lambda node: F.transform(
            node["children"], lambda child: _facet_struct(node["id"], child)
        ),
    )
    return _clean_facets(F.flatten(F.array_compact(nested_facets)))


def trait_scores() -> Column:
    """Return the trait-level scores of the parsed ``profile``, in trait order."""
    entries = F.transform(
        _get_trait_nodes("percentage: variant"),
        lambda node: F.struct(
            node["id"].alias("trait"), Json(node["percentage"]).number().alias("score")
        ),
    )
    return bind_once(entries, scores_by_trait)


def scores_by_trait(entries: Column) -> Column:
    """Return each trait's last non-null score from ``(trait, score)`` entries, in trait order; null if missing."""

    def get_last_score(trait: Column) -> Column:
        matches = F.filter(
            entries,
            lambda entry: (entry["trait"] == trait) & entry["score"].isNotNull(),
        )
        return F.try_element_at(matches, F.lit(-1))["score"]

    return F.transform(F.lit(list(TRAITS)), get_last_score)


def drop_trait_field(facets: Column | str) -> Column:
    """Drop ``trait`` from each facet struct, leaving ``(facet, score)``."""
    return F.transform(facets, lambda facet: facet.dropFields("trait"))


@cache
def _build_key_facet_steps() -> tuple[list[Column], list[Column], Column, list[Column]]:
    """Build the projections that extract the key facets. Cached because there are many expressions to build."""
    nodes = {f"_slot_{slot}": _TRAIT_NODES.at(f"[{slot}]") for slot in range(N_TRAITS)}
    traits = {slot: F.col(f"{slot}_trait") for slot in nodes}
    has_traits = F.arrays_overlap(
        F.array(*traits.values()), F.lit(list(TRAITS))
    ).eqNullSafe(True)
    facets = compute_once(_clean_facets_unrolled([F.col(slot) for slot in nodes]))
    return (
        [
            node.at(".id").string().alias(f"{slot}_trait")
            for slot, node in nodes.items()
        ],
        [
            _get_key_facet_node(node, traits[slot]).alias(f"{slot}_child")
            for slot, node in nodes.items()
        ],
        compute_all_once(
            **{
                slot: _facet_struct(traits[slot], F.col(f"{slot}_child"))
                for slot in nodes
            }
        ),
        [has_traits.alias("has_traits"), facets.alias("facets")],
    )


def _get_key_facet_node(node: Json, trait: Column) -> Column:
    branches = [
        F.when(
            trait == name,
            node.at(f".children[{index}]").typed(f"struct<{NODE_FIELDS}>"),
        )
        for name, index in KEY_FACET_POSITION.items()
    ]
    return F.coalesce(*branches)


def _get_trait_nodes(field_ddl: str) -> Column:
    nodes = _TRAIT_NODES.typed(f"array<struct<id: string, {field_ddl}>>")
    return F.filter(F.slice(nodes, 1, N_TRAITS), lambda node: node["id"].isin(*TRAITS))


def _facet_struct(trait: Column, child: Column) -> Column:
    name = child["id"].cast("string")
    score = Json(child["percentage"]).number()
    return F.struct(trait.alias("trait"), name.alias("facet"), score.alias("score"))


def _clean_facets(facets: Column) -> Column:
    """Drop facets with a null name or score, then deduplicate by name, keeping the last occurrence."""

    def deduplicate(valid: Column) -> Column:
        names, count = valid["facet"], F.size(valid)
        deduplicated = F.filter(
            valid,
            lambda x, i: F.array_position(F.reverse(names), x["facet"]) == count - i,
        )
        return F.when(F.size(F.array_distinct(names)) == count, valid).otherwise(
            deduplicated
        )

    return bind_once(
        F.filter(facets, lambda x: x["facet"].isNotNull() & x["score"].isNotNull()),
        deduplicate,
    )


def _clean_facets_unrolled(facets: Sequence[Column]) -> Column:
    """Like ``_clean_facets``, but unrolled over a fixed number of facets."""
    names = [F.when(facet["score"].isNotNull(), facet["facet"]) for facet in facets]
    arrays = []
    for i, (facet, name) in enumerate(zip(facets, names, strict=True)):
        has_later_duplicate = name.isin(*names[i + 1 :]).eqNullSafe(True)
        arrays.append(
            F.array_repeat(facet, (name.isNotNull() & ~has_later_duplicate).cast("int"))
        )
    return F.concat(*arrays)
