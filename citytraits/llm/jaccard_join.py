"""Exact Jaccard similarity self-join on word shingles, with matches clustered into connected components.

1. Shingles are sorted in a global order, with frequent shingles last.
2. Identical shingle sets are deduplicated. Similar sets must overlap in their prefixes (prefix filtering),
   so all documents with a given prefix shingle join a candidate group keyed by their minimum id, the leader.
   Near duplicates share many prefix shingles but few leaders, so each text is replicated only a few times.
3. Prefixes are extended so that the prefix overlap of similar sets exceeds their combined slack. A set can
   therefore be pruned from groups it matches on only a few shingles, such as a quoted line, up to its slack.
4. Groups are split into tiles of bounded size, and each tile is joined using a prefix tree. A tile emits a
   link count and one edge per set rather than every matching pair.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytraits.execution import materialize, salted_join, repartition_by_keys
from citytraits.llm.batches import find_group_starts, iter_text_slices, rebatch_by_group
from citytraits.llm.documents import (
    KEY,
    Materializer,
    select_docs_with_id,
    join_documents,
    scratch_tables,
    text_or_empty,
    with_results,
)
from citytraits.llm.prefix_tree import find_similar_pairs
from citytraits.llm.words import Words, run_start_mask, unique_counts, window_hashes
from citytraits.operators.graphs import connected_components

# Bits in a shingle hash. The higher bits store its frequency level, so a numeric sort gives the global order.
_HASH_BITS = 58
_MAX_LEVEL = 30
_SETS_PER_BLOCK = 512
# A set gets one shingle of slack per this many shingles of required overlap.
_SHARED_PER_SPARE = 80
_TILE_KEY = ("leader", "low", "high")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_shingles: int = 1 << 18,
    common_shingles: int = 1 << 20,
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id``, the minimum id in the connected component.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``similarity``. A text without words has an empty set and no links. Rows with the same id belong to the
    same component, and rows without an id get nulls.

    A tile holds about twice ``block_shingles`` shingles, and at most ``common_shingles`` frequent shingles are
    broadcast and sorted last. Neither setting affects the result. Counting links among n distinct near
    duplicates takes O(n^2) time, distributed across tiles; exact duplicates add no extra cost.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError(
            f"similarity must lie above 0 and at most at 1, not at {similarity}."
        )
    texts = select_docs_with_id(docs)
    with scratch_tables(docs.sparkSession) as store:
        order = _build_global_order(texts, shingle_words, common_shingles, store)
        settings = {"width": shingle_words, "order": order, "threshold": threshold}
        sets_schema = "doc_id long, version int, digest binary, n_shingles long, prefix array<long>"
        sets = store(texts.mapInArrow(partial(_describe_sets, **settings), sets_schema))
        members = store(sets.drop("prefix").distinct())
        distinct_sets = store(_deduplicate_sets(members))
        tiles = _assign_tiles(
            texts,
            store(
                _prune_group_members(
                    _build_candidate_groups(sets), distinct_sets, threshold
                )
            ),
            block_shingles,
        )
        links_schema = "digest binary, a long, b long, n_links long"
        links = store(tiles.mapInArrow(partial(_join_tiles, **settings), links_schema))
        results = materialize(_assign_components(members, distinct_sets, links, store))
    return with_results(
        docs,
        results,
        lambda row: {name: row[name] for name in results.columns if name not in KEY},
    )


def _build_shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    words = Words([text.lower() for text in texts])
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    for start, end in pairwise(words.bounds.tolist()):
        is_short = end - start < width
        doc_shingles = (
            window_hashes(hashes[start:end], max(end - start, 1))
            if is_short
            else shingles[start : end - width + 1]
        )
        doc_shingles = np.sort(doc_shingles >> (64 - _HASH_BITS)).view(np.int64)
        yield doc_shingles[run_start_mask(doc_shingles)]


def _sort_by_global_order(shingles: np.ndarray, order: Broadcast) -> np.ndarray:
    common, levels = order.value
    indices = np.searchsorted(common, shingles)
    is_common = common[indices] == shingles
    return np.concatenate(
        [
            shingles[~is_common],
            np.sort(shingles[is_common] | levels[indices[is_common]] << _HASH_BITS),
        ]
    )


def _build_global_order(
    texts: DataFrame, width: int, max_shingles: int, store: Materializer
) -> Broadcast:
    """Broadcast up to ``max_shingles`` shingles that repeat most within batches, with their log-scale repeat counts."""

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            slices = iter_text_slices(batch["text"])
            shingles = np.concatenate(
                [
                    shingle_set
                    for _, chunk in slices
                    for shingle_set in _build_shingle_sets(chunk, width)
                ]
            )
            shingles.sort()
            yield pa.record_batch(
                list(unique_counts(shingles[~run_start_mask(shingles)])),
                ["shingle", "repeats"],
            )

    level = F.least(F.floor(F.log2(F.sum("repeats"))) + 1, F.lit(_MAX_LEVEL)).alias(
        "level"
    )
    repeat_counts = texts.select("text").mapInArrow(
        count_repeats, "shingle long, repeats long"
    )
    levels = store(repeat_counts.groupBy("shingle").agg(level))
    sizes = dict(levels.groupBy("level").count().collect())
    top_levels = [
        cutoff
        for cutoff in sizes
        if sum(size for other, size in sizes.items() if other >= cutoff) <= max_shingles
    ]
    common = levels.filter(F.col("level").isin(top_levels)).toArrow().sort_by("shingle")
    common_with_sentinel = np.append(common["shingle"].to_numpy(), 1 << _HASH_BITS)
    return texts.sparkSession.sparkContext.broadcast(
        (common_with_sentinel, common["level"].to_numpy())
    )


def _describe_sets(
    batches: Iterator[pa.RecordBatch], width: int, order: Broadcast, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, texts in iter_text_slices(batch["text"]):
            sets = [
                _sort_by_global_order(shingles, order)
                for shingles in _build_shingle_sets(texts, width)
            ]
            columns = {
                "digest": [hashlib.sha256(shingles).digest() for shingles in sets],
                "n_shingles": [len(shingles) for shingles in sets],
                "prefix": [
                    shingles[: _prefix_length(len(shingles), threshold)]
                    for shingles in sets
                ],
            }
            yield pa.record_batch(
                {key: batch[key].slice(offset, len(texts)) for key in KEY} | columns
            )


def _prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix length needed for the overlap to exceed the slack of this set plus its largest possible match."""
    min_overlap = math.ceil(threshold * size)
    return (
        size
        - min_overlap
        + 1
        + math.floor(threshold * size / _SHARED_PER_SPARE)
        + size // _SHARED_PER_SPARE
    )


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its minimum document key and number of ``copies``."""
    return (
        members.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min(F.struct(*KEY)).alias("first"), F.count("*").alias("copies"))
        .select("first.*", "digest", "n_shingles", "copies")
    )


def _build_candidate_groups(sets: DataFrame) -> DataFrame:
    """Count the shingles that occur in multiple prefixes (``ties``) for each ``leader`` and ``doc_id``."""
    prefixes = sets.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("prefix").alias("prefix")
    )
    postings = prefixes.select("doc_id", F.explode("prefix").alias("shingle"))
    is_common = F.col("shingle") >= 1 << _HASH_BITS
    leader = F.min("doc_id")
    row_count = F.count("*")
    by_shingle = Window.partitionBy("shingle")
    rare = postings.filter(~is_common).withColumns(
        {"leader": leader.over(by_shingle), "holders": row_count.over(by_shingle)}
    )
    # Only common shingles can cause skew, and there are few enough of them to broadcast their leaders.
    leaders = (
        postings.filter(is_common)
        .groupBy("shingle")
        .agg(leader.alias("leader"), row_count.alias("holders"))
    )
    common = postings.filter(is_common).join(F.broadcast(leaders), "shingle")
    return (
        rare.unionByName(common)
        .filter("holders > 1")
        .groupBy("leader", "doc_id")
        .agg(row_count.alias("ties"))
    )


def _prune_group_members(
    groups: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop each set's weakest group memberships up to its slack, or all of them if it has too few ``ties`` to match."""

    def slack(ratio: Fraction) -> Column:
        return F.expr(
            f"n_shingles * {ratio.numerator} div {ratio.denominator * _SHARED_PER_SPARE}"
        )

    by_doc = Window.partitionBy(*KEY)
    exceeds_slack = F.sum("ties").over(
        by_doc.orderBy("ties", F.desc("leader"))
    ) > slack(threshold)
    can_match = F.sum("ties").over(by_doc) > slack(threshold) + slack(threshold**2)
    return (
        groups.join(distinct_sets, "doc_id")
        .withColumn("firm", exceeds_slack & can_match)
        .filter("firm")
    )


def _assign_tiles(
    texts: DataFrame, members: DataFrame, block_shingles: int
) -> DataFrame:
    """Hash each group into blocks and replicate each text to every tile (pair of blocks) that includes its block."""
    weight = F.greatest("n_shingles", F.lit(block_shingles // _SETS_PER_BLOCK))
    n_blocks = F.ceil(F.sum(weight) / block_shingles).alias("blocks")
    group_sizes = (
        members.groupBy("leader")
        .agg(n_blocks, F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    memberships = (
        salted_join(members, group_sizes, ["leader"])
        .groupBy(*KEY, "digest", "copies")
        .agg(F.collect_list(F.struct("leader", "blocks")).alias("groups"))
    )
    candidates = join_documents(
        texts.drop("version"), memberships, "set", "inner"
    ).select("set.*", text_or_empty().alias("text"))
    tile_rows = (
        candidates.dropDuplicates(["digest"])
        .select("*", F.inline("groups"))
        .withColumn("block", F.pmod(F.xxhash64("digest"), "blocks"))
        .withColumn(
            "earlier", F.filter("groups.leader", lambda other: other < F.col("leader"))
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEY, "block", "earlier", "doc_id", "digest", "copies", "text")
    )
    return repartition_by_keys(tile_rows, *_TILE_KEY).sortWithinPartitions(*_TILE_KEY)


def _join_tiles(
    batches: Iterator[pa.RecordBatch], width: int, order: Broadcast, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """For each linked set in a tile, yield its link count and an edge ``a, b`` to the minimum id reachable there."""
    for rows in rebatch_by_group(batches, _TILE_KEY, "text"):
        sets = list(
            _build_shingle_sets(rows["text"].cast(pa.large_binary()).to_pylist(), width)
        )
        doc_ids = rows["doc_id"].to_numpy()
        copies = rows["copies"].to_numpy()
        earlier_leaders = rows["earlier"].to_pylist()
        in_low, in_high = (
            rows["block"].to_numpy() == rows[side].to_numpy()
            for side in ("low", "high")
        )
        n_links = np.zeros(len(rows), np.int64)
        min_ids = doc_ids.copy()
        for start, end in pairwise([*find_group_starts(rows, _TILE_KEY), len(rows)]):
            tile = slice(start, end)
            pair_mask = _tile_pair_mask(
                in_low[tile], in_high[tile], earlier_leaders[tile]
            )
            if pair_mask.any():
                adjacency = find_similar_pairs(
                    [_sort_by_global_order(shingles, order) for shingles in sets[tile]],
                    pair_mask,
                    threshold,
                )
                n_links[tile] = (adjacency | adjacency.T) @ copies[tile]
                min_ids[tile] = _min_reachable_ids(doc_ids[tile], adjacency)
        columns = {
            "digest": rows["digest"],
            "a": doc_ids,
            "b": min_ids,
            "n_links": n_links,
        }
        yield pa.record_batch(columns).filter(n_links > 0)


def _tile_pair_mask(
    in_low: np.ndarray, in_high: np.ndarray, earlier_leaders: list[list[int]]
) -> np.ndarray:
    """Return a mask selecting each of a tile's pairs once, excluding pairs that also share a lower leader."""
    pair_mask = np.outer(in_low, in_high)
    pair_mask &= ~np.tril(pair_mask.T)
    members_by_leader = defaultdict(list)
    for member, leaders in enumerate(earlier_leaders):
        for leader in leaders:
            members_by_leader[leader].append(member)
    for members in members_by_leader.values():
        if len(members) > 1:
            pair_mask[np.ix_(members, members)] = False
    return pair_mask


def _min_reachable_ids(doc_ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    min_ids = doc_ids.copy()
    for member in np.flatnonzero(adjacency.any(axis=1)):
        component_ids = np.append(min_ids[adjacency[member]], min_ids[member])
        if component_ids.min() < component_ids.max():
            min_ids[np.isin(min_ids, component_ids)] = component_ids.min()
    return min_ids


def _assign_components(
    members: DataFrame, distinct_sets: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    link_counts = links.groupBy("digest").agg(F.sum("n_links").alias("to_others"))
    totals = distinct_sets.join(link_counts, "digest", "left").select(
        "digest",
        F.col("doc_id").alias("b"),
        (F.col("copies") - 1 + F.coalesce("to_others", F.lit(0))).alias("n_links"),
    )
    members = store(salted_join(members, totals, ["digest"], "left").drop("digest"))
    edges = links.select("a", "b").unionByName(
        members.select(F.col("doc_id").alias("a"), "b")
    )
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    return members.join(roots, "doc_id", "left").select(
        *KEY,
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
