"""Strategies for admitting users to a roster from geotagged messages.

``hits`` are valid messages inside bounding boxes: ``city_pos, seq, screen_name, protected``.

Quotas make the cities interdependent. Deduplicating users first and applying each city's limit afterwards
is incorrect, because a user left out by a city's quota must stay eligible for the next city.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citytraits.execution import (
    append_and_compact,
    broadcast_if_small,
    broadcast_if_fits,
    create_local_df,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    estimate_size_bytes,
    union_all,
)
from citytraits.functions import utc
from citytraits.functions.text import normalize_city_name
from citytraits.operators.messages import filter_public_messages
from citytraits.operators.ordering import first_per_key, with_place
from citytraits.operators.roster import format_roster_line

ADMISSION_SCHEMA = "screen_name string, number bigint, city_pos bigint, city string, seq bigint, line string"
PROGRESS_SCHEMA = "admitted bigint, observed bigint, closed_at bigint"


class CollectorProgress(NamedTuple):
    """Resumable state of the live collector. The index of the active box is ``admitted // quota``."""

    admitted: int = 0
    observed: int = 0
    closed_at: int | None = None


def get_box_order(boxes: DataFrame) -> list[int]:
    """Return the gazetteer's ``city_pos`` values in collection order."""
    return sorted(row.city_pos for row in boxes.select("city_pos").collect())


def collect_live(
    hits: DataFrame,
    boxes: DataFrame,
    quota: int,
    progress: CollectorProgress | None = None,
    existing_users: DataFrame | None = None,
) -> tuple[DataFrame, CollectorProgress]:
    """Fill each box's quota in order, using only messages that arrived after the previous box was filled.

    Returns the admissions and the updated progress. To resume with later messages, pass that progress
    and the users admitted so far as ``existing_users``.

    A box's cutoff depends on all earlier boxes, so boxes are processed sequentially. Each step reads
    only that box's hits, so store them partitioned by ``city_pos``; only counts are collected to the driver.
    """
    _validate_quota(quota)
    spark = hits.sparkSession
    n_admitted, n_observed, closed_at = progress or CollectorProgress()
    selected_dfs = [
        create_local_df(spark, [], "screen_name string, city_pos bigint, seq bigint")
    ]
    size_bytes = 0
    seq_ranges = []
    existing_names = (
        selected_dfs[0] if existing_users is None else existing_users
    ).select("screen_name")
    for box_number, city_pos in list(enumerate(get_box_order(boxes), start=1))[
        n_admitted // quota :
    ]:
        box_hits = hits.filter(F.col("city_pos") == city_pos)
        eligible_hits = (
            box_hits if closed_at is None else box_hits.filter(F.col("seq") > closed_at)
        )
        candidates = _first_hits_excluding_users(
            eligible_hits,
            existing_names.union(union_all(selected_dfs).select("screen_name")),
        )
        selected, n_selected, last_seq, selected_bytes = materialize_with_metrics(
            candidates.orderBy("seq").limit(box_number * quota - n_admitted),
            F.count("*"),
            F.max("seq"),
            estimate_size_bytes(),
        )
        selected_dfs = append_and_compact(selected_dfs, selected)
        n_admitted = n_admitted + n_selected
        size_bytes = size_bytes + selected_bytes
        quota_reached = n_admitted == box_number * quota
        seq_ranges.append((city_pos, closed_at, last_seq if quota_reached else None))
        if not quota_reached:
            break
        closed_at = last_seq
    if not seq_ranges:
        return create_local_df(spark, [], ADMISSION_SCHEMA), CollectorProgress(
            n_admitted, n_observed, closed_at
        )

    processed_box_hits = hits.filter(
        F.col("city_pos").between(seq_ranges[0][0], seq_ranges[-1][0])
    )
    seq_ranges_df = create_local_df(
        spark, seq_ranges, "city_pos bigint, after bigint, until bigint"
    )
    observed_hits, n_newly_observed = materialize_with_count(
        _filter_by_seq_range(
            processed_box_hits, broadcast_if_small(seq_ranges_df, len(seq_ranges))
        )
    )
    admissions = _number_admissions(
        broadcast_if_fits(union_all(selected_dfs), size_bytes),
        observed_hits,
        boxes,
        n_observed,
    )
    return admissions, CollectorProgress(
        n_admitted, n_observed + n_newly_observed, closed_at
    )


def collect_from_archive(hits: DataFrame, boxes: DataFrame, quota: int) -> DataFrame:
    """Admit up to ``quota`` users per box from the full history, excluding users admitted by an earlier box.

    All boxes select users in parallel. A selected user is removed from the candidates of all later boxes,
    and selection repeats until no user is selected twice. This deferred acceptance algorithm gives the same
    result as processing boxes sequentially, usually in a few passes instead of one per box.
    """
    _validate_quota(quota)
    n_boxes = boxes.count()
    total_quota = quota * n_boxes
    candidates, n_candidates = materialize_with_count(_first_public_hits(hits))
    if n_candidates > total_quota * n_boxes:
        # Other boxes admit at most ``quota`` users each, so no box needs more than ``total_quota`` candidates.
        candidates = materialize(
            with_place(candidates, ["city_pos"], ["seq"])
            .filter(F.col("place") <= total_quota)
            .drop("place")
        )

    eligible, conflicts = candidates, True
    while conflicts:
        selected = (
            first_per_key(eligible, ["city_pos"], ["seq"], quota)
            .groupBy("screen_name")
            .agg(
                F.min("city_pos").alias("city_pos"),
                F.min_by("seq", "city_pos").alias("seq"),
                F.count("*").alias("bids"),
            )
        )
        selected, conflicts, size_bytes = materialize_with_metrics(
            selected, F.count_if(F.col("bids") > 1), estimate_size_bytes()
        )
        assignments = broadcast_if_fits(
            selected.select("screen_name", F.col("city_pos").alias("holder")),
            size_bytes,
        )
        eligible = candidates.join(assignments, "screen_name", "left").filter(
            "holder is null or city_pos <= holder"
        )

    seq_ranges = selected.groupBy("city_pos").agg(
        F.when(F.count("*") == quota, F.max("seq")).alias("until")
    )
    seq_ranges = boxes.select(
        "city_pos", F.lit(None).cast("bigint").alias("after")
    ).join(seq_ranges, "city_pos", "left")
    observed_hits = _filter_by_seq_range(hits, broadcast_if_small(seq_ranges, n_boxes))
    return _number_admissions(
        broadcast_if_fits(selected, size_bytes), observed_hits, boxes, 0
    )


def number_observations(hits: DataFrame, n_boxes: int) -> DataFrame:
    """Number all hits by ``seq``: ``city_number`` within each box, and ``number`` across all boxes in box order."""
    preceding_boxes = Window.orderBy("city_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        hits.groupBy("city_pos")
        .count()
        .select(
            "city_pos",
            F.coalesce(F.sum("count").over(preceding_boxes), F.lit(0)).alias("offset"),
        )
    )
    return (
        with_place(hits, ["city_pos"], ["seq"], "city_number")
        .join(broadcast_if_small(offsets, n_boxes), "city_pos")
        .select(
            *hits.columns,
            (F.col("offset") + F.col("city_number")).alias("number"),
            "city_number",
        )
    )


def find_new_users(
    first_hits: DataFrame, existing_users: DataFrame, last_number: int
) -> DataFrame:
    """Return public users not in ``existing_users``, continuing the numbering from a previous run's counter."""
    numbered_hits = with_place(first_hits, [], ["seq"])
    first_observation = F.min_by(
        F.struct((F.col("place") + last_number).alias("number"), "city"), "seq"
    )
    return (
        filter_public_messages(numbered_hits)
        .groupBy("screen_name")
        .agg(first_observation.alias("first"))
        .join(existing_users, "screen_name", "left_anti")
        .select(
            "screen_name",
            "first.number",
            normalize_city_name("first.city").alias("city"),
        )
    )


def compute_hourly_growth(first_hits: DataFrame) -> DataFrame:
    """Count newly seen public users per box and hour, with running totals.

    Each window partition has one row per hour, regardless of the number of users and boxes.
    """
    first_seen = (
        filter_public_messages(first_hits)
        .groupBy("screen_name")
        .agg(
            F.min_by("city_pos", "seq").alias("city_pos"),
            F.min_by("received_at", "seq").alias("seen_at"),
        )
    )
    hourly = materialize(
        first_seen.groupBy(
            "city_pos", utc.hour_start("seen_at").alias("hour_start")
        ).agg(F.count("*").alias("n_new"))
    )
    overall_total = (
        F.sum(F.sum("n_new")).over(Window.orderBy("hour_start")).alias("overall_total")
    )
    city_total = (
        F.sum("n_new")
        .over(Window.partitionBy("city_pos").orderBy("hour_start"))
        .alias("city_total")
    )
    overall = hourly.groupBy("hour_start").agg(overall_total)
    return hourly.join(overall, "hour_start").select(
        *hourly.columns, city_total, "overall_total"
    )


def sample_users(hits: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` public users per box by a seeded hash of the name, ranked in ``number``."""
    candidates = materialize(
        filter_public_messages(hits)
        .groupBy("screen_name")
        .agg(F.min("city_pos").alias("city_pos"))
    )
    sample_hash = F.xxhash64(F.lit(seed), "screen_name")
    counts = candidates.groupBy("city_pos").agg(F.count("*").alias("n_candidates"))
    return first_per_key(
        candidates, ["city_pos"], [sample_hash, "screen_name"], sample_size, "number"
    ).join(counts, "city_pos")


def _validate_quota(quota: int) -> None:
    if quota < 1:
        raise ValueError(f"The quota must be at least 1, not {quota}.")


def _first_public_hits(hits: DataFrame) -> DataFrame:
    return (
        filter_public_messages(hits)
        .groupBy("city_pos", "screen_name")
        .agg(F.min("seq").alias("seq"))
    )


def _first_hits_excluding_users(
    hits: DataFrame, excluded_users: DataFrame
) -> DataFrame:
    """Return the first public hit in a single box for each user not in ``excluded_users``.

    Excluded users are unioned into the aggregation as rows with a null ``seq``, which avoids a join per box.
    """
    hits_by_user = (
        filter_public_messages(hits)
        .unionByName(excluded_users, allowMissingColumns=True)
        .groupBy("screen_name")
    )
    first_hits = hits_by_user.agg(
        F.min("city_pos").alias("city_pos"),
        F.min("seq").alias("seq"),
        F.bool_or(F.isnull("seq")).alias("taken"),
    )
    return first_hits.filter("not taken").drop("taken")


def _filter_by_seq_range(hits: DataFrame, seq_ranges: DataFrame) -> DataFrame:
    """Keep hits with ``after < seq <= until`` for their box; a null bound means unbounded."""
    range_predicate = (
        "(after is null or seq > after) and (until is null or seq <= until)"
    )
    return (
        hits.join(seq_ranges, "city_pos")
        .filter(range_predicate)
        .select("city_pos", "seq")
    )


def _number_admissions(
    selected: DataFrame, observed_hits: DataFrame, boxes: DataFrame, offset: int
) -> DataFrame:
    """Number each selected user with the count of messages observed at the time of admission."""
    position_cols = ["city_pos", "seq"]
    return (
        with_place(observed_hits, [], position_cols)
        .join(selected, position_cols)
        .join(boxes.select("city_pos", "city"), "city_pos")
        .select(
            "screen_name",
            (F.col("place") + offset).alias("number"),
            "city_pos",
            "city",
            "seq",
        )
        .withColumn("line", format_roster_line())
    )
