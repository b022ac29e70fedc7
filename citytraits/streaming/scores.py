"""Streaming jobs that incrementally update user scores and city profiles. Files may arrive in any order.

Each micro-batch is first reduced to a few rows per user to avoid hot keys. Per-user state is kept in
Spark's state store, so a micro-batch never has to read it back from earlier output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits import limits
from citytraits.execution import prepare_lookup, materialize, repartition_by_size
from citytraits.functions.traits import drop_trait_field
from citytraits.operators import lexicon, responses, timelines
from citytraits.operators.ordering import latest_per_key
from citytraits.plans import steps
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder, Output
from citytraits.sources.stored import BatchTable, KeyedTable, batch_folder
from citytraits.sources.tables import DataPaths
from citytraits.streaming.runner import AVAILABLE_NOW, Pace, Stage, run, upsert_into
from citytraits.streaming.state import EVENT_SCHEMA, to_events, apply_with_user_state

_SCORES_SCHEMA = "array<struct<facet: string, score: double>>"
# Each task holds one sum per status and facet, which uses far more memory than the status text.
_STATUSES_PER_TASK = 50_000


def user_traits_upsert(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each user's latest scores as batches of responses arrive.

    A newer response fully replaces the previous one in the keyed table ``user_traits``.
    Responses are deduplicated across batches, so each counts once in ``n_versions``. Unusable
    responses are written to ``quarantine/responses``.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    response_schema = f"screen_name string, response_id bigint, scored_at timestamp, traits {_SCORES_SCHEMA}"
    staging_table = BatchTable(folder / "usable_answers", response_schema)
    traits_table = KeyedTable(
        folder / "user_traits", f"{response_schema}, n_versions bigint", ["screen_name"]
    )

    def stage_usable_responses(batch_id: int, batch_df: DataFrame) -> None:
        quarantine_folder = batch_folder(folder / "quarantine/responses", batch_id)
        usable_df = steps.quarantine_unusable_responses(
            responses.parse_responses(batch_df), quarantine_folder
        ).distinct()
        staging_table.write(
            batch_id,
            usable_df.withColumn("traits", F.sort_array(drop_trait_field("facets"))),
        )

    deduplicated_stream = staging_table.read_stream().dropDuplicates(["response_id"])
    latest_stream = latest_per_key(
        deduplicated_stream,
        ["screen_name"],
        responses.RESPONSE_ORDER,
        F.count("*").alias("n_versions"),
    )
    raw_stream = inputs.spread_stream("profile_responses", pace.files_per_batch)
    run(
        folder,
        pace,
        Stage("loads", raw_stream, stage_usable_responses),
        Stage("user_traits", latest_stream, upsert_into(traits_table), "update"),
    )
    return traits_table.read()


def stream_city_means(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each city's mean facet scores from its members' latest responses.

    The state holds each member's latest response. A newer response retracts the old scores and adds its own.
    These deltas are applied to the previous snapshot of ``city_means`` to produce the next one.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    staging_table = BatchTable(folder / "member_answers", EVENT_SCHEMA)
    means_table = BatchTable(
        folder / "city_means",
        "city string, facet string, n bigint, total double, mean double",
    )
    members_df = materialize(inputs.members())

    def stage_member_responses(batch_id: int, batch_df: DataFrame) -> None:
        latest_df = responses.get_latest_responses(
            responses.parse_responses(batch_df),
            drop_trait_field("facets").alias("facets"),
        )
        sort_key = F.array(F.unix_micros("scored_at"), "response_id").alias("order")
        staging_table.write(
            batch_id,
            to_events(
                members_df.join(prepare_lookup(latest_df), "screen_name"),
                sort_key,
                "city",
                "facets",
            ),
        )

    def update_means(batch_id: int, deltas_df: DataFrame) -> None:
        combined_df = materialize(deltas_df).unionByName(
            means_table.last_batch(before=batch_id), allowMissingColumns=True
        )
        totals_df = combined_df.groupBy("city", "facet").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        means_table.write(
            batch_id,
            totals_df.filter("n > 0").withColumn("mean", F.col("total") / F.col("n")),
        )

    raw_stream = inputs.spread_stream("profile_responses", pace.files_per_batch)
    deltas_stream = apply_with_user_state(
        staging_table.read_stream(),
        _update_latest_response,
        "city string, facet string, n bigint, total double",
    )
    run(
        folder,
        pace,
        Stage("member_answers", raw_stream, stage_member_responses),
        Stage("city_means", deltas_stream, update_means),
    )
    return means_table.last_batch()


def stream_lexicon_scores(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    newest: int = limits.MAX_STATUSES_PER_USER,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each author's lexicon scores over a rolling window of their latest statuses.

    The state holds the per-facet weights of each status in the window, so a new status can evict the oldest
    without storing or rereading any text. Changed users are upserted into ``lexicon_scores``.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    lexicon_df = inputs.table("trait_lexicon")
    score_schema = "facet string, n_statuses bigint, oldest_id bigint, score double"
    staging_table = BatchTable(folder / "status_weights", EVENT_SCHEMA)
    scores_table = KeyedTable(
        folder / "lexicon_scores",
        f"screen_name string, {score_schema}",
        ["screen_name", "facet"],
    )

    def stage_status_weights(batch_id: int, statuses_df: DataFrame) -> None:
        latest_df = timelines.get_latest_statuses(statuses_df, "text", limit=newest)
        repartitioned_df = repartition_by_size(
            latest_df, statuses_df.count(), _STATUSES_PER_TASK, "screen_name"
        )
        weight_sums_df = lexicon.sum_term_weights(
            repartitioned_df, lexicon_df, ["screen_name", "id"]
        )
        weights_by_facet = F.map_from_entries(
            F.collect_list(F.struct("facet", "weight"))
        ).alias("weights")
        per_status_df = weight_sums_df.groupBy("screen_name", "id", "n_tokens").agg(
            weights_by_facet
        )
        per_user_df = per_status_df.groupBy("screen_name").agg(
            F.collect_list(F.struct("id", "n_tokens", "weights")).alias("new")
        )
        staging_table.write(batch_id, to_events(per_user_df, "new"))

    raw_stream = inputs.stream("statuses", pace.files_per_batch)
    updates_stream = apply_with_user_state(
        staging_table.read_stream(),
        partial(_update_rolling_statuses, limit=newest),
        score_schema,
    )
    run(
        folder,
        pace,
        Stage("status_weights", raw_stream, stage_status_weights),
        Stage("lexicon_scores", updates_stream, upsert_into(scores_table)),
    )
    return scores_table.read().filter(F.col("score").isNotNull())


def _update_latest_response(
    old: dict | None, answers: list[dict]
) -> tuple[dict, list[dict]]:
    latest = max(filter(None, [old, *answers]), key=lambda response: response["order"])
    signed_responses = (
        [] if latest is old else [(1, latest), *([(-1, old)] if old else [])]
    )
    return latest, [
        {
            "city": response["city"],
            "facet": facet["facet"],
            "n": sign,
            "total": sign * float(facet["score"]),
        }
        for sign, response in signed_responses
        for facet in response["facets"]
    ]


def _update_rolling_statuses(
    counted: list[dict] | None, loads: list[dict], limit: int
) -> tuple[list[dict], list[dict]]:
    """Keep the latest ``limit`` statuses and emit scores if they changed. Scores are null if there are no tokens."""
    statuses_by_id = {
        status["id"]: status
        for statuses in [*(event["new"] for event in loads), counted or []]
        for status in statuses
    }
    latest_statuses = [
        statuses_by_id[status_id] for status_id in sorted(statuses_by_id)[-limit:]
    ]
    n_tokens = sum(status["n_tokens"] for status in latest_statuses)
    return latest_statuses, [
        {
            "facet": facet,
            "n_statuses": len(latest_statuses),
            "oldest_id": latest_statuses[0]["id"],
            "score": (
                sum(
                    float(status["weights"].get(facet, 0)) for status in latest_statuses
                )
                / n_tokens
                if n_tokens
                else None
            ),
        }
        for facet in (
            latest_statuses[-1]["weights"] if latest_statuses != counted else ()
        )
    ]
