"""Jobs that score users with the lexicon, a custom scorer or an external service."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits.execution import materialize_with_metrics, estimate_size_bytes
from citytraits.functions.http import classify_status_code, is_success
from citytraits.operators import lexicon, remote, responses, scoring, timelines
from citytraits.plans import scoring_steps
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder, Output
from citytraits.sources.journal import Journal
from citytraits.sources.services import Clock, ScoringService
from citytraits.sources.stored import BatchTable, next_batch_id
from citytraits.sources.tables import DataPaths

_SCORE_SCHEMA = "screen_name string, facet string, city string, n_statuses bigint, n_tokens bigint, score double, outcome string"


def user_scoring(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Score each member once with the lexicon, using their latest 400 statuses.

    Each run appends previously unscored members to ``scores``; a member with no tokens gets a single row
    with the outcome ``empty``. Returns all stored scores.
    """
    inputs = Inputs(spark, data)
    scores_table = BatchTable(
        Folder.for_output(spark, output) / "scores", _SCORE_SCHEMA
    )
    unscored_members = inputs.members().join(
        scores_table.read(), "screen_name", "left_anti"
    )
    pending_members, size_bytes = materialize_with_metrics(
        unscored_members, estimate_size_bytes()
    )
    latest_statuses = timelines.get_latest_statuses_for_users(
        pending_members, size_bytes, inputs.table("statuses"), "text"
    )
    scored_members = pending_members.join(
        lexicon.scores(latest_statuses, inputs.table("trait_lexicon")),
        "screen_name",
        "left",
    )
    outcome = F.when(F.col("facet").isNull(), "empty").otherwise("ok")
    scores_table.write(
        next_batch_id(scores_table.folder),
        scored_members.withColumn("outcome", outcome),
    )
    return scores_table.read().filter(F.col("outcome") == "ok").drop("outcome")


def custom_scorer_run(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    scorer: scoring.Scorer = scoring.dry_run_scorer,
    users_per_chunk: int = scoring.USERS_PER_CHUNK,
) -> DataFrame:
    """Score each member with a custom function that maps a JSON document to a JSON profile.

    The keyed table ``results`` stores each user's response, outcome and error. Tasks save their responses
    to ``journal`` after each chunk, so even after an interruption the scorer is called only for users
    with no saved response or whose last attempt failed.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    return scoring_steps.score_members(
        inputs, inputs.members(), folder, scorer, users_per_chunk
    ).drop("body", "error")


def personality_scoring_remote(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    service: ScoringService,
    users_per_chunk: int = 10,
    senders: int = 32,
    resend_failed: bool = False,
    clock: Clock | None = None,
) -> DataFrame:
    """Send each member's document to an external scoring service at most once.

    Responses are written to ``answers``, which other jobs can read as ``profile_responses``. Each of
    the ``senders`` validates its setup, then records each chunk of users in ``journal`` before sending it.
    After a shutdown or executor loss, only in-flight users can be marked ``interrupted``; users not yet
    attempted are still sent. Interrupted and other failed requests are retried only with ``resend_failed``.
    Returns all stored responses without their bodies.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    clock = clock or Clock()
    responses_table = BatchTable(folder / "answers", remote.RESPONSE_SCHEMA)
    journal = Journal(
        folder / "journal/answers",
        remote.SEND_SCHEMA,
        responses_table,
        remote.as_responses,
    )
    journal.land()

    completed = (
        responses_table.read().filter(is_success())
        if resend_failed
        else responses_table.read()
    )
    journal.call_each(
        scoring_steps.build_pending_requests(
            inputs, inputs.members(), completed
        ).repartition(senders, "screen_name"),
        partial(remote.send, service, clock),
        users_per_chunk,
        in_doubt=partial(remote.interrupted, clock),
        check=getattr(service, "check", None),
    )

    outcome = F.when(F.col("interrupted"), "interrupted").otherwise(
        classify_status_code("http_code")
    )
    return responses_table.read().select(
        "response_id", "screen_name", "scored_at", "http_code", outcome.alias("outcome")
    )


def lexicon_coverage(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Compute lexicon coverage of the scored text per city and language."""
    inputs = Inputs(spark, data)
    return lexicon.compute_coverage(
        inputs.member_statuses("lang", "text"), inputs.table("trait_lexicon")
    )


def lexicon_term_drivers(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Compute each term's contribution to each city's mean lexicon scores."""
    inputs = Inputs(spark, data)
    return lexicon.compute_term_contributions(
        inputs.member_statuses("text"), inputs.table("trait_lexicon")
    )


def lexicon_service_agreement(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Measure per-facet agreement between the lexicon and the external service."""
    inputs = Inputs(spark, data)
    lexicon_scores = lexicon.scores(
        timelines.get_latest_statuses(inputs.table("statuses"), "text"),
        inputs.table("trait_lexicon"),
    )
    return lexicon.compute_scorer_agreement(
        lexicon_scores,
        responses.explode_facet_scores(
            inputs.current_responses("facets"), "screen_name"
        ),
    )


def trait_marker_terms(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Find terms in the full vocabulary that correlate with each key facet, and flag those missing from the lexicon."""
    inputs = Inputs(spark, data)
    latest_responses, size_bytes = materialize_with_metrics(
        inputs.current_responses("facets"), estimate_size_bytes()
    )
    latest_statuses = timelines.get_latest_statuses_for_users(
        latest_responses.select("screen_name"),
        size_bytes,
        inputs.table("statuses"),
        "text",
    )
    return lexicon.compute_term_correlations(
        latest_statuses,
        responses.explode_facet_scores(latest_responses, "screen_name"),
        inputs.table("trait_lexicon"),
    )
