"""Shared steps for jobs that use a custom scorer or an external scoring service."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytraits.execution import materialize_with_metrics, estimate_size_bytes
from citytraits.operators import scoring, timelines
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder
from citytraits.sources.journal import Journal
from citytraits.sources.stored import KeyedTable


def build_pending_requests(
    inputs: Inputs, members: DataFrame, settled: DataFrame
) -> DataFrame:
    """Build the JSON ``document`` for each member who has statuses and is not in ``settled``."""
    pending_members, size_bytes = materialize_with_metrics(
        members.join(settled, "screen_name", "left_anti"), estimate_size_bytes()
    )
    latest_statuses = timelines.get_latest_statuses_for_users(
        pending_members, size_bytes, inputs.table("statuses"), *timelines.ITEM_COLUMNS
    )
    return (
        timelines.build_documents(latest_statuses, "city")
        .withColumn("document", timelines.document_json())
        .drop("content_items")
    )


def score_members(
    inputs: Inputs,
    members: DataFrame,
    folder: Folder,
    scorer: scoring.Scorer,
    users_per_chunk: int,
) -> DataFrame:
    """Call ``scorer`` for members with no successful response in the folder's ``results``, and return that table."""
    results_table = KeyedTable(
        folder / "results", scoring.RESULT_SCHEMA, ["screen_name"]
    )
    journal = Journal(
        folder / "journal/results",
        scoring.ATTEMPT_SCHEMA,
        results_table,
        scoring.results_of,
    )
    journal.land()
    requests = build_pending_requests(
        inputs, members, settled=results_table.read().filter(F.col("outcome") == "ok")
    )
    journal.call_each(requests, partial(scoring.attempt, scorer), users_per_chunk)
    return results_table.read()
