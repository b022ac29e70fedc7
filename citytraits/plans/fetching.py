"""Jobs that fetch timelines and audit the API calls."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from citytraits import limits
from citytraits.execution import materialize_with_count
from citytraits.functions.http import classify_status_code
from citytraits.operators import calls, progress, remote, responses
from citytraits.plans import steps
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder, Output
from citytraits.sources.services import Clock, TimelineService
from citytraits.sources.stored import BatchTable, next_batch_id
from citytraits.sources.tables import DataPaths


def timeline_fetch_remote(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    service: TimelineService,
    apps: Sequence[str],
    tasks_per_app: int = 4,
    clock: Clock | None = None,
) -> DataFrame:
    """Fetch two pages of statuses for each member still missing them, respecting each app's rate limit.

    An app's rate limit is shared among ``tasks_per_app`` tasks. Before each wave of requests, the job waits a full
    rate limit window without occupying an executor, so the limit holds regardless of the app's earlier usage.
    In real time a wave covers one window; with a simulated ``clock``, it covers as many as run in about a minute.
    Users skipped because of an HTTP 429 or a lost task are retried in a later window. Each wave is written to
    ``calls``, which other jobs can read as ``fetch_log`` or ``timeline_pages``, so an interruption loses at most
    one wave. A rerun skips users who are fully fetched or permanently unavailable. Returns all recorded calls.
    """
    if not apps or len(set(apps)) != len(apps):
        raise ValueError(
            "Name at least one app, and each only once: an app has a single rate limit."
        )
    inputs = Inputs(spark, data)
    clock = clock or Clock()
    call_log = BatchTable(
        Folder.for_output(spark, output) / "calls", remote.CALL_SCHEMA
    )
    scheduler = steps.WaveScheduler(clock)
    prev_n_pending = math.inf
    unfetched = remote.get_unfetched_members(
        inputs.members(), inputs.table("fetch_log"), call_log.read()
    )
    pending, n_pending = materialize_with_count(unfetched)
    while n_pending:
        if n_pending >= prev_n_pending:
            raise RuntimeError(
                "Every task failed before it could land a call; see the executors' logs."
            )
        n_batches = math.ceil(n_pending / remote.USERS_PER_WINDOW)
        active_apps = apps[:n_batches]
        first_batch_id = next_batch_id(call_log.folder)
        assigned = remote.assign_to_apps(pending, len(active_apps), tasks_per_app)
        for batch_id, wave in enumerate(
            scheduler.of(assigned, math.ceil(n_batches / len(active_apps))),
            first_batch_id,
        ):
            call_log.write(
                batch_id,
                remote.fetch_timelines(
                    wave, service, active_apps, tasks_per_app, clock
                ),
            )
        new_calls = call_log.since(first_batch_id)
        prev_n_pending = n_pending
        pending, n_pending = materialize_with_count(
            pending.join(new_calls, "screen_name", "left_anti")
        )
    outcome = classify_status_code("http_code").alias("outcome")
    return call_log.read().select(
        "call_id", "screen_name", "app", "requested_at", "page_no", "http_code", outcome
    )


def fetch_outcomes(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Report the timeline fetch outcome for each member."""
    inputs = Inputs(spark, data)
    return progress.get_fetch_outcomes(
        inputs.members(), inputs.table("fetch_log"), inputs.table("statuses")
    )


def city_funnel(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Count each city's requested, dropped and scored members to show the sample behind its profile."""
    inputs = Inputs(spark, data)
    usable_responses = responses.filter_usable_responses(inputs.screened_responses())
    return progress.compute_funnel(
        inputs.members(),
        inputs.table("fetch_log"),
        inputs.table("statuses"),
        usable_responses,
    )


def rate_limit_audit(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Check every call against its app's rate limit of 300 calls per 15 minutes."""
    return calls.audit_rate_limit(Inputs(spark, data).table("fetch_log"))


def retry_episodes(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Find each user's streaks of consecutive failed calls and report whether a retry resolved them."""
    return calls.find_failure_streaks(Inputs(spark, data).table("fetch_log"))
