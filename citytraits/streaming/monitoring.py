"""Streaming jobs that monitor the message feed and API calls."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits import limits
from citytraits.execution import join_lookup, materialize
from citytraits.functions import utc
from citytraits.operators import calls, messages
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder, Output
from citytraits.sources.stored import (
    BatchTable,
    KeyedTable,
    batch_folder,
    compute_covering_ranges,
    build_range_filter,
)
from citytraits.sources.tables import DataPaths
from citytraits.streaming.landing import build_message_stream
from citytraits.streaming.runner import AVAILABLE_NOW, Pace, Stage, run, upsert_into

log = logging.getLogger(__name__)

_HEALTH_COUNTS = (
    "n_messages",
    "n_blank",
    "n_corrupt",
    "n_valid",
    "n_other",
    "n_protected",
)
_ACTIVITY_WINDOW_SECONDS = 900
_RATE_SLIDE_SECONDS = 300


def stream_message_health(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count valid, protected, blank, corrupt and other messages per hour.

    Each micro-batch appends invalid messages to ``quarantine/messages`` and writes its hourly counts to
    ``batch_counts``. The counts are additive, so the query is stateless and never drops late data.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    counts_schema = ", ".join(f"{name} bigint" for name in _HEALTH_COUNTS)
    counts_table = BatchTable(
        folder / "batch_counts", f"hour_start timestamp, {counts_schema}"
    )
    sum_exprs = [F.sum(name).alias(name) for name in _HEALTH_COUNTS]

    def write_health_counts(batch_id: int, batch_df: DataFrame) -> None:
        parsed_df = materialize(messages.parse_messages(batch_df, fields=()))
        batch_folder(folder / "quarantine/messages", batch_id).write_table(
            messages.filter_invalid_messages(parsed_df)
        )
        hourly_df = counts_table.write(
            batch_id, messages.compute_hourly_health(parsed_df)
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "Messages of batch %d: %s",
                batch_id,
                hourly_df.agg(*sum_exprs).first().asDict(),
            )

    ingest_stages, message_stream = build_message_stream(inputs, folder, pace)
    run(
        folder,
        pace,
        *ingest_stages,
        Stage("health", message_stream, write_health_counts),
    )
    return counts_table.read().groupBy("hour_start").agg(*sum_exprs)


def stream_city_activity(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    tolerance_seconds: int = utc.HOUR_SECONDS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count distinct posts and public users per city in 15-minute event-time windows.

    A message is counted if it has an id and was posted within ``tolerance_seconds`` of its arrival; other
    valid messages are written to ``untimely``. Files must land in arrival order, so that the tolerance bounds
    lateness and the watermark can evict old window state without dropping posts.
    Each micro-batch is parsed once and staged in ``sightings``, whose counts are upserted into ``activity``.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    geofence = inputs.city_fence()
    staging_table = BatchTable(
        folder / "sightings",
        "city_pos bigint, window_start timestamp, post bigint, user string",
    )
    activity_table = KeyedTable(
        folder / "activity",
        "city_pos bigint, window_start timestamp, n_posts bigint, n_public_users bigint",
        ["city_pos", "window_start"],
    )

    def stage_activity(batch_id: int, batch_df: DataFrame) -> None:
        valid_df = materialize(
            messages.filter_valid_messages(messages.parse_messages(batch_df))
        )
        within_tolerance = messages.is_within_time_tolerance(tolerance_seconds)
        batch_folder(folder / "untimely", batch_id).write_table(
            valid_df.filter(~within_tolerance)
        )
        staging_table.write(
            batch_id,
            messages.get_distinct_activity(
                geofence.hits(valid_df.filter(within_tolerance)),
                _ACTIVITY_WINDOW_SECONDS,
            ),
        )

    counts_stream = (
        staging_table.read_stream()
        .withWatermark(
            "window_start",
            f"{2 * tolerance_seconds + _ACTIVITY_WINDOW_SECONDS} seconds",
        )
        .dropDuplicates()
        .groupBy("city_pos", "window_start")
        .agg(F.count("post").alias("n_posts"), F.count("user").alias("n_public_users"))
    )
    ingest_stages, message_stream = build_message_stream(inputs, folder, pace)
    stages = Stage("timely", message_stream, stage_activity), Stage(
        "activity", counts_stream, upsert_into(activity_table), "update"
    )
    run(folder, pace, *ingest_stages, *stages)
    return activity_table.read()


def stream_rate_windows(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count API calls per app in sliding 15-minute windows and flag windows that exceed the rate limit.

    Results are upserted into ``rate_windows``. Late and duplicate calls are counted exactly once, so the
    state retains every call id. Streaming deduplication would shuffle all duplicates of a call to one task,
    so each micro-batch is first deduplicated into ``calls``.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    windows_table = KeyedTable(
        folder / "rate_windows",
        "app string, window_start timestamp, n_calls bigint, n_rate_limited bigint, n_timeouts bigint, alert boolean",
        ["app", "window_start"],
    )
    staging_table = BatchTable(
        folder / "calls",
        "call_id bigint, app string, requested_at timestamp, http_code int",
    )

    def stage_distinct_calls(batch_id: int, batch_df: DataFrame) -> None:
        staging_table.write(
            batch_id, batch_df.select(*staging_table.columns).distinct()
        )

    raw_stream = inputs.stream("fetch_log", pace.files_per_batch)
    staged_stream = staging_table.read_stream()
    counts_stream = calls.count_calls_per_window(
        staged_stream.dropDuplicates(["call_id", "requested_at"]), _RATE_SLIDE_SECONDS
    )
    run(
        folder,
        pace,
        Stage("calls", raw_stream, stage_distinct_calls),
        Stage("rate_windows", counts_stream, upsert_into(windows_table), "update"),
    )
    return windows_table.read()


def stream_fetch_to_score(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    patience_seconds: int = limits.RATE_WINDOW_SECONDS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match each completed fetch to the user's next scoring response to detect slow or missing responses.

    A fetch is upserted into ``matches`` immediately and updated if an earlier response arrives, however
    late. A stream-stream join supports neither, and would pair every fetch with every response for a
    high-volume user. Instead, each micro-batch rematches the fetches it can affect. The ``second`` column holds
    the event time in epoch seconds, so Parquet predicate pushdown can skip stored rows far from the batch's time ranges.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    responses_table = BatchTable(
        folder / "answers",
        "response_id bigint, screen_name string, scored_at timestamp, http_code int, second bigint",
    )
    matches_table = KeyedTable(
        folder / "matches",
        "call_id bigint, screen_name string, requested_at timestamp, response_id bigint, scored_at timestamp,"
        " score_code int, second bigint",
        ["screen_name", "second", "call_id"],
    )
    fetch_stream = calls.get_completed_fetches(
        inputs.stream("fetch_log", pace.files_per_batch)
    )
    response_stream = inputs.stream("profile_responses", pace.files_per_batch).drop(
        "body"
    )

    def update_matches(batch_id: int, events_df: DataFrame) -> None:
        epoch_seconds = F.unix_seconds(F.coalesce("requested_at", "scored_at"))
        events_df = materialize(
            events_df.distinct()
            .withColumn("second", epoch_seconds)
            .sortWithinPartitions("second")
        )
        time_ranges = compute_covering_ranges(events_df, "second")

        def filter_by_time_and_user(
            stored_df: DataFrame, users_df: DataFrame, margin_seconds: int
        ) -> DataFrame:
            in_range_df = stored_df.filter(
                build_range_filter("second", time_ranges, margin_seconds)
            )
            return join_lookup(
                in_range_df,
                users_df.select("screen_name").distinct(),
                "screen_name",
                "left_semi",
            )

        new_responses_df = responses_table.write(
            batch_id, events_df.filter(F.col("response_id").isNotNull())
        )
        new_fetches_df = events_df.filter(F.col("call_id").isNotNull()).select(
            *fetch_stream.columns
        )
        affected_fetches_df = filter_by_time_and_user(
            matches_table.read(batch_id), new_responses_df, patience_seconds
        ).select(*fetch_stream.columns)
        responses_df = new_responses_df.unionByName(
            filter_by_time_and_user(
                responses_table.read(batch_id), events_df, 2 * patience_seconds
            )
        ).drop("second")
        matched_df = calls.match_fetches_to_responses(
            new_fetches_df.unionByName(affected_fetches_df),
            responses_df,
            patience_seconds,
        )
        updates_df = matched_df.withColumn("second", F.unix_seconds("requested_at"))
        matches_table.write(batch_id, updates_df.sortWithinPartitions("second"))

    run(
        folder,
        pace,
        Stage(
            "matches",
            fetch_stream.unionByName(response_stream, allowMissingColumns=True),
            update_matches,
        ),
    )
    return matches_table.read().drop("second")
