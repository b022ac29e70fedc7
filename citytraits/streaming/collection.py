"""Streaming jobs that build a roster or an archive from messages. Files must arrive in ``seq`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits import limits
from citytraits.execution import create_local_df
from citytraits.operators import collector, messages, roster
from citytraits.plans import steps
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder, Output, stored_by
from citytraits.sources.stored import (
    BatchTable,
    KeyedTable,
    batch_folder,
    list_batch_ids,
)
from citytraits.sources.tables import DataPaths
from citytraits.streaming.landing import build_message_stream
from citytraits.streaming.runner import AVAILABLE_NOW, Pace, Stage, run, upsert_into


def roster_collect_stream(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    quota: int = limits.CITY_QUOTA,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Fill each city's quota in order as messages arrive. This is the streaming version of ``roster_collect``.

    Each micro-batch appends to ``quarantine/messages``, ``admissions`` and the ``roster`` text folder, and saves
    its counters to ``progress`` for the next batch. No users are admitted once the last city's quota is filled.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    admissions = BatchTable(folder / "admissions", collector.ADMISSION_SCHEMA)
    counters = BatchTable(folder / "progress", collector.PROGRESS_SCHEMA)
    geofence = inputs.city_fence()
    boxes_df = inputs.table("city_boxes")
    if output is not None:
        roster.validate_city_names(boxes_df)
    total_quota = quota * boxes_df.count()

    def load_progress_before(batch_id: int) -> collector.CollectorProgress:
        previous_ids = list_batch_ids(counters.folder, before=batch_id)
        if not previous_ids:
            return collector.CollectorProgress()
        return collector.CollectorProgress(
            *batch_folder(counters.folder, previous_ids[-1]).read_table().first()
        )

    def process_batch(batch_id: int, raw_df: DataFrame) -> None:
        matches_df = steps.parse_and_quarantine_messages(
            raw_df, geofence, batch_folder(folder / "quarantine/messages", batch_id)
        )
        progress = load_progress_before(batch_id)
        if progress.admitted >= total_quota:
            return
        with stored_by(matches_df, "city_pos") as partitioned_df:
            existing_df = admissions.read(before=batch_id)
            admitted_df, progress = collector.collect_live(
                partitioned_df, boxes_df, quota, progress, existing_df
            )
        steps.append_to_roster(
            admissions.write(batch_id, admitted_df), folder, batch_id
        )
        counters.write(batch_id, create_local_df(spark, [progress], counters.schema))

    ingest_stages, messages_df = build_message_stream(inputs, folder, pace)
    run(folder, pace, *ingest_stages, Stage("collector", messages_df, process_batch))
    return admissions.read()


def stream_first_seen_users(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Record each public user once, in the city where they are first seen, across all cities with no quota.

    Appends to ``users``. Deduplication keeps one small row per user in the state store.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    users = BatchTable(
        folder / "users",
        "screen_name string, city_pos bigint, city string, seq bigint, received_at timestamp",
    )
    ingest_stages, raw_df = build_message_stream(inputs, folder, pace)
    public_df = messages.filter_public_messages(
        messages.filter_valid_messages(
            messages.parse_messages(raw_df, messages.POINT_COLUMNS)
        )
    )
    # In a stream, current_timestamp() is the micro-batch timestamp, even on replay. The aggregation
    # emits every user updated by a batch; new users are those with a single batch timestamp.
    matches_df = (
        inputs.city_fence("city")
        .hits(public_df)
        .withColumn("batch_time", F.current_timestamp())
    )
    new_users_df = (
        matches_df.groupBy("screen_name")
        .agg(
            F.min(F.struct("seq", "city_pos", "city", "received_at")).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("screen_name", "first.*")
    )
    run(
        folder,
        pace,
        *ingest_stages,
        Stage("first_seen", new_users_df, upsert_into(users), "update"),
    )
    return users.read()


def stream_post_deletions(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a post archive, applying delete events whether they arrive before or after the post.

    In the keyed table ``posts``, a deleted post is a tombstone with no text, and redelivery cannot restore it.
    Files from earlier micro-batches still contain the deleted text until you expire them.
    """
    folder = Folder.for_output(spark, output)
    schema = (
        "id bigint, seq bigint, screen_name string, deleted_seq bigint, text string"
    )
    posts = KeyedTable(folder / "posts", schema, ["id"])
    ingest_stages, raw_df = build_message_stream(Inputs(spark, data), folder, pace)
    run(
        folder,
        pace,
        *ingest_stages,
        Stage("posts", messages.apply_deletions(raw_df), upsert_into(posts), "update"),
    )
    return posts.read()
