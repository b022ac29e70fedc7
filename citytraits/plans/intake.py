"""Jobs that ingest raw stream messages into tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits.operators import messages
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder, Output
from citytraits.sources.tables import DataPaths
from citytraits.streaming.landing import LineLandingZone
from citytraits.streaming.runner import AVAILABLE_NOW, Pace, run

log = logging.getLogger(__name__)


def raw_lines_ingest(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest raw JSON Lines capture files for the collector, assigning each line a sequence number.

    The files are passed as ``stream_messages`` and numbered in filename order. Valid lines are written
    to ``messages``, which other jobs can read as ``stream_messages``, in batch or as a stream; invalid lines
    are written unchanged to ``quarantine/lines``. A rerun ingests only new files and continues the sequence.
    Returns every line ingested so far with its validation result.
    """
    folder = Folder.for_output(spark, output)
    landing_zone = LineLandingZone(folder)
    run(folder, pace, landing_zone.stage(data, pace))
    return landing_zone.verdicts()


def messages_parsed(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Parse the valid stream messages into a typed table and flag redeliveries.

    Writes ``messages``, which other jobs can read as ``parsed_messages`` instead of parsing again.
    """
    inputs = Inputs(spark, data)
    valid = inputs.messages("seq", "received_at", *messages.MESSAGE_FIELDS)
    return (inputs.output(output, "stream_messages") / "messages").stage(
        lambda: messages.flag_redeliveries(valid)
    )


def messages_quarantined(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Quarantine every invalid stream message, unchanged, with its rejection reason.

    Writes ``quarantine/messages`` and the count per reason to ``quarantine/message_counts``.
    """
    inputs = Inputs(spark, data)
    quarantine = inputs.output(output, "stream_messages") / "quarantine"
    invalid = (quarantine / "messages").write_table(
        messages.filter_invalid_messages(inputs.screened_messages())
    )
    counts = (quarantine / "message_counts").write_table(
        invalid.groupBy("reason").count()
    )
    if log.isEnabledFor(logging.INFO):
        log.info("Quarantined messages: %s", dict(counts.collect()))
    return invalid


def geofence_hits(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Match each post to every city bounding box that contains it; ``is_first`` flags the first matching box."""
    inputs = Inputs(spark, data)
    posts_with_boxes = inputs.city_fence("city").with_boxes(
        inputs.posts("seq", "screen_name", "protected", "lon", "lat")
    )
    return posts_with_boxes.select(
        "*", F.posexplode("boxes").alias("place", "box")
    ).select(
        "seq",
        "box.*",
        "screen_name",
        "protected",
        "lon",
        "lat",
        (F.col("place") == 0).alias("is_first"),
    )


def public_users(spark: SparkSession, data: DataPaths) -> DataFrame:
    """List the users who have posted publicly, with their activity and current privacy flag."""
    return messages.summarize_public_user_activity(
        Inputs(spark, data).posts("seq", "screen_name", "protected")
    )


def account_history(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Build each account's screen name and privacy flag history, to find double-counted users and stale names."""
    posts = Inputs(spark, data).posts("user_id", "seq", "screen_name", "protected")
    return messages.account_spells(posts.filter(F.col("user_id").isNotNull()))
