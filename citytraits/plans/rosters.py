"""Jobs that load, validate and maintain a roster, and split it into batches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits import limits
from citytraits.execution import materialize
from citytraits.operators import progress, responses, roster
from citytraits.plans import steps
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder, Output
from citytraits.sources.members import MemberTable
from citytraits.sources.stored import BatchTable, batch_folder, next_batch_id
from citytraits.sources.tables import DataPaths

log = logging.getLogger(__name__)


def roster_members(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Load roster text into a table with one row per user, stored by city.

    Deduplicates users, keeping the first line ordered by number and city. Writes ``quarantine/roster_lines``
    and the first version of ``members``, which other jobs can read instead of the roster text and
    ``MemberTable`` can read for a single city. Returns the current version, which excludes users
    removed by later privacy sweeps.
    """
    inputs = Inputs(spark, data)
    return steps.get_or_create_member_table(
        inputs, inputs.output(output, "roster_lines")
    ).read()


def roster_rejects(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Report each malformed roster line with its rejection reason.

    Writes ``quarantine/roster_lines``.
    """
    inputs = Inputs(spark, data)
    return steps.quarantine_roster_lines(inputs, inputs.output(output, "roster_lines"))


def roster_conflicts(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Find users duplicated by collector restarts, especially those listed under different cities."""
    return roster.find_conflicts(
        roster.filter_valid_lines(Inputs(spark, data).screened_lines())
    )


def roster_privacy_sweep(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Remove members from the stored roster whose accounts are now protected or no longer exist.

    The stored roster is the latest version of ``members`` in the output, falling back to ``roster_lines``.
    If there are members to remove, writes ``removals`` and a new version of ``members``.
    Older versions are no longer read by any job, but their files remain until you expire them.
    Returns the retention decision for every member in ``roster_lines``.
    """
    inputs = Inputs(spark, data)
    folder = inputs.output(output, "roster_lines")
    posts = inputs.posts("seq", "screen_name", "protected")
    decisions = materialize(
        progress.with_retention_decision(
            inputs.listed_members(), posts, inputs.table("fetch_log")
        )
    )
    users_to_remove = decisions.filter(F.col("verdict") != "keep").select(
        "screen_name", "verdict"
    )

    member_table = MemberTable(folder / "members")
    version = member_table.next_version()
    current_members = member_table.read() if version else decisions.drop("verdict")
    removals = current_members.join(users_to_remove, "screen_name")
    if version == 0 or not removals.isEmpty():
        removals = batch_folder(folder / "removals", version).write_table(removals)
        member_table.write(
            version, current_members.join(removals, "screen_name", "left_anti")
        )
        if version:
            log.warning(
                "The versions before %s still hold removed users; expire them.",
                member_table.present().path,
            )
    return decisions.select("screen_name", "city", "verdict")


def user_batches(
    spark: SparkSession,
    data: DataPaths,
    *,
    batch_size: int = limits.BATCH_SIZE,
    batches: int = limits.BATCHES_PER_RUN,
) -> DataFrame:
    """Split each city's roster into batches and flag those processed in one run as ``selected``."""
    batched_members = roster.assign_batches(
        Inputs(spark, data).members().select("screen_name", "city", "number"),
        batch_size,
    )
    return batched_members.withColumn("selected", F.col("batch") < batches)


def request_schedule(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    batch_size: int = limits.BATCH_SIZE,
    batches: int = limits.BATCHES_PER_RUN,
) -> DataFrame:
    """Build a fetch schedule that assigns users to rate-limit windows, with each window's start time.

    Writes ``schedule``.
    """
    if batch_size * limits.PAGES_PER_USER > limits.RATE_LIMIT:
        raise ValueError(
            f"A batch of {batch_size} users needs more than the {limits.RATE_LIMIT} calls of a window."
        )
    inputs = Inputs(spark, data)
    schedule = roster.schedule_batches(
        inputs.members(), inputs.table("city_boxes"), batch_size, batches
    )
    folder = inputs.output(
        output, "roster_lines", "city_boxes", batch_size=batch_size, batches=batches
    )
    return (folder / "schedule").write_table(schedule)


def scoring_resume(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    batch_size: int = limits.BATCH_SIZE,
) -> DataFrame:
    """Exclude finished members and rebatch the rest so that an interrupted run can resume.

    A member is finished once scored or not found. Each run appends these users to ``finished``, which
    survives log rotation, and writes a new version of ``work_list``.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    finished_table = BatchTable(
        folder / "finished", "screen_name string, city string, reason string"
    )
    pending_members = inputs.members().join(
        finished_table.read(), "screen_name", "left_anti"
    )
    usable_responses = responses.filter_usable_responses(inputs.screened_responses())
    member_progress = materialize(
        progress.with_completion_status(
            pending_members, inputs.table("fetch_log"), usable_responses
        )
    )
    finished_table.write(
        next_batch_id(finished_table.folder), member_progress.filter("finished")
    )

    remaining_members = member_progress.filter("not finished").select(
        "screen_name", "city", "number", "reason"
    )
    work_list = roster.assign_batches(
        remaining_members, batch_size
    ).sortWithinPartitions("city", "place")
    return batch_folder(
        folder / "work_list", next_batch_id(folder / "work_list")
    ).write_table(work_list)
