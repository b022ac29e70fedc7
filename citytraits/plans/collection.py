"""Jobs that build a roster from stream messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits import limits
from citytraits.execution import materialize, materialize_with_metrics
from citytraits.operators import collector, roster
from citytraits.plans import steps
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder, Output, stored_by
from citytraits.sources.stored import next_batch_id
from citytraits.sources.tables import DataPaths, read_table


def _prepare_roster_folder(
    inputs: Inputs, output: Output, **settings: object
) -> Folder:
    """Return the job's output folder. If ``output`` is set, first check that city names are valid in roster lines."""
    if output is not None:
        roster.validate_city_names(inputs.table("city_boxes"))
    return inputs.output(output, "stream_messages", "city_boxes", **settings)


def roster_collect(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    quota: int = limits.CITY_QUOTA,
) -> DataFrame:
    """Collect ``quota`` new public users per city, processing cities sequentially as a live listener would.

    One bounding box is active at a time and receives only the messages after the previous one met its quota;
    a box that never meets it blocks all later ones. ``number`` counts all messages seen in active boxes.
    Writes ``quarantine/messages``, ``admissions`` and the text folder ``roster``. Users whose
    names are not valid in a roster line go to ``quarantine/roster_users`` instead.
    """
    inputs = Inputs(spark, data)
    folder = _prepare_roster_folder(inputs, output, mode="live", quota=quota)

    def build_admissions() -> DataFrame:
        raw = inputs.spread_table("stream_messages")
        quarantine = folder / "quarantine/messages"
        with stored_by(
            steps.parse_and_quarantine_messages(raw, inputs.city_fence(), quarantine),
            "city_pos",
        ) as hits:
            return collector.collect_live(hits, inputs.table("city_boxes"), quota)[0]

    admissions = (folder / "admissions").stage(build_admissions)
    steps.append_to_roster(admissions, folder, 0)
    return admissions


def roster_replay(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    quota: int = limits.CITY_QUOTA,
) -> DataFrame:
    """Build a roster by searching the full archive for each city, excluding users assigned to an earlier city.

    Writes ``admissions`` and the text folder ``roster``.
    """
    inputs = Inputs(spark, data)
    folder = _prepare_roster_folder(inputs, output, mode="replay", quota=quota)

    def build_admissions() -> DataFrame:
        hits = inputs.city_fence().hits(
            inputs.messages("seq", "screen_name", "protected", "lon", "lat")
        )
        return collector.collect_from_archive(
            materialize(hits.drop("lon", "lat")), inputs.table("city_boxes"), quota
        )

    admissions = (folder / "admissions").stage(build_admissions)
    steps.append_to_roster(admissions, folder, 0)
    return admissions


def roster_append(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Append new public users to an existing roster, with no quota, continuing its numbering.

    The existing roster is the union of ``roster_lines`` and the text folder ``roster`` in the output.
    Only new users are appended to that folder, so reruns are idempotent. Returns all users.
    """
    inputs = Inputs(spark, data)
    folder = _prepare_roster_folder(inputs, output)
    raw_lines = inputs.spread_table("roster_lines")
    roster_folder = folder / "roster"
    if roster_folder.exists():
        raw_lines = raw_lines.union(
            read_table(spark, {"roster_lines": roster_folder.path}, "roster_lines")
        )
    valid_lines = roster.filter_valid_lines(roster.parse_lines(raw_lines))
    parsed_members = roster.members(valid_lines, F.max("number").alias("highest"))
    members, last_number = materialize_with_metrics(
        parsed_members, F.coalesce(F.max("highest"), F.lit(0))
    )

    hits = inputs.city_fence("city").first_hits(
        inputs.messages("seq", "screen_name", "protected", "lon", "lat")
    )
    observations = materialize(hits.select("seq", "screen_name", "protected", "city"))
    new_users = materialize(
        collector.find_new_users(observations, members, last_number)
    )
    users_to_append = new_users
    quarantine = folder / "quarantine/roster_users"
    if quarantine.exists():
        users_to_append = new_users.join(
            quarantine.read_table(), "screen_name", "left_anti"
        )
    if not users_to_append.isEmpty():
        steps.append_to_roster(users_to_append, folder, next_batch_id(roster_folder))
    existing_users = members.drop("highest").withColumn("is_new", F.lit(False))
    return existing_users.unionByName(new_users.withColumn("is_new", F.lit(True)))


def roster_random_sample(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    quota: int = limits.CITY_QUOTA,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample ``quota`` public users per city to avoid bias toward early and frequent posters.

    Each user is a candidate for the first bounding box they posted in. Writes ``sample`` and the text
    folder ``roster``.
    """
    inputs = Inputs(spark, data)
    folder = _prepare_roster_folder(
        inputs, output, mode="sample", quota=quota, seed=seed
    )
    sample = (folder / "sample").stage(
        lambda: collector.sample_users(
            inputs.city_fence().hits(inputs.public_points()), quota, seed
        )
    )
    sample_with_city = sample.join(inputs.table("city_boxes"), "city_pos")
    steps.append_to_roster(sample_with_city, folder, 0)
    return sample.select("screen_name", "city_pos", "n_candidates")


def observation_numbers(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Assign each message in each bounding box the sequence number it would get from a collector with no quota."""
    inputs = Inputs(spark, data)
    hits = inputs.city_fence().hits(inputs.messages("seq", "screen_name", "lon", "lat"))
    observations = materialize(hits.select("city_pos", "seq", "screen_name"))
    return collector.number_observations(
        observations, inputs.table("city_boxes").count()
    )


def roster_growth(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Count new public users per city and hour, with running totals, to show how quickly quotas are reached."""
    inputs = Inputs(spark, data)
    return collector.compute_hourly_growth(
        inputs.city_fence().first_hits(inputs.public_points("seq", "received_at"))
    )
