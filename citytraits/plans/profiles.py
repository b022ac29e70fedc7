"""Jobs that aggregate user scores into city profiles."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits import limits
from citytraits.execution import (
    materialize,
    materialize_with_metrics,
    estimate_size_bytes,
)
from citytraits.functions.traits import trait_scores
from citytraits.operators import (
    lexicon,
    profiles,
    progress,
    reliability,
    responses,
    roster,
    scoring,
    sketches,
    timelines,
    writing,
)
from citytraits.operators.ordering import first_per_key
from citytraits.plans import collection, scoring_steps, steps
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder, Output
from citytraits.sources.members import MemberTable
from citytraits.sources.tables import DataPaths, has_explicit_path, table_path

log = logging.getLogger(__name__)


def _require_unwritten_report(folder: Folder) -> Folder:
    report_folder = folder / "profiles"
    if report_folder.exists():
        raise FileExistsError(
            f"{report_folder.path} exists; a report is never overwritten."
        )
    return report_folder


def city_profile_report(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    batch_size: int = limits.BATCH_SIZE,
    batches: int = limits.BATCHES_PER_RUN,
    quota: int = limits.CITY_QUOTA,
) -> DataFrame:
    """Report the mean key facet scores for each city's first batches of roster members (six by default).

    A selected member is included if their latest fetch succeeded and they have scores; excluded members
    are not replaced. ``mean`` divides by the number of included members and ``fixed_mean`` by the quota.
    Writes ``profiles`` (a single text file with one line per city, which must not already exist),
    ``left_out`` (exclusion counts by cause) and the quarantine tables.
    """
    inputs = Inputs(spark, data)
    settings = {"batch_size": batch_size, "batches": batches}
    folder = inputs.output(
        output, "roster_lines", "fetch_log", "profile_responses", **settings
    )
    report_folder = _require_unwritten_report(folder)
    log.info(
        "City report started at %s",
        datetime.datetime.now(datetime.UTC).isoformat(timespec="seconds"),
    )

    if not has_explicit_path(data, "members"):
        steps.quarantine_roster_lines(inputs, folder)
    usable_responses = steps.quarantine_unusable_responses(
        inputs.screened_responses(), folder / "quarantine/responses"
    )
    selected_members = roster.take_first_batches(inputs.members(), batch_size, batches)
    latest_responses = responses.get_latest_responses(usable_responses, "facets")
    users = materialize(
        progress.get_report_contributions(
            selected_members, inputs.table("fetch_log"), latest_responses
        )
    )
    exclusion_counts = (
        users.filter(F.col("left_out").isNotNull())
        .groupBy("city", F.col("left_out").alias("cause"))
        .count()
    )
    (folder / "left_out").write_table(exclusion_counts)
    means = materialize(
        profiles.compute_run_means(
            users, responses.explode_facet_scores(users, "city"), quota, "city"
        )
    )
    report_folder.write_lines(profiles.to_report_lines(means, "city"))

    log.info(
        "City report ended at %s",
        datetime.datetime.now(datetime.UTC).isoformat(timespec="seconds"),
    )
    return means


def messages_to_city_profiles(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    quota: int = limits.CITY_QUOTA,
    users_per_city: int = limits.BATCH_SIZE * limits.BATCHES_PER_RUN,
) -> DataFrame:
    """Run the end-to-end pipeline from raw messages to a roster, lexicon scores and city profiles.

    Writes the outputs of ``roster_collect``, then ``user_scores``, ``city_means`` and the single-file report
    ``profiles``. Completed stages are reused on restart.
    """
    inputs = Inputs(spark, data)
    admissions = collection.roster_collect(spark, data, output, quota=quota)
    folder = inputs.output(
        output,
        "statuses",
        "trait_lexicon",
        report="lexicon",
        users_per_city=users_per_city,
    )
    earliest_admissions = first_per_key(
        admissions, ["city_pos"], ["seq"], users_per_city
    )
    selected_members, size_bytes = materialize_with_metrics(
        earliest_admissions.select("screen_name", "city_pos", "city"),
        estimate_size_bytes(),
    )

    def compute_scores() -> DataFrame:
        latest_statuses = timelines.get_latest_statuses_for_users(
            selected_members, size_bytes, inputs.table("statuses"), "text"
        )
        return lexicon.scores(
            latest_statuses, inputs.table("trait_lexicon"), "city_pos", "city"
        )

    scores = (folder / "user_scores").stage(compute_scores)
    means = (folder / "city_means").write_table(
        profiles.compute_run_means(selected_members, scores, quota, "city_pos", "city")
    )
    (folder / "profiles").write_lines(
        profiles.to_report_lines(means, "city_pos", "city")
    )
    return means.select(
        "city_pos", "facet", "city", "n_selected", "n", "mean", "fixed_mean"
    )


def scorer_to_city_profiles(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    cities: Sequence[str] = (),
    scorer: scoring.Scorer = scoring.dry_run_scorer,
    users_per_chunk: int = scoring.USERS_PER_CHUNK,
) -> DataFrame:
    """Run the main job for selected cities: score their members with a custom scorer and write one profile file.

    Reads only ``cities`` (by default, those in the gazetteer) from the member table, which is the ``members``
    input if given and is otherwise created in the output folder. ``mean`` covers all scored members, and
    ``fixed_mean`` divides the total score of a city's first six batches by the quota. Responses are saved to
    ``results`` as in ``custom_scorer_run``, so a restart scores only the remaining members. ``profiles``
    must not already exist.
    """
    inputs = Inputs(spark, data)
    folder = inputs.output(output, "roster_lines")
    report_folder = _require_unwritten_report(folder)
    if has_explicit_path(data, "members"):
        member_table = MemberTable(Folder(spark, table_path(data, "members")))
    else:
        member_table = steps.get_or_create_member_table(inputs, folder)
    selected_cities = set(
        cities
        or (row.city for row in inputs.table("city_boxes").select("city").collect())
    )
    members = member_table.read(*selected_cities).filter(F.lit(bool(selected_cities)))
    results = scoring_steps.score_members(
        inputs, members, folder, scorer, users_per_chunk
    )
    users = members.join(
        results.select("screen_name", "outcome", "traits"), "screen_name", "left"
    )
    means = materialize(
        profiles.compute_scorer_means(
            users, roster.take_first_batches(members), limits.CITY_QUOTA
        )
    )
    report_folder.write_lines(profiles.to_report_lines(means, "city"))
    return means


def city_trait_means(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Compute the mean, spread and range of each key facet per city over the full roster.

    Writes ``city_means`` and ``city_profiles``, which has one facet-to-mean map per city.
    """
    inputs = Inputs(spark, data)
    folder = inputs.output(
        output, "roster_lines", "profile_responses", report="service"
    )
    means = (folder / "city_means").write_table(
        profiles.summarize(inputs.member_scores(), "city")
    )
    (folder / "city_profiles").write_table(profiles.to_trait_maps(means, "city"))
    return means


def city_big_five(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return one row per city with the means of the Big Five traits rather than their key facets."""
    return profiles.pivot_trait_means(
        Inputs(spark, data).scored_members(trait_scores().alias("trait_scores"))
    )


def city_mean_by_batch(
    spark: SparkSession, data: DataPaths, *, batch_size: int = limits.BATCH_SIZE
) -> DataFrame:
    """Track how each city's profile converges across batches, to help decide how many batches to fetch."""
    inputs = Inputs(spark, data)
    scored_members = roster.assign_batches(inputs.members(), batch_size).join(
        inputs.current_responses("facets"), "screen_name"
    )
    return profiles.compute_batch_means(
        responses.explode_facet_scores(scored_members, "city", "batch")
    )


def city_trait_trend(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Compute weekly city profiles, each using only that week's responses."""
    inputs = Inputs(spark, data)
    return profiles.compute_weekly_means(
        responses.filter_usable_responses(inputs.screened_responses(), "facets"),
        inputs.members(),
    )


def city_language_profiles(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Break down city profiles by users' main language to separate location effects from language effects."""
    inputs = Inputs(spark, data)
    users = writing.with_main_language(
        inputs.scored_members("facets"), inputs.table("statuses")
    )
    return profiles.compute_language_means(
        responses.explode_facet_scores(users, "city", "main_lang")
    )


def approx_facet_quantiles(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Compute five approximate quantiles per city and key facet."""
    return sketches.estimate_quantiles(Inputs(spark, data).member_scores())


def city_mean_bootstrap(
    spark: SparkSession,
    data: DataPaths,
    *,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the mean score per city and key facet."""
    return reliability.bootstrap_intervals(
        Inputs(spark, data).member_scores(), resamples, confidence, seed
    )
