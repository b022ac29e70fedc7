"""Track each roster member's progress through fetching and scoring.

Every input is reduced to one row per user before joining, so no user becomes a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytraits.operators.calls import get_latest_calls


def _with_exists_flag(
    users: DataFrame, flag_column: str, lookup: DataFrame
) -> DataFrame:
    """Add a boolean column indicating whether each user appears in ``lookup``."""
    user_flags = (
        lookup.select("screen_name").distinct().withColumn(flag_column, F.lit(True))
    )
    return users.join(user_flags, "screen_name", "left").fillna(False, [flag_column])


def get_fetch_outcomes(
    members: DataFrame, fetch_log: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return each member's timeline fetch outcome, or ``pending`` if no call has been made."""
    latest_calls = get_latest_calls(fetch_log.distinct(), F.count("*").alias("n_calls"))
    outcome = F.when(
        (F.col("last_outcome") == "ok") & ~F.col("has_statuses"), "empty"
    ).otherwise(F.coalesce("last_outcome", F.lit("pending")))
    return _with_exists_flag(
        members.join(latest_calls, "screen_name", "left"), "has_statuses", statuses
    ).select(
        "screen_name",
        "city",
        F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
        "last_code",
        outcome.alias("outcome"),
    )


def compute_funnel(
    members: DataFrame, fetch_log: DataFrame, statuses: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count each city's members by funnel stage and fetch failure. ``responses`` must already be filtered to usable."""
    member_calls = members.join(get_latest_calls(fetch_log), "screen_name", "left")
    member_flags = _with_exists_flag(
        _with_exists_flag(member_calls, "has_statuses", statuses), "scored", responses
    )
    failure_outcomes = ("rate_limited", "not_found", "error")
    return member_flags.groupBy("city").agg(
        F.count("*").alias("n_members"),
        F.count("last_outcome").alias("n_called"),
        *[
            F.count_if(F.col("last_outcome") == outcome).alias(f"n_{outcome}")
            for outcome in failure_outcomes
        ],
        F.count_if("has_statuses").alias("n_with_statuses"),
        F.count_if("scored").alias("n_scored"),
        (F.count_if("scored") / F.count("*")).alias("scored_share"),
    )


def with_completion_status(
    members: DataFrame, fetch_log: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add each member's ``finished`` flag and its ``reason``. ``responses`` must already be filtered to usable."""
    reason = (
        F.when(F.col("scored"), "scored")
        .when(F.col("last_outcome") == "ok", "unscored")
        .otherwise(F.coalesce("last_outcome", F.lit("new")))
    )
    return (
        _with_exists_flag(
            members.join(get_latest_calls(fetch_log), "screen_name", "left"),
            "scored",
            responses,
        )
        .select(*members.columns, reason.alias("reason"))
        .withColumn("finished", F.col("reason").isin("scored", "not_found"))
    )


def get_report_contributions(
    selected_users: DataFrame, fetch_log: DataFrame, latest_responses: DataFrame
) -> DataFrame:
    """Return the ``facets`` each selected member contributes to a report, or the exclusion reason in ``left_out``."""
    outcome = F.coalesce("last_outcome", F.lit("pending"))
    exclusion_reason = F.when(outcome != "ok", outcome).when(
        F.col("facets").isNull(), "unscored"
    )
    return (
        selected_users.join(get_latest_calls(fetch_log), "screen_name", "left")
        .join(latest_responses, "screen_name", "left")
        .select(
            "screen_name",
            "city",
            exclusion_reason.alias("left_out"),
            F.when(exclusion_reason.isNull(), F.col("facets")).alias("facets"),
        )
    )


def with_retention_decision(
    members: DataFrame, posts: DataFrame, fetch_log: DataFrame
) -> DataFrame:
    """Add a ``verdict`` to ``keep`` each member, or to remove them if their account is protected or not found."""
    protected_flags = posts.groupBy("screen_name").agg(
        F.max_by("protected", "seq").alias("protected_now")
    )
    decision = (
        F.when(F.col("protected_now"), "remove_protected")
        .when(F.col("last_outcome") == "not_found", "remove_gone")
        .otherwise("keep")
    )
    return (
        members.join(protected_flags, "screen_name", "left")
        .join(get_latest_calls(fetch_log), "screen_name", "left")
        .select(*members.columns, decision.alias("verdict"))
    )
