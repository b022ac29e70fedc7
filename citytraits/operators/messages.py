"""Parse raw stream messages into typed posts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytraits.execution import is_hot_key, join_lookup, materialize
from citytraits.functions import utc
from citytraits.functions.once import compute_all_once
from citytraits.functions.strict_json import Json, json_root, with_parsed_json
from citytraits.operators.ordering import with_previous, with_running_sums

# Message schema: maps each column to its JSON path in the payload and its JSON type.
MESSAGE_FIELDS = {
    "id": (".id", Json.integer),
    "created_at": (".created_at", Json.time),
    "user_id": (".user.id", Json.integer),
    "screen_name": (".user.screen_name", Json.string),
    "protected": (".user.protected", Json.boolean),
    "lon": (".coordinates.coordinates[0]", Json.number),
    "lat": (".coordinates.coordinates[1]", Json.number),
}
POINT_COLUMNS = ("lon", "lat")
# Fields parsed only on request: a post's text, and the post id referenced by a delete notice.
_EXTRA_FIELDS = {
    "text": (".text", Json.string),
    "deleted_id": (".delete.status.id", Json.integer),
}
# Account attributes that are constant within a validity interval (spell).
_TRACKED_COLUMNS = ("screen_name", "protected")


def parse_messages(
    raw_messages: DataFrame, fields: Collection[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Parse each message once. Only invalid messages get a ``reason`` and retain their payload.

    ``screen_name`` and ``protected`` are always parsed; other fields only if requested in ``fields``.
    """
    message = json_root("_json")
    include_point = any(axis in fields for axis in POINT_COLUMNS)
    selected_fields = {
        "screen_name",
        "protected",
        *fields,
        *(POINT_COLUMNS if include_point else ()),
    }
    field_specs = MESSAGE_FIELDS | _EXTRA_FIELDS
    field_exprs = {
        name: parse(message.at(path))
        for name, (path, parse) in field_specs.items()
        if name in selected_fields
    }

    has_screen_name = F.col("screen_name").isNotNull()
    is_invalid = ~has_screen_name | F.col("protected").isNull()
    reason = (
        F.when(has_screen_name, "bad_protected")
        .when(message.at(".user").is_object(), "bad_name")
        .when(message.is_object(), "no_user")
        .when(F.btrim("payload", F.lit(" \t\r\n")) != "", "corrupt")
        .otherwise("blank")
    )
    has_point = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return (
        with_parsed_json(raw_messages, "_json", F.col("payload"))
        .select("*", compute_all_once(**field_exprs))
        .select(
            *[name for name in raw_messages.columns if name != "payload"],
            *[
                (
                    F.when(has_point, F.col(name)).alias(name)
                    if name in POINT_COLUMNS
                    else name
                )
                for name in field_exprs
            ],
            F.when(is_invalid, F.col("payload")).alias("payload"),
            F.when(is_invalid, reason).alias("reason"),
        )
    )


def filter_valid_messages(parsed: DataFrame) -> DataFrame:
    """Return the messages that have a valid ``screen_name`` and ``protected`` flag."""
    return parsed.filter(F.col("reason").isNull()).drop("payload", "reason")


def filter_invalid_messages(parsed: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payload and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "seq", "received_at", "payload", "reason"
    )


def filter_public_messages(messages: DataFrame) -> DataFrame:
    """Return the messages of users who were not protected when they posted."""
    return messages.filter(~F.col("protected"))


def is_within_time_tolerance(tolerance_seconds: int) -> Column:
    """Check that a message has an id and ``created_at`` is within the tolerance of ``received_at``; never null."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("created_at")
    within_tolerance = F.abs(delay_micros) <= tolerance_seconds * utc.MICROS_PER_SECOND
    return F.coalesce(F.col("id").isNotNull() & within_tolerance, F.lit(False))


def flag_redeliveries(messages: DataFrame) -> DataFrame:
    """Add a ``redelivery`` flag that is true if an earlier message has the same id.

    Only the small set of duplicated ids is joined back.
    """
    messages = materialize(messages)
    deliveries = messages.groupBy("id").agg(
        F.min("seq").alias("first_seq"), F.count("id").alias("n")
    )
    joined = join_lookup(messages, deliveries.filter("n > 1"), "id", "left", F.col("n"))
    return joined.select(
        *messages.columns,
        F.expr("coalesce(seq > first_seq, false)").alias("redelivery"),
    )


def posts(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by id, returning ``columns`` of the first delivery. Messages without an id are all kept."""
    fallback_key = F.when(F.col("id").isNull(), F.col("seq"))
    first_delivery = F.min_by(F.struct(*columns), "seq")
    return (
        messages.groupBy("id", fallback_key)
        .agg(first_delivery.alias("post"))
        .select("post.*")
    )


def summarize_public_user_activity(user_posts: DataFrame) -> DataFrame:
    """Return post counts and current protected status for each user with at least one public post."""
    public_seq = F.when(~F.col("protected"), F.col("seq"))
    activity = user_posts.groupBy("screen_name").agg(
        F.count(public_seq).alias("n_public_posts"),
        F.min(public_seq).alias("first_seq"),
        F.max(public_seq).alias("last_seq"),
        F.count_if("protected").alias("n_protected_posts"),
        F.max_by("protected", "seq").alias("protected_now"),
    )
    return activity.filter(F.col("n_public_posts") > 0)


def get_distinct_activity(box_matches: DataFrame, window_seconds: int) -> DataFrame:
    """Return one row per distinct ``post`` and one per public ``user`` for each box and event-time window."""
    public_name = F.when(~F.col("protected"), F.col("screen_name"))
    post_and_user = F.array(
        F.struct(F.col("id").alias("post"), F.lit(None).cast("string").alias("user")),
        F.struct(F.lit(None).cast("bigint").alias("post"), public_name.alias("user")),
    )
    window_start = utc.period_start("created_at", window_seconds).alias("window_start")
    return box_matches.select(
        "city_pos", window_start, F.inline(post_and_user)
    ).distinct()


def compute_hourly_health(parsed: DataFrame) -> DataFrame:
    """Count blank, corrupt, valid and other messages per hour of arrival."""
    reason = F.col("reason")
    return parsed.groupBy(utc.hour_start("received_at").alias("hour_start")).agg(
        F.count("*").alias("n_messages"),
        F.count_if(reason == "blank").alias("n_blank"),
        F.count_if(reason == "corrupt").alias("n_corrupt"),
        F.count_if(reason.isNull()).alias("n_valid"),
        F.count_if(~reason.isin("blank", "corrupt")).alias("n_other"),
        F.count_if(reason.isNull() & F.col("protected")).alias("n_protected"),
    )


def account_spells(account_posts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per ``user_id``: one row per run of posts with the same name and privacy flag.

    Consecutive posts are first collapsed into runs, which is all that accounts with no changes need. Hot-key
    accounts that are too large for one task skip this step: each of their posts is treated as its own run.
    """
    tracked_posts = materialize(
        account_posts.select("user_id", "seq", *_TRACKED_COLUMNS).dropna(
            subset="user_id"
        )
    )
    is_hot_account = is_hot_key(tracked_posts, "user_id")
    single_post_runs = tracked_posts.filter(is_hot_account).withColumns(
        {"n_posts": F.lit(1), "whole": F.lit(False)}
    )
    runs = materialize(
        _collapse_runs(tracked_posts.filter(~is_hot_account)).unionByName(
            single_post_runs
        )
    )
    unchanged_accounts = runs.filter("whole").select(
        "user_id",
        F.lit(1).alias("spell_no"),
        *_TRACKED_COLUMNS,
        "n_posts",
        F.col("seq").alias("from_seq"),
        F.col("screen_name").alias("latest_name"),
    )
    return _build_validity_intervals(
        runs.filter("not whole").drop("whole")
    ).unionByName(unchanged_accounts, allowMissingColumns=True)


def _collapse_runs(account_posts: DataFrame) -> DataFrame:
    """Return the first post of each run with the run's ``n_posts``; ``whole`` flags an account's only run."""
    tracked_attrs = F.struct(*_TRACKED_COLUMNS)
    account_window = Window.partitionBy("user_id").orderBy("seq")
    unbounded_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = account_posts.select(
        "*",
        F.lag(tracked_attrs).over(account_window).alias("before"),
        F.row_number().over(account_window).alias("place"),
        F.count("*").over(unbounded_window).alias("total"),
    ).filter(~tracked_attrs.eqNullSafe(F.col("before")))
    next_run_start = F.coalesce(
        F.lead("place").over(account_window), F.col("total") + 1
    )
    return run_starts.withColumn("n_posts", next_run_start - F.col("place")).select(
        *account_posts.columns,
        "n_posts",
        (F.col("n_posts") == F.col("total")).alias("whole"),
    )


def _build_validity_intervals(runs: DataFrame) -> DataFrame:
    """Merge an account's adjacent runs with the same name and flag into numbered validity intervals."""
    tracked_attrs = F.struct(*_TRACKED_COLUMNS)
    lagged = with_previous(runs, ["user_id"], ["seq"], before=tracked_attrs)
    is_start = ~tracked_attrs.eqNullSafe(F.col("before"))
    intervals = materialize(
        with_running_sums(
            lagged,
            ["user_id"],
            ["seq"],
            spell_no=is_start.cast("int"),
            so_far=F.col("n_posts"),
        )
        .filter(is_start)
        .select(
            "user_id",
            "spell_no",
            *_TRACKED_COLUMNS,
            "seq",
            (F.col("so_far") - F.col("n_posts")).alias("posts_before"),
        )
    )
    interval_ends = intervals.filter("spell_no > 1").selectExpr(
        "user_id",
        "spell_no - 1 AS spell_no",
        "seq AS to_seq",
        "posts_before AS posts_by_end",
    )
    accounts = runs.groupBy("user_id").agg(
        F.max_by("screen_name", "seq").alias("latest_name"),
        F.sum("n_posts").alias("total"),
    )
    history = join_lookup(intervals, accounts, "user_id").join(
        interval_ends, ["user_id", "spell_no"], "left"
    )
    n_posts = (F.coalesce("posts_by_end", "total") - F.col("posts_before")).alias(
        "n_posts"
    )
    from_seq = F.col("seq").alias("from_seq")
    return history.select(
        "user_id",
        "spell_no",
        *_TRACKED_COLUMNS,
        n_posts,
        from_seq,
        "to_seq",
        "latest_name",
    )


def apply_deletions(raw_messages: DataFrame) -> DataFrame:
    """Return each post that has an id with its first delete notice, if any; deleted posts have null text.

    Delete notices sort before posts, so in a streaming query deleted text is also removed from the aggregation state.
    """
    parsed = parse_messages(raw_messages, ("id", "text", "deleted_id"))
    event_ids = F.array("deleted_id", F.when(F.col("reason").isNull(), F.col("id")))
    events = parsed.select(
        "seq", "screen_name", "text", F.posexplode(event_ids).alias("kind", "id")
    )
    is_post = F.col("kind") == 1
    return (
        events.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min(F.when(is_post, F.struct("seq", "screen_name"))).alias("post"),
            F.min(F.when(~is_post, F.col("seq"))).alias("deleted_seq"),
            F.min(
                F.struct("kind", "seq", F.when(is_post, F.col("text")).alias("text"))
            )["text"].alias("text"),
        )
        .filter(F.col("post").isNotNull())
        .select("id", "post.*", "deleted_seq", "text")
    )
