"""Parse and format ``number,city,screen_name`` roster lines, deduplicate members and assign batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytraits import limits
from citytraits.functions.once import compute_once
from citytraits.functions.text import normalize_city_name
from citytraits.operators.ordering import first_per_key, with_place

_ROSTER_ORDER = ["number", "screen_name"]
_FIELD_PATTERN = r"\A[^ ,\r\n]([^,\r\n]*[^ ,\r\n])?\z"


def format_roster_line() -> Column:
    """Format ``number``, ``city`` and ``screen_name`` as a roster line."""
    return F.concat_ws(",", "number", "city", "screen_name")


def unwritable_reason() -> Column:
    """Return ``bad_name`` or ``bad_city`` if a user cannot be written to the roster, otherwise null.

    The format has no quoting, so a name that is empty, space-padded, or contains a comma or line
    break would not round-trip.
    """
    return F.when(~F.col("screen_name").rlike(_FIELD_PATTERN), "bad_name").when(
        ~_is_valid_city_name(), "bad_city"
    )


def validate_city_names(city_boxes: DataFrame) -> None:
    """Raise ``ValueError`` if any city name cannot be written to a roster line."""
    if invalid_row := city_boxes.filter(~_is_valid_city_name()).first():
        raise ValueError(
            f"A roster line cannot name the city {invalid_row.city!r}; rename it in the gazetteer."
        )


def _is_valid_city_name() -> Column:
    return F.coalesce(F.trim("city").rlike(_FIELD_PATTERN), F.lit(False))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each line into its trimmed fields. A malformed line gets a ``reason``."""
    number, city, screen_name = (F.trim(F.get("_fields", index)) for index in range(3))
    reason = (
        F.when(F.trim("line") == "", "blank")
        .when(screen_name.isNull(), "too_few_fields")
        .when(~number.rlike(r"\A[0-9]{1,18}\z"), "bad_number")
        .when(city == "", "no_city")
        .when(screen_name == "", "no_name")
    )
    return lines.withColumn("_fields", compute_once(F.split("line", ",", 4))).select(
        "file_name",
        "line",
        screen_name.alias("screen_name"),
        number.try_cast("bigint").alias("number"),
        normalize_city_name(city).alias("city"),
        reason.alias("reason"),
    )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed fields of the well-formed lines."""
    return parsed_lines.filter(F.col("reason").isNull()).drop("line", "reason")


def summarize_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return each distinct malformed line per file, with its reason and occurrence count."""
    invalid_lines = parsed_lines.filter(F.col("reason").isNotNull())
    return invalid_lines.groupBy("file_name", "line", "reason").agg(
        F.count("*").alias("n_copies")
    )


def members(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per user from their lowest-numbered valid line, plus ``extra_aggs`` over all their lines."""
    users = lines.groupBy("screen_name").agg(
        F.min(F.struct("number", "city")).alias("_lowest"), *extra_aggs
    )
    return users.select("screen_name", "_lowest.*", *users.columns[2:])


def find_conflicts(lines: DataFrame) -> DataFrame:
    """Find users with multiple valid lines and flag those listed under different cities."""
    member_stats = members(
        lines,
        F.count("*").alias("n_lines"),
        F.count_distinct("file_name").alias("n_files"),
        F.sort_array(F.collect_set("city")).alias("cities"),
    )
    return member_stats.filter(F.col("n_lines") > 1).select(
        "screen_name",
        "n_lines",
        "n_files",
        "cities",
        F.col("city").alias("kept_city"),
        (F.size("cities") > 1).alias("in_conflict"),
    )


def _batch_index(batch_size: int) -> Column:
    return F.floor((F.col("place") - 1) / batch_size)


def assign_batches(users: DataFrame, batch_size: int = limits.BATCH_SIZE) -> DataFrame:
    """Add each user's one-based position in their city's roster order (``place``) and zero-based ``batch``."""
    return with_place(users, ["city"], _ROSTER_ORDER).withColumn(
        "batch", _batch_index(batch_size)
    )


def take_first_batches(
    users: DataFrame,
    batch_size: int = limits.BATCH_SIZE,
    n_batches: int = limits.BATCHES_PER_RUN,
) -> DataFrame:
    """Select each city's first ``n_batches`` batches of users for a run. Cheaper than numbering the whole roster."""
    selected_users = first_per_key(
        users, ["city"], _ROSTER_ORDER, batch_size * n_batches
    )
    return selected_users.withColumn("batch", _batch_index(batch_size))


def schedule_batches(
    users: DataFrame,
    city_boxes: DataFrame,
    batch_size: int = limits.BATCH_SIZE,
    n_batches: int = limits.BATCHES_PER_RUN,
) -> DataFrame:
    """Assign each batch of a run its own rate-limit window, scheduling cities in gazetteer order."""
    city_order = (
        city_boxes.withColumn(
            "turn", F.row_number().over(Window.orderBy("city_pos")).cast("bigint") - 1
        )
        .groupBy(normalize_city_name("city").alias("city"))
        .agg(F.min("city_pos").alias("city_pos"), F.min("turn").alias("turn"))
    )
    screen_names = F.sort_array(F.collect_list(F.struct("place", "screen_name")))[
        "screen_name"
    ]
    window_no = F.col("batch") + n_batches * F.col("turn")
    return (
        take_first_batches(users, batch_size, n_batches)
        .groupBy("city", "batch")
        .agg(F.count("*").alias("n_users"), screen_names.alias("screen_names"))
        .join(city_order, "city")
        .select(
            "city",
            "batch",
            "city_pos",
            window_no.alias("window_no"),
            (window_no * limits.BATCH_PAUSE_SECONDS).alias("offset_s"),
            "n_users",
            (F.col("n_users") * limits.PAGES_PER_USER).alias("n_calls"),
            "screen_names",
        )
    )
