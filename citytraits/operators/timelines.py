"""Parse fetched timeline pages, merge statuses, and build scoring documents from timelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits import limits
from citytraits.execution import BROADCAST_BYTES, post_join_group_key, join_lookup
from citytraits.functions.http import is_success
from citytraits.functions.strict_json import Json, json_root, with_parsed_json
from citytraits.operators.ordering import first_per_key, latest_per_key, with_place

PAGE_SCHEMA = """array<struct<
    id: variant,
    created_at: variant,
    user: struct<id: variant>,
    lang: binary,
    text: binary,
    in_reply_to_status_id: variant
>>"""
STATUS_COLUMNS = (
    "id",
    "screen_name",
    "user_id",
    "created_at",
    "lang",
    "text",
    "in_reply_to_status_id",
)
ITEM_COLUMNS = ("user_id", "lang", "text", "in_reply_to_status_id")

# Constant content item fields, matching the values that have always been sent to the scoring service.
SOURCE_ID = "python-twitter"
CONTENT_TYPE = "text/plain"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse fetched pages into one row per array element, or a single row for an unreadable page.

    Invalid rows have a rejection ``reason``. The raw body is retained only for unreadable pages.
    """
    item = F.col("_item")
    is_unreadable = F.col("_unreadable")
    reason = (
        F.when(~is_success(), "http_error")
        .when(F.col("item_no").isNull(), "corrupt")
        .when(F.col("id").isNull() | F.col("user_id").isNull(), "bad_element")
    )
    return (
        with_parsed_json(pages, "_json", F.when(is_success(), F.col("body")))
        .withColumn("_items", json_root("_json").typed(PAGE_SCHEMA))
        .withColumn("_unreadable", F.col("_items").isNull())
        .withColumn("body", F.when(is_unreadable, F.col("body")))
        .select(
            *pages.columns,
            is_unreadable,
            F.posexplode_outer("_items").alias("item_no", "_item"),
        )
        .filter(is_unreadable | F.col("item_no").isNotNull())
        .select(
            "page_id",
            "item_no",
            "screen_name",
            "fetched_at",
            Json(item["id"]).integer().alias("id"),
            Json(item["user"]["id"]).integer().alias("user_id"),
            Json(item["created_at"]).time().alias("created_at"),
            item["lang"].cast("string").alias("lang"),
            item["text"].cast("string").alias("text"),
            Json(item["in_reply_to_status_id"])
            .integer()
            .alias("in_reply_to_status_id"),
            "http_code",
            "body",
        )
        .withColumn("reason", reason)
    )


def get_valid_statuses(parsed_pages: DataFrame) -> DataFrame:
    """Return the page elements that are valid statuses."""
    return parsed_pages.filter(F.col("reason").isNull()).drop(
        "http_code", "body", "reason"
    )


def get_page_rejects(parsed_pages: DataFrame) -> DataFrame:
    """Return the rows rejected for HTTP errors, corrupt bodies or invalid elements."""
    rejects = parsed_pages.filter(F.col("reason").isNotNull())
    return rejects.select(
        "page_id", "item_no", "screen_name", "fetched_at", "http_code", "body", "reason"
    )


def get_changed_statuses(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return the latest fetched version of each status, if it is new or differs from the stored version.

    ``stored`` must have one row per id.
    """
    incoming = latest_per_key(fetched, ["id"], ["fetched_at", "page_id", "item_no"])
    # The semi join lets Spark filter a large stored table by a few fetched ids without a shuffle.
    existing = stored.join(fetched.select("id").distinct(), "id", "left_semi").select(
        "id", F.struct(*STATUS_COLUMNS).alias("_before")
    )
    merge_action = F.when(F.col("_before").isNull(), "inserted").otherwise("updated")
    return (
        incoming.join(existing, "id", "left")
        .filter(~F.struct(*STATUS_COLUMNS).eqNullSafe(F.col("_before")))
        .select(*STATUS_COLUMNS, merge_action.alias("merge_action"))
    )


def deduplicate_statuses(statuses: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per status, with its ``id``, ``screen_name`` and the given columns.

    Rows with the same id are exact duplicates, so a hash aggregation can drop them before the shuffle.
    """
    return statuses.select("id", "screen_name", *columns).distinct()


def get_latest_statuses(
    statuses: DataFrame, *columns: str, limit: int = limits.MAX_STATUSES_PER_USER
) -> DataFrame:
    """Return each user's top ``limit`` statuses by descending id; ``recency`` is 1 for the latest.

    The cutoff for a long timeline is computed from names and ids alone. The other columns are then shuffled once,
    after map-side deduplication, and downstream joins and aggregations by user need no further shuffle.
    """
    ranked = first_per_key(
        deduplicate_statuses(statuses), ["screen_name"], [F.desc("id")], limit
    )
    cutoffs = ranked.filter(F.col("place") == limit).select(
        "screen_name", F.col("id").alias("oldest_id")
    )
    return (
        join_lookup(
            statuses.select("screen_name", "id", *columns),
            cutoffs,
            "screen_name",
            "left",
        )
        .filter("oldest_id IS NULL OR id >= oldest_id")
        # A derived key keeps the aggregation from reusing the join's partitioning, so skewed partitions can be split.
        .groupBy(F.concat_ws("", "screen_name").alias("screen_name"))
        .agg(
            F.sort_array(F.collect_set(F.struct("id", *columns)), asc=False).alias(
                "timeline"
            )
        )
        .select("screen_name", F.posexplode("timeline").alias("place", "status"))
        .select("screen_name", "status.*", (F.col("place") + 1).alias("recency"))
    )


def get_latest_statuses_for_users(
    users: DataFrame, users_bytes: int, statuses: DataFrame, *columns: str
) -> DataFrame:
    """Join ``users``, whose size is ``users_bytes``, to their latest statuses (see ``get_latest_statuses``).

    A small user table is broadcast to filter out other authors' statuses during the scan. A large one is joined
    only after the timelines are truncated, when no author is a hot key any more.
    """
    if users_bytes <= BROADCAST_BYTES:
        statuses = statuses.join(F.broadcast(users), "screen_name", "left_semi")
    return get_latest_statuses(statuses, *columns).join(users, "screen_name")


def page_number(page_size: int = limits.PAGE_SIZE) -> Column:
    """Return the 1-based page number for a row's ``recency``."""
    return F.ceil(F.col("recency") / page_size)


def build_page_cursors(
    statuses: DataFrame, page_size: int = limits.PAGE_SIZE
) -> DataFrame:
    """Paginate full timelines, newest first, and compute each page's cursor to the next older page."""
    status_ids = deduplicate_statuses(statuses).withColumn("age", F.bitwise_not("id"))
    pages = (
        with_place(status_ids, ["screen_name"], ["age"], "recency")
        .groupBy("screen_name", page_number(page_size).alias("page_no"))
        .agg(
            F.count("*").alias("n_statuses"),
            F.max("id").alias("newest_id"),
            F.min("id").alias("oldest_id"),
        )
    )
    last_pages = statuses.groupBy("screen_name").agg(
        F.min("id").alias("oldest_id"), F.lit(True).alias("is_last")
    )
    return pages.join(last_pages, ["screen_name", "oldest_id"], "left").select(
        *pages.columns,
        F.try_subtract("oldest_id", F.lit(1)).alias("next_max_id"),
        F.col("is_last").isNotNull().alias("is_last"),
    )


def content_item() -> Column:
    """Convert a status to a struct in the scoring service's content item schema.

    ``reply`` is true for a status that is *not* a reply. Stored scores were computed from documents with this
    inversion, so it is preserved to keep old and new scores comparable.
    """
    return F.struct(
        F.col("user_id").cast("string").alias("userid"),
        F.col("id").cast("string").alias("id"),
        F.lit(SOURCE_ID).alias("sourceid"),
        F.lit(CONTENT_TYPE).alias("contenttype"),
        F.col("lang").alias("language"),
        F.col("text").alias("content"),
        F.col("in_reply_to_status_id").isNull().alias("reply"),
        F.lit(False).alias("forward"),
    )


def build_documents(latest_statuses: DataFrame, *columns: str) -> DataFrame:
    """Collect each user's latest statuses into ``content_items``, newest first, keeping the user-level ``columns``."""
    items = F.sort_array(
        F.collect_list(F.struct("recency", content_item().alias("item")))
    )["item"]
    return latest_statuses.groupBy("screen_name", *columns).agg(
        F.count("*").cast("int").alias("n_items"), items.alias("content_items")
    )


def document_json(*extra_fields: str) -> Column:
    """Serialize a row's ``content_items`` as a JSON scoring request, including null fields."""
    return F.to_json(
        F.struct(*extra_fields, F.col("content_items").alias("contentItems")),
        {"ignoreNullFields": "false"},
    )


def count_statuses_since_scoring(
    statuses: DataFrame, latest_responses: DataFrame
) -> DataFrame:
    """Count the statuses created after each user's latest scoring response, omitting users with none."""
    scored_users = latest_responses.select("screen_name", "response_id", "scored_at")
    return (
        join_lookup(
            statuses.select("screen_name", "id", "created_at"),
            scored_users,
            "screen_name",
        )
        .filter(F.col("created_at") > F.col("scored_at"))
        .withColumn("user", post_join_group_key(*scored_users.columns))
        .groupBy("user")
        .agg(F.count_distinct("id").alias("n_new"), F.max("id").alias("newest_id"))
        .select("user.*", "n_new", "newest_id")
    )
