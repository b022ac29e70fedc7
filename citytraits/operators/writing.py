"""Analyze writing by city: languages, posting habits and distinctive terms.

These operators read full timelines, so they pre-aggregate statuses to limit skew from high-volume authors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytraits.execution import post_join_group_key, join_lookup, materialize
from citytraits.functions import utc
from citytraits.functions.once import compute_once
from citytraits.functions.text import WHOLE_TEXT, tokenize
from citytraits.operators.ordering import first_per_key
from citytraits.operators.profiles import DECIMALS
from citytraits.operators.timelines import deduplicate_statuses

UNDETERMINED_LANGUAGE = "und"

# Maximum number of statuses whose tokens are aggregated into a single row.
_STATUSES_PER_ROW = 10_000
_AUTHOR_BUCKETS = 1 << 16


def with_main_language(users: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``main_lang``: the user's most frequent language, or ``und`` if unknown. Ties go to the lowest code."""
    main_languages = (
        deduplicate_statuses(
            statuses.filter(F.col("lang") != UNDETERMINED_LANGUAGE), "lang"
        )
        .groupBy("screen_name", "lang")
        .count()
        .groupBy("screen_name")
        .agg(F.min(F.struct(-F.col("count"), "lang"))["lang"].alias("main_lang"))
    )
    return users.join(main_languages, "screen_name", "left").fillna(
        UNDETERMINED_LANGUAGE, ["main_lang"]
    )


def summarize_posting_habits(statuses: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each city's posting volume, mean reply share and the UTC hour with the most active users."""
    status_features = deduplicate_statuses(
        statuses,
        F.col("in_reply_to_status_id").isNotNull().alias("is_reply"),
        utc.hour_of_day("created_at").alias("hour"),
    )
    user_stats = status_features.groupBy("screen_name").agg(
        F.count("*").alias("n"),
        F.avg(F.col("is_reply").cast("double")).alias("reply_share"),
        F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours"),
    )
    city_stats = (
        user_stats.join(members, "screen_name")
        .groupBy("city")
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n").alias("n_statuses"),
            # The exact median keeps a counter per distinct count: at most sqrt(2 * statuses) of them.
            F.median("n").alias("median_statuses"),
            F.avg("reply_share").alias("reply_share"),
            F.array(
                *[F.sum(F.getbit("hours", F.lit(hour))) for hour in range(24)]
            ).alias("by_hour"),
        )
    )
    peak_hour = F.array_position("by_hour", F.array_max("by_hour")) - 1
    return city_stats.withColumn("peak_hour", peak_hour.cast("int")).drop("by_hour")


def find_distinctive_terms(
    statuses: DataFrame, members: DataFrame, top_n: int
) -> DataFrame:
    """Return each city's ``top_n`` terms by the z-score of the log odds ratio of use there versus in other cities."""
    is_skewed = _is_in_skewed_bucket(statuses)
    user_cities = members.select("screen_name", "city")
    user_terms = _user_terms_grouped(
        statuses.filter(~is_skewed), user_cities
    ).unionByName(
        _user_terms_exploded(statuses.filter(is_skewed), user_cities.filter(is_skewed))
    )
    term_counts = materialize(
        user_terms.groupBy("city", "term")
        .agg(F.count("*").alias("n_city_users"))
        .withColumn(
            "n_other_users",
            F.sum("n_city_users").over(Window.partitionBy("term"))
            - F.col("n_city_users"),
        )
    )
    totals = term_counts.filter(F.col("term") == WHOLE_TEXT).select(
        "city",
        F.col("n_city_users").alias("city_writers"),
        F.col("n_other_users").alias("other_writers"),
    )
    n_city = F.col("n_city_users")
    n_other = F.col("n_other_users")
    a, b, c, d = (
        cell + 0.5
        for cell in (
            n_city,
            F.col("city_writers") - n_city,
            n_other,
            F.col("other_writers") - n_other,
        )
    )
    z_score = F.round(
        F.log(a * d / (b * c)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d), DECIMALS
    )
    scored = join_lookup(
        term_counts.filter(F.col("term") != WHOLE_TEXT), totals, "city"
    ).withColumn("z_score", z_score)
    return first_per_key(
        scored, [post_join_group_key("city")], [F.desc("z_score"), "term"], top_n
    ).select("city", "term", "place", "n_city_users", "n_other_users", "z_score")


def _is_in_skewed_bucket(statuses: DataFrame) -> Column:
    """Build a predicate matching the hash buckets that contain an author with too many statuses for one row.

    Collecting bucket ids instead of names keeps the list bounded, however many such authors there are.
    """
    bucket = F.pmod(F.hash("screen_name"), F.lit(_AUTHOR_BUCKETS))
    skewed_authors = (
        statuses.groupBy("screen_name")
        .count()
        .filter(F.col("count") > _STATUSES_PER_ROW)
    )
    return bucket.isin(
        [
            bucket_id
            for (bucket_id,) in skewed_authors.select(bucket).distinct().collect()
        ]
    )


def _user_terms_grouped(statuses: DataFrame, user_cities: DataFrame) -> DataFrame:
    """Return one (``city``, ``term``) row per member and distinct term used, including ``WHOLE_TEXT``.

    Each status is shuffled as a single string of tokens, which is split only after aggregating by author.
    If ``user_cities`` is too large to broadcast, the aggregation reuses the join's shuffle.
    """
    words = F.array_join(F.array_distinct(tokenize("text")), " ")
    terms = F.array_distinct(F.split(F.listagg(F.nullif("words", F.lit("")), " "), " "))
    return (
        join_lookup(
            statuses.select("screen_name", words.alias("words")),
            user_cities,
            "screen_name",
        )
        .groupBy("screen_name", "city")
        .agg(terms.alias("terms"))
        .select("city", F.explode(F.array_prepend("terms", WHOLE_TEXT)).alias("term"))
    )


def _user_terms_exploded(statuses: DataFrame, user_cities: DataFrame) -> DataFrame:
    """Return the same rows as ``_user_terms_grouped``, for authors with too many statuses for one row.

    Each task shuffles each (author, term) pair only once.
    """
    return (
        join_lookup(statuses.select("screen_name", "text"), user_cities, "screen_name")
        .select(
            "screen_name",
            "city",
            compute_once(F.array_distinct(tokenize("text"))).alias("tokens"),
        )
        .filter(F.size("tokens") > 0)
        .select(
            "screen_name",
            "city",
            F.explode(F.array_prepend("tokens", WHOLE_TEXT)).alias("term"),
        )
        .distinct()
        .drop("screen_name")
    )
