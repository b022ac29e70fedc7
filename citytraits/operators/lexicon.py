"""The built-in weighted-lexicon scorer and its diagnostic reports.

A user's score for a facet is the facet's weights summed over their tokens, divided by the number
of tokens. These scores are independent of the external service's and use a different scale.

The lexicon is broadcast when its measured size is small enough, so common words do not cause join skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytraits.execution import (
    prepare_lookup,
    materialize_with_metrics,
    estimate_size_bytes,
    repartition_by_size,
)
from citytraits.functions.stats import correlation
from citytraits.functions.text import WHOLE_TEXT, map_word_counts, tokenize

_TEXT_BYTES_PER_TASK = 16 << 20


def _explode_terms(statuses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per token plus a ``WHOLE_TEXT`` row per status; ``length`` is the status's token count."""
    tokenized = statuses.withColumn("_tokens", tokenize("text")).withColumn(
        "length", F.size("_tokens")
    )
    return tokenized.select(
        *columns,
        "length",
        F.explode(F.array_prepend("_tokens", WHOLE_TEXT)).alias("term"),
    )


def _is_status_row() -> Column:
    return F.col("term") == WHOLE_TEXT


def _token_count() -> Column:
    return F.sum(F.when(_is_status_row(), F.col("length")))


def _concat_user_texts(latest_statuses: DataFrame, *columns: str) -> DataFrame:
    """Concatenate each user's latest statuses into one ``text``, dropping users with no tokens."""
    users = latest_statuses.groupBy("screen_name", *columns).agg(
        F.concat_ws(" ", F.collect_list("text")).alias("text")
    )
    # The cheap regex check short-circuits tokenization for nearly every user.
    return users.filter(F.col("text").rlike("[a-z]") | (F.size(tokenize("text")) > 0))


def _term_frequencies() -> Column:
    """Return each ``term`` in a row's text with its relative frequency as ``share``."""
    return map_word_counts(
        tokenize("text"),
        lambda term, count, total: F.struct(
            term.alias("term"), (count / total).alias("share")
        ),
    )


def _vocabulary(lexicon: DataFrame) -> DataFrame:
    """Build a lookup table of the lexicon's terms plus ``WHOLE_TEXT``."""
    return prepare_lookup(
        lexicon.select("term").union(
            lexicon.sparkSession.range(0, 1, 1, 1).select(F.lit(WHOLE_TEXT))
        )
    )


def sum_term_weights(
    statuses: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate ``n_statuses``, ``n_tokens`` and total ``weight`` per key and lexicon facet.

    ``WHOLE_TEXT`` gets weight 0 in every facet, so facets with no matching terms still produce a row.
    """
    zero_weights = (
        lexicon.select("facet")
        .distinct()
        .withColumns({"term": F.lit(WHOLE_TEXT), "weight": F.lit(0.0)})
    )
    weights = (
        lexicon.filter(~_is_status_row())
        .select(*zero_weights.columns)
        .union(zero_weights)
    )
    return (
        _explode_terms(statuses, keys)
        .join(prepare_lookup(weights), "term")
        .groupBy(*keys, "facet")
        .agg(
            F.count_if(_is_status_row()).alias("n_statuses"),
            _token_count().alias("n_tokens"),
            F.sum("weight").alias("weight"),
        )
    )


def scores(statuses: DataFrame, lexicon: DataFrame, *columns: str) -> DataFrame:
    """Compute a ``score`` per facet for each user with tokens, passing through the user-level ``columns``."""
    totals = sum_term_weights(statuses, lexicon, ["screen_name", *columns]).filter(
        F.col("n_tokens") > 0
    )
    score = F.try_divide("weight", "n_tokens").alias("score")
    return totals.select(
        "screen_name", "facet", *columns, "n_statuses", "n_tokens", score
    )


def term_shares(
    latest_statuses: DataFrame, lexicon: DataFrame, *columns: str
) -> DataFrame:
    """Compute each lexicon term's relative frequency (``share``) in a user's latest statuses.

    Every user with at least one token also gets a ``WHOLE_TEXT`` row.
    """
    sentinel = F.struct(F.lit(WHOLE_TEXT).alias("term"), F.lit(1.0).alias("share"))
    frequencies = _concat_user_texts(latest_statuses, *columns).select(
        "screen_name", *columns, F.inline(F.array_append(_term_frequencies(), sentinel))
    )
    return frequencies.join(_vocabulary(lexicon), "term", "left_semi").select(
        *frequencies.columns
    )


def compute_coverage(statuses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the lexicon's coverage of tokens and statuses per ``city`` and language."""
    per_status = (
        _explode_terms(
            statuses.fillna("und", ["lang"]), ["screen_name", "id", "city", "lang"]
        )
        .join(_vocabulary(lexicon), "term", "left_semi")
        .groupBy("screen_name", "id", "city", "lang", "length")
        .agg(F.count_if(~_is_status_row()).alias("matched"))
    )
    return per_status.groupBy("city", "lang").agg(
        F.count("*").alias("n_statuses"),
        F.sum("length").alias("n_tokens"),
        F.sum("matched").alias("n_matched"),
        F.count_if(F.col("matched") == 0).alias("n_unmatched_statuses"),
        F.try_divide(F.sum("matched"), F.sum("length")).alias("coverage"),
    )


def compute_term_contributions(
    latest_statuses: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Decompose each ``city``'s mean facet score into per-term contributions."""
    n_city_users = F.max(F.when(_is_status_row(), F.col("n_users"))).over(
        Window.partitionBy("city")
    )
    return (
        term_shares(latest_statuses, lexicon, "city")
        .groupBy("city", "term")
        .agg(F.count("*").alias("n_users"), F.sum("share").alias("share"))
        .withColumn("mean_share", F.col("share") / n_city_users)
        .filter(~_is_status_row())
        .join(lexicon, "term")
        .select(
            "city",
            "facet",
            "term",
            "n_users",
            (F.col("weight") * F.col("mean_share")).alias("contribution"),
        )
    )


def compute_scorer_agreement(
    lexicon_scores: DataFrame, service_scores: DataFrame
) -> DataFrame:
    """Compare lexicon and service scores per facet, over the users scored by both."""
    lexicon_side = lexicon_scores.select(
        "screen_name", "facet", F.col("score").alias("ours")
    )
    service_side = service_scores.select(
        "screen_name", "facet", F.col("score").alias("theirs")
    )
    return (
        lexicon_side.join(service_side, ["screen_name", "facet"])
        .groupBy("facet")
        .agg(
            F.count("*").alias("n"),
            F.avg("ours").alias("lexicon_mean"),
            F.avg("theirs").alias("service_mean"),
            correlation("ours", "theirs").alias("correlation"),
        )
    )


def compute_term_correlations(
    latest_statuses: DataFrame, service_scores: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Correlate term frequency with score per facet and term, over all scored users with tokens.

    Users who never use a term have frequency 0 and are accounted for in the facet totals, not as rows.
    Each user stays one row until scores are joined, so nothing is materialized or sorted per user and term.
    """
    texts, size_bytes = materialize_with_metrics(
        _concat_user_texts(latest_statuses), estimate_size_bytes()
    )
    users = repartition_by_size(texts, size_bytes, _TEXT_BYTES_PER_TASK, "screen_name")
    user_scores = (
        repartition_by_size(
            service_scores, size_bytes, _TEXT_BYTES_PER_TASK, "screen_name"
        )
        .groupBy("screen_name")
        .agg(F.collect_list(F.struct("facet", "score")).alias("scores"))
    )
    frequencies = users.join(user_scores, "screen_name").select(
        "scores", F.inline(_term_frequencies())
    )
    facet_stats = (
        service_scores.join(texts, "screen_name", "left_semi")
        .groupBy("facet")
        .agg(
            F.count("*").alias("n"),
            F.avg("score").alias("mean"),
            F.when(
                F.min("score") < F.max("score"), F.count("*") * F.var_pop("score")
            ).alias("score_squares"),
        )
    )
    n_term_users = F.count("*")
    share_sum_squares = n_term_users * (
        F.var_pop("share") + F.avg("share") ** 2 * (1 - n_term_users / F.col("n"))
    )
    has_variance = (n_term_users < F.col("n")) | (F.min("share") < F.max("share"))
    sum_products = F.sum(F.col("share") * (F.col("score") - F.col("mean")))
    pearson = F.when(
        has_variance,
        F.try_divide(sum_products, F.sqrt(share_sum_squares * F.col("score_squares"))),
    )
    return (
        frequencies.select("term", "share", F.inline("scores"))
        .join(prepare_lookup(facet_stats), "facet")
        .groupBy("facet", "term", "n", "score_squares")
        .agg(n_term_users.alias("n_using"), pearson.alias("correlation"))
        .join(lexicon, ["facet", "term"], "left")
        .select(
            "facet",
            "term",
            "n",
            "n_using",
            "correlation",
            F.col("weight").isNotNull().alias("in_lexicon"),
        )
    )
