"""Models that predict facet scores from text: a refitted lexicon and an open-vocabulary model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytraits.execution import join_lookup, prepare_lookup, materialize
from citytraits.functions.text import WHOLE_TEXT, map_word_counts, tokenize, word_bucket
from citytraits.models.linear import (
    INTERCEPT_INDEX,
    fit_ridge,
    fit_multi_target_ridge,
    with_intercept,
)
from citytraits.operators.lexicon import term_shares

# Added to each user's token count to shrink predictions for short timelines toward the mean.
_DAMPING_TOKENS = 30
# A loose tolerance is enough: predictions converge long before the weights do.
_TEXT_TOLERANCE = 1e-2
_STATUSES_PER_CHUNK = 1000


def refit_lexicon(
    latest_statuses: DataFrame, scores: DataFrame, lexicon: DataFrame, penalty: float
) -> DataFrame:
    """Fit new term weights and a per-facet intercept so that the lexicon scorer best reproduces ``scores``."""
    term_index = F.row_number().over(Window.partitionBy("facet").orderBy("term")) - 1
    indexed_lexicon = materialize(lexicon.withColumn("index", term_index))
    whole_text_terms = indexed_lexicon.filter(F.col("index") == 0).select(
        "facet", F.lit(WHOLE_TEXT).alias("term")
    )
    features = indexed_lexicon.filter(F.col("term") != WHOLE_TEXT).unionByName(
        whole_text_terms, allowMissingColumns=True
    )
    examples = (
        term_shares(latest_statuses, lexicon)
        .join(prepare_lookup(features), "term")
        .groupBy("screen_name", "facet")
        .agg(_collect_sparse_features(F.col("share")))
        .join(scores, ["screen_name", "facet"])
        .withColumnsRenamed({"facet": "key", "score": "label"})
    )
    fitted = fit_ridge(examples, penalty).withColumnsRenamed(
        {"key": "facet", "weight": "new_weight", "n": "n_users"}
    )
    intercepts = fitted.filter(F.col("index") == INTERCEPT_INDEX).selectExpr(
        "facet", "new_weight AS intercept", "n_users"
    )
    return (
        indexed_lexicon.join(intercepts, "facet")
        .join(fitted.drop("n_users"), ["facet", "index"], "left")
        .fillna(0.0, ["new_weight"])
        .select(
            "facet",
            "term",
            F.col("weight").alias("old_weight"),
            "new_weight",
            "intercept",
            "n_users",
        )
    )


def build_bag_of_words(statuses: DataFrame) -> DataFrame:
    """Build hashed bag-of-words ``entries`` from deduplicated statuses for each user with at least one token.

    Each value is the square root of the token's relative frequency, which balances common and rare words.
    Tokens are counted within each timeline row. Long timelines are counted in chunks and then merged
    to avoid data skew.
    """

    def make_entry(index: Column, count: Column, _: Column) -> Column:
        return F.struct(index.alias("index"), count.cast("bigint").alias("value"))

    chunk_counts = statuses.groupBy("screen_name").agg(
        F.ceil(F.count("*") / _STATUSES_PER_CHUNK).alias("n_pieces")
    )
    buckets = F.transform(
        tokenize(F.concat_ws(" ", "timeline.text")), word_bucket
    ).alias("buckets")
    chunks = materialize(
        join_lookup(
            statuses.select("screen_name", "id", "text"),
            chunk_counts.filter("n_pieces > 1"),
            "screen_name",
            "left",
        )
        .groupBy("screen_name", F.pmod(F.xxhash64("id"), "n_pieces").alias("piece"))
        .agg(F.collect_set(F.struct("id", "text")).alias("timeline"))
        .select("screen_name", "piece", buckets)
        .select(
            "screen_name",
            "piece",
            map_word_counts(F.col("buckets"), make_entry).alias("entries"),
            F.size("buckets").alias("all"),
        )
    )
    merged_counts = (
        chunks.filter("piece IS NOT NULL")
        .select("screen_name", F.inline("entries"))
        .groupBy("screen_name", "index")
        .agg(F.sum("value").alias("count"))
        .groupBy("screen_name")
        .agg(_collect_sparse_features(F.col("count")), F.sum("count").alias("all"))
    )
    unchunked_counts = chunks.filter(F.col("piece").isNull() & (F.col("all") > 0)).drop(
        "piece"
    )
    token_counts = unchunked_counts.unionByName(merged_counts).withColumn(
        "all", F.col("all") + _DAMPING_TOKENS
    )
    scaled_entries = F.transform(
        "entries",
        lambda entry: entry.withField("value", F.sqrt(entry["value"] / F.col("all"))),
    )
    return token_counts.select("screen_name", scaled_entries.alias("entries"))


def fit_text_model(features: DataFrame, scores: DataFrame, penalty: float) -> DataFrame:
    """Fit a ridge regression per facet on the ``build_bag_of_words`` features of scored users.

    Returns rows of ``facet, index, weight``.
    """
    label = F.struct(F.col("facet").alias("key"), F.col("score").alias("label"))
    labels = scores.groupBy("screen_name").agg(F.collect_list(label).alias("labels"))
    fitted = fit_multi_target_ridge(
        features.join(labels, "screen_name"), penalty, _TEXT_TOLERANCE
    )
    return fitted.select(F.col("key").alias("facet"), "index", "weight")


def predict_scores(model: DataFrame, features: DataFrame) -> DataFrame:
    """Return the ``predicted`` score per user and model facet, given features from ``build_bag_of_words``."""
    return (
        features.select("screen_name", F.inline(with_intercept("entries")))
        .join(prepare_lookup(model), "index")
        .groupBy("screen_name", "facet")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("predicted"))
    )


def evaluate_predictions(
    predictions: DataFrame, training_scores: DataFrame
) -> DataFrame:
    """Compute the per-facet RMSE of the predictions and of a baseline that always predicts the training mean."""
    baseline = training_scores.groupBy("facet").agg(F.avg("score").alias("baseline"))
    metrics = predictions.groupBy("facet").agg(
        F.count("actual").alias("n"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("rmse"),
        F.avg("actual").alias("mean"),
        F.var_pop("actual").alias("variance"),
    )
    baseline_rmse = F.sqrt(
        F.col("variance") + F.pow(F.col("mean") - F.col("baseline"), 2)
    )
    return metrics.join(baseline, "facet").select(
        "facet", "n", "rmse", baseline_rmse.alias("baseline_rmse")
    )


def _collect_sparse_features(value: Column) -> Column:
    """Aggregate a user's features into a sparse row, which has at most one entry per feature."""
    entry = F.when(F.col("index").isNotNull(), F.struct("index", value.alias("value")))
    return F.collect_list(entry).alias("entries")
