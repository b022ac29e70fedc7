"""Model training jobs on scores and text. Prediction jobs hold out 20% of the users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits.execution import create_local_df, materialize
from citytraits.functions.traits import all_facets
from citytraits.models import city_classifiers, families, text_traits, trait_space
from citytraits.operators import responses, timelines
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder, Output
from citytraits.sources.tables import DataPaths

_FOLDS = 5
_PREDICTION_SCHEMA = "screen_name string, city string, predicted_city string"


def _is_training_user(id_col: str) -> Column:
    """Return whether a user is in the training split. All other users are used for prediction."""
    return F.coalesce(F.col(id_col) % _FOLDS != 0, F.lit(False))


def _write_prediction_report(
    predictions: DataFrame, holdout: DataFrame, training: DataFrame, folder: Folder
) -> DataFrame:
    """Write the predictions for the ``holdout`` users, along with their confusion matrix and accuracy."""
    saved_predictions = (folder / "predictions").write_table(
        holdout.select("screen_name", "city").join(predictions, "screen_name")
    )
    confusion_matrix = (folder / "confusion").write_table(
        city_classifiers.confusion_matrix(saved_predictions)
    )
    (folder / "accuracy").write_table(
        city_classifiers.compute_accuracy(confusion_matrix, training)
    )
    return saved_predictions


def text_trait_model(
    spark: SparkSession, data: DataPaths, output: Output = None, *, penalty: float = 1.0
) -> DataFrame:
    """Train a model to predict key facet scores from timeline text without calling the scoring service.

    Predicts scores for held-out and unscored users. Writes ``predictions``, per-facet ``errors``,
    and ``model``, which ``text_traits.predict_scores`` uses to score new users.
    """
    inputs = Inputs(spark, data)
    folder = inputs.output(
        output, "statuses", "profile_responses", model="text_traits", penalty=penalty
    )
    latest_responses = materialize(inputs.current_responses("facets"))
    training = latest_responses.filter(_is_training_user("response_id"))
    labels = responses.explode_facet_scores(training, "screen_name")
    bag_of_words = materialize(text_traits.build_bag_of_words(inputs.table("statuses")))
    model = (folder / "model").stage(
        lambda: text_traits.fit_text_model(bag_of_words, labels, penalty)
    )

    actual = (
        responses.explode_facet_scores(latest_responses, "screen_name")
        .drop("trait")
        .withColumnRenamed("score", "actual")
    )
    predicted = text_traits.predict_scores(
        model, bag_of_words.join(training, "screen_name", "left_anti")
    )
    predictions = (folder / "predictions").write_table(
        predicted.join(actual, ["screen_name", "facet"], "left")
    )
    (folder / "errors").write_table(
        text_traits.evaluate_predictions(predictions, labels)
    )
    return predictions


def lexicon_refit(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    penalty: float = 0.02,
) -> DataFrame:
    """Refit the lexicon weights to approximate the external service's scores.

    Writes ``refit``, ``lexicon`` (readable by other jobs as ``trait_lexicon``) and ``intercepts``.
    """
    inputs = Inputs(spark, data)
    folder = inputs.output(
        output, "statuses", "profile_responses", "trait_lexicon", penalty=penalty
    )
    latest_statuses = timelines.get_latest_statuses(inputs.table("statuses"), "text")
    scores = responses.explode_facet_scores(
        inputs.current_responses("facets"), "screen_name"
    )
    refit = (folder / "refit").stage(
        lambda: text_traits.refit_lexicon(
            latest_statuses, scores, inputs.table("trait_lexicon"), penalty
        )
    )
    (folder / "lexicon").write_table(
        refit.select("term", "facet", F.col("new_weight").alias("weight"))
    )
    (folder / "intercepts").write_table(refit.select("facet", "intercept").distinct())
    return refit


def city_from_traits(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Predict held-out members' cities from their facet scores to test whether personality distinguishes cities.

    Writes ``model``, ``predictions``, ``confusion`` and ``accuracy``.
    """
    inputs = Inputs(spark, data)
    folder = inputs.output(
        output, "roster_lines", "profile_responses", model="city_traits"
    )
    members = materialize(inputs.scored_members(all_facets().alias("facets")))
    training = members.filter(_is_training_user("response_id"))
    if training.isEmpty():
        return create_local_df(spark, [], _PREDICTION_SCHEMA)
    model = (folder / "model").stage(
        lambda: city_classifiers.fit_discriminant(training)
    )
    holdout = members.filter(~_is_training_user("response_id"))
    return _write_prediction_report(
        city_classifiers.predict_by_discriminant(model, holdout),
        holdout,
        training,
        folder,
    )


def city_from_text(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    smoothing: float = 0.1,
) -> DataFrame:
    """Train a text classifier and predict the city of held-out members and non-member authors.

    Writes ``model``, ``predictions``, ``confusion`` and ``accuracy``.
    """
    inputs = Inputs(spark, data)
    folder = inputs.output(
        output, "statuses", "roster_lines", model="city_words", smoothing=smoothing
    )
    word_sets = city_classifiers.build_word_sets(inputs.spread_table("statuses"))
    users = materialize(word_sets.join(inputs.members(), "screen_name", "left"))
    training = users.filter(_is_training_user("number"))
    if training.isEmpty():
        return create_local_df(spark, [], _PREDICTION_SCHEMA)
    model = (folder / "model").stage(
        lambda: city_classifiers.fit_word_classifier(training, smoothing)
    )
    holdout = users.filter(~_is_training_user("number"))
    return _write_prediction_report(
        city_classifiers.predict_by_words(model, holdout), holdout, training, folder
    )


def personality_types(
    spark: SparkSession,
    data: DataPaths,
    output: Output = None,
    *,
    n_types: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster members into personality types so that cities can be compared by type distribution.

    Writes ``user_types``, ``type_centres`` and ``city_type_shares``.
    """
    inputs = Inputs(spark, data)
    folder = inputs.output(
        output, "roster_lines", "profile_responses", n_types=n_types, seed=seed
    )
    clustered_users = (folder / "user_types").stage(
        lambda: trait_space.cluster_users(inputs.member_vectors(), n_types, seed)
    )
    (folder / "type_centres").write_table(trait_space.type_centres(clustered_users))
    (folder / "city_type_shares").write_table(
        trait_space.compute_cluster_shares(clustered_users, n_types)
    )
    return clustered_users.drop("vector")


def city_principal_axes(
    spark: SparkSession, data: DataPaths, output: Output = None, *, n_axes: int = 2
) -> DataFrame:
    """Fit PCA on all members' trait vectors and project each city onto the principal components.

    Writes ``axes``: the trait loadings of each component, and the mean vector.
    """
    inputs = Inputs(spark, data)
    folder = inputs.output(output, "roster_lines", "profile_responses", n_axes=n_axes)
    vectors = materialize(inputs.member_vectors())
    components = (folder / "axes").stage(lambda: trait_space.fit_pca(vectors, n_axes))
    return trait_space.project_cities(vectors, components)


def city_families(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Build a dendrogram of cities by agglomerative clustering of their profiles."""
    return families.build_dendrogram(Inputs(spark, data).member_vectors())
