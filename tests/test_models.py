"""Test the ML jobs against single-machine reference solutions and holdout baselines."""

from __future__ import annotations

import collections
import itertools
import random
from pathlib import Path

import numpy as np
import pytest

from citytraits.execution import create_local_df
from citytraits.models import (
    city_classifiers,
    families,
    linear,
    text_traits,
    trait_space,
)
from citytraits.plans.inputs import Inputs
from tests.compare import assert_rows_equal, query_duckdb_rows, to_sorted_rows
from tests.rows import at, make_uniform_profile, status, write_tables

VECTOR_SCHEMA = "screen_name string, city string, vector array<double>"


@pytest.fixture(scope="module", autouse=True)
def start_iterative_jobs(runs, sample_tables, awkward_tables) -> None:
    for job, tables in itertools.product(
        ["lexicon_refit", "city_families"], [sample_tables, awkward_tables]
    ):
        runs.start(job, tables)


@pytest.fixture
def members(tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the names, cities and vectors of roster members that have a trait vector."""
    query = "SELECT screen_name, city, vector FROM trait_vectors JOIN members USING (screen_name)"
    return tuple(
        map(
            np.array,
            zip(
                *query_duckdb_rows(tables, "trait_vectors, members", query), strict=True
            ),
        )
    )


def write_two_city_tables(data_dir: Path, swap_label: str = "") -> Path:
    """Write input tables for two cities with different vocabularies and scores, including edge-case rows.

    ``swap_label`` selects the label, "city" or "score", that each held-out user takes from the other city.
    """
    rng = random.Random(0)
    lines = []
    posts = []
    responses = []
    for i in range(60):
        name = f"u{i}"
        city_index = i % 2
        is_held_out = i % 5 == 0
        lines.append(
            (
                "run.txt",
                f"{i},town{city_index ^ (is_held_out and swap_label == 'city')},{name}",
            )
        )
        base_score = 0.2 + 0.5 * (city_index ^ (is_held_out and swap_label == "score"))
        responses.append(
            (
                i,
                name,
                at(0),
                200,
                make_uniform_profile(
                    *[base_score + rng.random() / 10 for _ in range(5)]
                ),
            )
        )
        words = rng.choices(
            [["calm", "rain", "the"], ["bold", "sun", "the"]][city_index], k=40
        )
        posts += [
            status(2 * i, name, " ".join(words)),
            status(2 * i + 1, name, None, lang=None),
        ]
    posts += [
        *posts[:1] * 50,
        status(900, "wordless", "дом 123"),
        status(901, "outsider", "unheard words"),
    ]
    responses += [(900, "u1", at(9), 200, "{"), *responses[:3]]
    return write_tables(
        data_dir, roster_lines=lines * 2, statuses=posts, profile_responses=responses
    )


@pytest.mark.parametrize("job", ["city_from_traits", "city_from_text"])
def test_predicts_held_out_cities_without_label_leakage(runs, tmp_path, job):
    futures = [
        runs.start(
            job, write_two_city_tables(tmp_path / f"towns-{swap_label}", swap_label)
        )
        for swap_label in ("", "city")
    ]
    original, swapped = (to_sorted_rows(future.result()) for future in futures)
    assert {name for name, _, _ in original} - {"outsider"} == {
        f"u{i}" for i in range(0, 60, 5)
    }
    assert all(predicted == city for _, city, predicted in original if city)
    assert [(row[0], row[2]) for row in swapped] == [
        (row[0], row[2]) for row in original
    ]


def test_predicts_held_out_scores_without_label_leakage(runs, tmp_path):
    futures = [
        runs.start(
            "text_trait_model",
            write_two_city_tables(tmp_path / f"towns-{swap_label}", swap_label),
        )
        for swap_label in ("", "score")
    ]
    original, swapped = (to_sorted_rows(future.result()) for future in futures)
    assert {row[0] for row in original} == {"outsider"} | {
        f"u{i}" for i in range(0, 60, 5)
    }
    assert all(
        abs(predicted - actual) < 0.15
        for _, _, predicted, actual in original
        if actual is not None
    )
    assert_rows_equal([row[:3] for row in swapped], [row[:3] for row in original])


def test_text_model_beats_mean_baseline_on_held_out_scores(spark, runs, sample_tables):
    run_args = ("text_trait_model", sample_tables)
    predictions = to_sorted_rows(runs.result(*run_args))
    metrics = runs.stored(*run_args, "errors").collect()
    squared_errors = [
        (predicted - actual) ** 2
        for _, _, predicted, actual in predictions
        if actual is not None
    ]
    assert np.isclose(
        sum(squared_errors), sum(row["n"] * row["rmse"] ** 2 for row in metrics)
    )
    assert sum(squared_errors) <= 0.95**2 * sum(
        row["n"] * row["baseline_rmse"] ** 2 for row in metrics
    )

    query = "SELECT screen_name FROM current_answers WHERE response_id % 5 > 0"
    held_out_users = {row[0] for row in predictions}
    assert (
        not {
            name
            for (name,) in query_duckdb_rows(sample_tables, "current_answers", query)
        }
        & held_out_users
    )

    # The saved model must reproduce the job's predictions.
    features_df = text_traits.build_bag_of_words(
        Inputs(spark, sample_tables).table("statuses")
    )
    rescored_df = text_traits.predict_scores(
        runs.stored(*run_args, "model"), features_df
    )
    assert_rows_equal(
        [row for row in to_sorted_rows(rescored_df) if row[0] in held_out_users],
        [row[:3] for row in predictions],
    )


def test_refitted_lexicon_matches_closed_form_ridge(runs, tables):
    refit_rows = to_sorted_rows(runs.result("lexicon_refit", tables))
    term_frequencies = collections.defaultdict(dict)
    for name, term, frequency in query_duckdb_rows(
        tables, "term_shares", "SELECT screen_name, term, share FROM term_shares"
    ):
        term_frequencies[name][term] = frequency
    labels = query_duckdb_rows(
        tables, "current_scores", "SELECT facet, screen_name, score FROM current_scores"
    )

    for facet, rows in itertools.groupby(refit_rows, lambda row: row[0]):
        _, terms, _, weights, intercepts, counts = zip(*rows, strict=True)
        examples = [
            (term_frequencies[name], score)
            for label_facet, name, score in labels
            if label_facet == facet and name in term_frequencies
        ]
        x = np.array(
            [
                [frequencies.get(term, 0.0) for term in terms]
                for frequencies, _ in examples
            ]
        )
        y = np.array([score for _, score in examples])
        centred = x - x.mean(axis=0)
        expected_weights = np.linalg.solve(
            centred.T @ centred + 0.02 * np.eye(len(terms)), centred.T @ y
        )
        assert set(counts) == {len(y)}
        assert np.allclose(weights, expected_weights, atol=1e-6) and np.allclose(
            intercepts, y.mean() - x.mean(axis=0) @ expected_weights
        )
    query = (
        "SELECT facet, term FROM trait_lexicon SEMI JOIN current_scores USING (facet)"
    )
    entries = query_duckdb_rows(tables, "current_scores", query)
    assert [row[:2] for row in refit_rows] == entries != []
    assert (
        to_sorted_rows(runs.stored("lexicon_refit", tables, "lexicon"), "facet", "term")
        == entries
    )
    assert runs.stored("lexicon_refit", tables, "intercepts").count() == len(
        dict(entries)
    )


def test_sharded_gram_matrix_matches_dense_product(spark):
    dense = np.random.default_rng(0).random((50, 4)).round(0) * np.arange(1, 5)
    rows = [
        ("k", str(n), [(index, value) for index, value in enumerate(row) if value])
        for n, row in enumerate(dense)
    ]
    features_df = create_local_df(
        spark,
        rows,
        "key string, screen_name string, entries array<struct<index: int, value: double>>",
    )
    ((_, gram),) = linear.compute_gram_matrices(
        features_df, 4, rows_per_shard=7
    ).collect()
    assert np.array_equal(linear.to_matrix(gram), dense.T @ dense)


def test_ridge_matches_closed_form_per_key_with_large_feature_indexes(spark):
    rng = np.random.default_rng(1)
    dense = rng.random((40, 3)) * rng.integers(2, size=(40, 3))
    labels = dense @ [1, -2, 0] + rng.random(40)
    indexes = (0, 5000, 2**30)
    rows = [
        (
            "varied",
            [entry for entry in zip(indexes, row, strict=True) if entry[1]],
            label,
        )
        for row, label in zip(dense, labels, strict=True)
    ]
    rows += [
        ("single", [], 0.5),
        ("level", [(1, 0.3)], 0.1),
        ("level", [(1, 0.7)], 0.1),
    ]
    training_df = create_local_df(
        spark,
        rows,
        "key string, entries array<struct<index: int, value: double>>, label double",
    )
    centred = dense - dense.mean(axis=0)
    coefficients = np.linalg.solve(
        centred.T @ centred + 2 * np.eye(3), centred.T @ labels
    )
    weights = zip(
        (-1, *indexes),
        (labels.mean() - dense.mean(axis=0) @ coefficients, *coefficients),
        strict=True,
    )
    expected = [("varied", index, float(weight), 40) for index, weight in weights]
    expected += [("single", -1, 0.5, 1), ("level", -1, 0.1, 2), ("level", 1, 0.0, 2)]
    assert_rows_equal(linear.fit_ridge(training_df, 2.0, weights_at_once=4), expected)


def test_text_model_does_not_materialize_user_features_per_facet(
    spark, checkpoint_sizes
):
    users_df = spark.range(300).selectExpr("string(id) AS screen_name", "id")
    features_df = users_df.selectExpr(
        "screen_name",
        "array(named_struct('index', int(id % 2), 'value', 1D)) AS entries",
    )
    scores_df = users_df.selectExpr(
        "screen_name",
        "explode(array('f', 'g', 'h')) AS facet",
        "double(id % 2) AS score",
    )
    weights = {-1: 0.5, 0: -0.25, 1: 0.25}
    expected = [
        (facet, index, weight) for facet in "fgh" for index, weight in weights.items()
    ]
    assert_rows_equal(
        text_traits.fit_text_model(features_df, scores_df, penalty=150.0), expected
    )
    assert max(checkpoint_sizes) <= 300


def test_multi_target_ridge_matches_closed_form_with_missing_labels(spark):
    rng = np.random.default_rng(2)
    dense = rng.random((60, 3))
    labels = rng.random((60, 2))
    has_label = rng.random((60, 2)) < 0.7
    rows = [
        (
            [*enumerate(row)],
            [*itertools.compress(zip("ab", row_labels, strict=True), mask)],
        )
        for row, row_labels, mask in zip(dense, labels, has_label, strict=True)
    ]
    schema = "entries array<struct<index: int, value: double>>, labels array<struct<key: string, label: double>>"
    expected = []
    for key, target_labels, mask in zip("ab", labels.T, has_label.T, strict=True):
        x, y = dense[mask], target_labels[mask]
        centred = x - x.mean(axis=0)
        coefficients = np.linalg.solve(centred.T @ centred + np.eye(3), centred.T @ y)
        weights = enumerate(
            (y.mean() - x.mean(axis=0) @ coefficients, *coefficients), -1
        )
        expected += [(key, index, float(weight), len(y)) for index, weight in weights]
    assert_rows_equal(
        linear.fit_multi_target_ridge(
            create_local_df(spark, rows, schema), 1.0, weights_at_once=3
        ),
        expected,
    )


def test_bag_of_words_counts_full_timeline_and_deduplicates_statuses(spark):
    rows = [(i, "feed", "rain rain" if i % 5 else "Sun") for i in range(2500)]
    rows += [(-1, "ann", "sun, sun"), (-2, "ann", None), (-3, "mute", "123")]
    features_df = text_traits.build_bag_of_words(
        create_local_df(spark, rows * 2, "id bigint, screen_name string, text string")
    )
    expected = [
        ("ann", (2 / 32) ** 0.5),
        ("feed", (500 / 4530) ** 0.5),
        ("feed", (4000 / 4530) ** 0.5),
    ]
    assert_rows_equal(
        features_df.selectExpr("screen_name", "explode(entries.value)"), expected
    )


def test_text_models_learn_one_predictive_word_among_thousands_of_common_words(spark):
    common_words = " ".join(map("".join, itertools.product("abcdefghijklm", repeat=3)))
    rows = [
        (i, f"u{i}", common_words + " zebra" * 3000 * (i % 4 == 0)) for i in range(40)
    ]
    statuses_df = create_local_df(
        spark, rows, "id bigint, screen_name string, text string"
    ).selectExpr("*", "'en' AS lang")
    labels_df = statuses_df.filter("id > 1").selectExpr(
        "screen_name", "'f' AS facet", "double(id % 4 = 0) AS score"
    )
    features_df = text_traits.build_bag_of_words(statuses_df)
    scores_df = text_traits.predict_scores(
        text_traits.fit_text_model(features_df, labels_df, penalty=0.1), features_df
    )
    (_, _, positive_score), (_, _, negative_score) = to_sorted_rows(
        scores_df.filter("screen_name IN ('u0', 'u1')")
    )
    assert positive_score > 0.9 and negative_score < 0.1

    word_sets_df = city_classifiers.build_word_sets(statuses_df)
    training_df = word_sets_df.join(
        labels_df.selectExpr("screen_name", "string(score) AS city"), "screen_name"
    )
    model = city_classifiers.fit_word_classifier(training_df, smoothing=0.1)
    assert to_sorted_rows(city_classifiers.predict_by_words(model, word_sets_df))[
        :2
    ] == [("u0", "1.0"), ("u1", "0.0")]


def test_discriminant_learns_signal_in_last_of_300_facets(spark):
    scores = np.random.default_rng(2).random((600, 300))
    scores[:, -1] = scores[:, -1] / 10 + np.arange(600) % 2
    facet_names = [f"facet{i:03}" for i in range(300)]
    rows = [
        (str(user), f"town{user % 2}", list(zip(facet_names, user_scores, strict=True)))
        for user, user_scores in enumerate(scores)
    ]
    schema = "screen_name string, city string, facets array<struct<facet: string, score: double>>"
    users_df = create_local_df(spark, rows, schema)
    model = city_classifiers.fit_discriminant(
        users_df.filter("int(screen_name) >= 20"), facets_per_block=128
    )
    predictions_df = city_classifiers.predict_by_discriminant(
        model, users_df.filter("int(screen_name) < 20")
    )
    assert_rows_equal(predictions_df, [row[:2] for row in rows[:20]])


@pytest.mark.parametrize(
    ("job", "margin"), [("city_from_traits", 0.15), ("city_from_text", 0.1)]
)
def test_city_classifier_beats_majority_class_baseline(
    runs, sample_tables, job, margin
):
    labelled_rows = [
        row
        for row in to_sorted_rows(runs.result(job, sample_tables))
        if row[1] is not None
    ]
    (metrics,) = runs.stored(job, sample_tables, "accuracy").collect()
    assert np.isclose(
        metrics["accuracy"],
        np.mean([city == predicted for _, city, predicted in labelled_rows]),
    )
    assert metrics["accuracy"] >= metrics["baseline_accuracy"] + margin
    assert (
        sum(row["n"] for row in runs.stored(job, sample_tables, "confusion").collect())
        == metrics["n"]
        == len(labelled_rows)
    )


def test_saved_word_classifier_reproduces_predictions(spark, runs, sample_tables):
    predictions = to_sorted_rows(
        runs.result("city_from_text", sample_tables), "screen_name", "predicted_city"
    )
    word_sets_df = city_classifiers.build_word_sets(
        Inputs(spark, sample_tables).table("statuses")
    )
    rescored_df = city_classifiers.predict_by_words(
        runs.stored("city_from_text", sample_tables, "model"), word_sets_df
    )
    assert set(predictions) <= set(
        to_sorted_rows(rescored_df.select("screen_name", "predicted_city"))
    )


def test_personality_clusters_converge_and_explain_variance(runs, tables, members):
    names, cities, vectors = members
    rows = to_sorted_rows(runs.result("personality_types", tables))
    assert [row[:2] for row in rows] == list(zip(names, cities, strict=True))
    cluster_ids = np.array([row[2] for row in rows])
    distances = np.array([row[3] for row in rows])
    centroid_distances = np.linalg.norm(
        vectors[:, None]
        - [vectors[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)],
        axis=2,
    )
    assert np.allclose(distances, centroid_distances[np.arange(len(rows)), cluster_ids])
    assert np.mean(centroid_distances.argmin(axis=1) == cluster_ids) >= 0.98
    assert 1 - np.mean(distances**2) / vectors.var(axis=0).sum() >= 0.45
    assert runs.stored("personality_types", tables, "type_centres").count() == 6
    shares = runs.stored("personality_types", tables, "city_type_shares").collect()
    assert np.isclose(sum(row["share"] for row in shares), len(set(cities)))


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_clustering_finds_all_clusters_despite_many_duplicate_vectors(spark, distinct):
    rows = [
        (str(n), "rio", [max(n - 300, 0) / 1000] * 5) for n in range(300 + distinct)
    ]
    clustered_df = trait_space.cluster_users(
        create_local_df(spark, rows, VECTOR_SCHEMA), 6, seed=0
    )
    assert {
        cluster_id for (cluster_id,) in to_sorted_rows(clustered_df, "type_id")
    } == set(range(distinct))


def test_principal_axes_match_svd(runs, tables, members):
    _, cities, vectors = members
    centred = vectors - vectors.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    axes *= np.sign(axes[np.arange(5), np.abs(axes).argmax(axis=1)])[:, None]
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    expected = [
        (
            str(city),
            axis + 1,
            len(city_vectors),
            float(city_vectors.mean(axis=0) @ axes[axis]),
            float(variance_ratios[axis]),
        )
        for city in set(cities)
        for city_vectors in [centred[cities == city]]
        for axis in range(2)
    ]
    assert_rows_equal(
        to_sorted_rows(runs.result("city_principal_axes", tables)), expected
    )


def average_linkage(centroids: dict[str, np.ndarray]) -> list[tuple]:
    clusters = {city: [centroid] for city, centroid in centroids.items()}
    merges = []
    while len(clusters) > 1:
        distance, a, b = min(
            (
                round(
                    float(
                        np.mean(
                            [
                                np.linalg.norm(x - y)
                                for x in clusters[a]
                                for y in clusters[b]
                            ]
                        )
                    ),
                    9,
                ),
                a,
                b,
            )
            for a, b in itertools.combinations(sorted(clusters), 2)
        )
        clusters[a] += clusters.pop(b)
        merges.append((len(merges) + 1, a, b, distance, len(clusters[a])))
    return merges


def test_city_dendrogram_matches_average_linkage(runs, tables, members):
    _, cities, vectors = members
    centroids = {
        str(city): vectors[cities == city].mean(axis=0) for city in set(cities)
    }
    assert_rows_equal(
        to_sorted_rows(runs.result("city_families", tables)), average_linkage(centroids)
    )


def test_dendrogram_breaks_ties_by_city_name(spark):
    grid_points = zip("dbfacehg", itertools.product([0, 1], [0, 0, 1, 2]), strict=True)
    centroids = {name: np.array([x, y, 0.0, 0.0, 0.0]) for name, (x, y) in grid_points}
    users_df = create_local_df(
        spark,
        [(city, city, centroid) for city, centroid in centroids.items()],
        VECTOR_SCHEMA,
    )
    assert_rows_equal(families.build_dendrogram(users_df), average_linkage(centroids))


def test_similar_users_match_brute_force_knn(runs, tables):
    users = query_duckdb_rows(
        tables, "trait_vectors", "SELECT screen_name, vector FROM trait_vectors"
    )
    names, vectors = zip(*users, strict=True)
    knn_distances = np.sort(
        np.linalg.norm(np.array(vectors)[:, None] - vectors, axis=2), axis=1
    )[:, 1:6]
    expected = [
        (names[user], int(rank) + 1, float(distance))
        for (user, rank), distance in np.ndenumerate(knn_distances)
    ]
    assert_rows_equal(
        to_sorted_rows(
            runs.result("similar_users", tables), "screen_name", "place", "distance"
        ),
        expected,
    )
