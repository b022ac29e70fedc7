"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of -1 and 1 values. Each bit splits the languages into two classes and has its
own naive Bayes classifier on hashed letter n-grams. The predicted language is the one whose codeword has the
lowest loss against the classifier margins, which tolerates a few misclassified bits. Each bit's loss is
weighted by its accuracy for that language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytraits.execution import create_local_df, materialize
from citytraits.llm.batches import make_text_udf
from citytraits.llm.documents import text_or_empty, with_struct_fields
from citytraits.llm.words import unique_counts

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)
_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Added to every per-class feature probability so that a single rare n-gram cannot dominate a prediction.
_SMOOTHING = 1e-5
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_RANDOM_CODES = 200
_MAX_MARGIN = 3.0
# Inverse softmax temperature: controls how quickly the score drops as the loss increases.
_SHARPNESS = 5.0


@dataclass(frozen=True)
class LanguageModel:
    """Fitted ECOC language classifier.

    ``codewords`` and ``loss_weights`` have shape (languages, bits); ``weights`` has shape (features, bits).
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    loss_weights: np.ndarray


def fit_language_model(
    labelled: DataFrame, calibration_rows: int = 1000, max_languages: int = 500
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows where either is null or the text has no letters.

    N-grams are counted over all rows, including duplicates. Each bit's margin scale and the loss weights are
    fitted on at most ``calibration_rows`` distinct texts per language. Raises ``ValueError`` for more than
    ``max_languages`` languages, which bounds the size of the model that is collected and broadcast.
    """
    rows = labelled.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    ).dropna()
    counts = rows.mapInArrow(_count_by_language, "lang string, feature int, n long")
    counts = materialize(counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(
        F.sum(F.when(F.col("feature") > 0, F.col("n"))), F.min_by("n", "feature")
    )
    totals = sorted(totals.dropna().limit(max_languages + 1).collect())
    if len(totals) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    languages = [lang for lang, _, _ in totals]
    codewords = build_codebook(len(totals))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codewords,
            np.zeros((1 << _FEATURE_BITS, 0)),
            np.zeros(0),
            codewords,
        )
    weights = _log_odds(
        counts, languages, codewords, np.array([n_ngrams for _, n_ngrams, _ in totals])
    )
    sample = _sample_by_language(
        rows, {lang: n_texts for lang, _, n_texts in totals}, calibration_rows
    )
    return _calibrate_model(languages, codewords, weights, sample)


def predict_languages(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.25
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, the ``runner_up`` language and an ``ambiguous`` flag.

    Each prediction depends only on the row's ``text``. It is ambiguous if the two lowest losses differ by less
    than ``min_gap``; ties are broken alphabetically. Null texts and texts without letters get ``und`` with
    score 0, as does every text if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: list[bytes]) -> list[tuple]:
        local_model = LanguageModel(**broadcast_model.value)
        return [
            nearest_codeword(
                local_model, _compute_margins(text, local_model.weights), min_gap
            )
            for text in texts
        ]

    return with_struct_fields(
        docs, make_text_udf(predict, _PREDICTION_SCHEMA)(text_or_empty())
    )


def build_codebook(n_languages: int) -> np.ndarray:
    """Build a -1/1 code matrix: exhaustive for a few languages, otherwise the best separated of several random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(n_languages)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.repeat(
        2 * (np.arange(n_languages)[:, None] % 2) - 1, n_bits, axis=1
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODES))
    return min(codes, key=lambda code: np.triu(code @ code.T.astype(float), 1).max())


def nearest_codeword(
    model: LanguageModel, margins: np.ndarray | None, min_gap: float
) -> tuple:
    """Decode one text's margins into its language, score, runner-up and ambiguity flag."""
    if margins is None or not model.languages:
        return UNDETERMINED, 0.0, None, True
    if len(model.languages) == 1:
        return model.languages[0], 1.0, None, False
    margins = np.clip(margins + model.intercepts, -_MAX_MARGIN, _MAX_MARGIN)
    losses = (model.loss_weights * np.exp(-model.codewords * margins)).sum(axis=1)
    best, second = np.argsort(losses, kind="stable")[:2]
    score = 1 / np.exp(_SHARPNESS * (losses[best] - losses)).sum()
    return (
        model.languages[best],
        float(score),
        model.languages[second],
        bool(losses[second] - losses[best] < min_gap),
    )


def _ngram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed n-gram feature ids (never 0) and counts. All non-letters map to the same separator."""
    characters = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<U1"
    )
    letters = characters.view("<u4") * np.strings.isalpha(characters)
    ngrams = [letters * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(
            (ngrams[-1][:-1] * np.uint32(2 * length + 1) + letters[length:])
            * (_HASH_MULTIPLIER + 2 * length)
        )
    hashes = np.concatenate(ngrams)
    return unique_counts(np.maximum(hashes[hashes > 0] >> 32 - _FEATURE_BITS, 1))


def _compute_margins(text: bytes, weights: np.ndarray) -> np.ndarray | None:
    features, counts = _ngram_counts(text)
    return counts / counts.sum() @ weights[features] if len(features) else None


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per language for each batch. Feature 0 holds the number of texts."""
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        texts = batch["text"].cast(pa.large_binary())
        for lang_index, lang in enumerate(labels.dictionary):
            rows = np.flatnonzero(labels.indices.to_numpy() == lang_index)
            totals = np.zeros(1 << _FEATURE_BITS, np.int64)
            totals[0] = len(rows)
            for row in rows:
                features, counts = _ngram_counts(texts[row].as_py())
                totals[features] += counts
            nonzero = np.flatnonzero(totals).astype(np.int32)
            yield pa.record_batch(
                [pa.repeat(lang, len(nonzero)), nonzero, totals[nonzero]],
                ["lang", "feature", "n"],
            )


def _log_odds(
    counts: DataFrame, languages: list[str], codewords: np.ndarray, n_ngrams: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood ratio for each feature and bit, weighting languages equally within each class."""
    class_masks = np.hstack([codewords > 0, codewords < 0])
    lang_weights = class_masks / class_masks.sum(axis=0) / n_ngrams[:, None]
    rows = zip(languages, lang_weights.tolist(), strict=True)
    lookup = create_local_df(
        counts.sparkSession, rows, "lang string, part array<double>"
    )
    class_probs = F.array(
        *[F.sum(F.col("n") * F.col("part")[i]) for i in range(class_masks.shape[1])]
    ).alias("shares")
    pooled = (
        counts.filter("feature > 0")
        .join(F.broadcast(lookup), "lang")
        .groupBy("feature")
        .agg(class_probs)
        .toArrow()
    )
    positive, negative = np.hsplit(
        np.log(np.array(pooled["shares"].to_pylist()) + _SMOOTHING), 2
    )
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    weights[pooled["feature"].to_numpy()] = positive - negative
    return weights


def _sample_by_language(
    rows: DataFrame, n_texts: dict[str, int], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts per language by lowest hash, filtering out high hashes before ranking."""

    def lookup_by_language(values: dict[str, float]) -> Column:
        return F.try_element_at(
            F.map_from_arrays(F.lit([*values]), F.lit([*values.values()])),
            F.col("lang"),
        )

    uniform_hash = F.xxhash64("text") / 2.0**64 + 0.5
    candidates = rows.filter(
        uniform_hash
        <= lookup_by_language(
            {lang: 2 * max_rows / count for lang, count in n_texts.items()}
        )
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(uniform_hash))
    return candidates.withColumn("place", rank).filter(F.col("place") <= max_rows)


def _calibrate_model(
    languages: list[str], codewords: np.ndarray, weights: np.ndarray, sample: DataFrame
) -> LanguageModel:
    """Scale each bit so its two classes have mean margins of -1 and 1, and weight it by per-language accuracy."""
    margins_udf = make_text_udf(
        lambda texts: [_compute_margins(text, weights) for text in texts],
        "array<double>",
    )
    rows = (
        sample.select("lang", "place", margins_udf("text").alias("margins"))
        .toArrow()
        .drop_null()
        .sort_by("place")
    )
    n_bits = codewords.shape[1]
    labels = np.array(rows["lang"].to_pylist(), object)
    sample_margins = np.array(rows["margins"].to_pylist()).reshape(-1, n_bits)
    by_language = [sample_margins[labels == lang] for lang in languages]
    # Fall back to the codeword as the mean margin for languages with no sampled texts.
    means = np.array(
        [
            margins.mean(axis=0) if len(margins) else codeword
            for margins, codeword in zip(by_language, codewords, strict=True)
        ]
    )
    pos_mean, neg_mean = (
        np.mean(means, axis=0, where=mask) for mask in (codewords > 0, codewords < 0)
    )
    scales = np.divide(
        2, pos_mean - neg_mean, out=np.ones(n_bits), where=pos_mean > neg_mean
    )
    intercepts = -(pos_mean + neg_mean) / 2 * scales
    accuracies = np.array(
        [
            (((margins * scales + intercepts) * codeword > 0).sum(axis=0) + 1)
            / (len(margins) + 2)
            for margins, codeword in zip(by_language, codewords, strict=True)
        ]
    )
    loss_weights = accuracies / accuracies.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        codewords,
        (weights * scales).astype(np.float32),
        intercepts,
        loss_weights,
    )
