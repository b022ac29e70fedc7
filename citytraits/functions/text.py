"""Tokenization and city name normalization."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from citytraits.functions.once import bind_once

# Sentinel term that never equals a real token. When added to a text's tokens, it represents the whole
# text in a join or aggregation by term, so totals don't need a second pass over the texts.
WHOLE_TEXT = ""


def tokenize(text: Column | str) -> Column:
    """Lowercase the text and extract maximal runs of a-z. Null text returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("[a-z]+"), 0
    )


def map_word_counts(
    words: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``func(word, count, n_words)`` to each distinct word in an array, counting within the row."""

    def count_runs(sorted_words: Column) -> Column:
        boundaries = F.transform(
            sorted_words,
            lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i),
        )

        def map_runs(ends: Column) -> Column:
            def map_run(end: Column, i: Column) -> Column:
                return func(
                    F.get(sorted_words, end),
                    end - F.coalesce(F.get(ends, i - 1), F.lit(-1)),
                    F.size(sorted_words),
                )

            return F.transform(ends, map_run)

        return bind_once(
            F.filter(boundaries, lambda index: index.isNotNull()), map_runs
        )

    return bind_once(F.sort_array(words), count_runs)


def word_bucket(word: Column | str) -> Column:
    """Hash a word into one of 2^20 buckets, bounding both model size and per-author row size."""
    return F.pmod(F.hash(word), F.lit(1 << 20))


def normalize_city_name(name: Column | str) -> Column:
    """Trim and lowercase a city name to match the roster format."""
    return F.lower(F.trim(name))
