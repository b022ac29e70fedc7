"""Deduplicate runs of lines using a suffix array over line ids. No Python code runs on the executors.

A line that occurs only once cannot be part of a duplicate, so unique lines split documents into segments of
repeated lines. Only distinct segments enter the suffix array, so a heavily duplicated document or line costs
the same as a single copy. Joins on a line, segment, rank or LCP interval are salted, as these keys can be skewed.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytraits.execution import materialize, salted_join
from citytraits.functions.once import bind_once
from citytraits.llm import spans
from citytraits.llm.documents import (
    KEY,
    Materializer,
    select_docs_with_id,
    scratch_tables,
    with_results,
)
from citytraits.llm.suffix_array import (
    build_lcp_array,
    with_running_aggregate,
    sort_suffixes,
)

_LINE_KEY = ("hash_a", "hash_b")
_SIZE_COLUMNS = ("chars", "to_word")
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int | None = None
) -> DataFrame:
    """Return duplicate runs of lines as ``doc_id, version, first_line, end_line, source_doc_id, source_line``.

    Lines are split on LF, compared exactly and numbered from 0; positions are ordered by id, then line.
    A duplicate starts wherever the lines through the next one with a letter or digit also occur at an earlier
    position, in any document. Its source is the earliest such position, and it extends for as long as the two
    match. A repeated line containing a word is therefore a duplicate regardless of length, while a line of only
    whitespace and symbols counts only as part of a run containing a word. Nested duplicates are omitted.

    A duplicate must have at least ``min_lines`` lines. If ``min_chars`` is set, that minimum character count,
    including line breaks, replaces the word requirement.
    """
    if min_lines < 1:
        raise ValueError(f"min_lines must be at least 1, not {min_lines}.")
    with scratch_tables(docs.sparkSession) as store:
        segments = store(_find_repeated_segments(select_docs_with_id(docs), store))
        first_occurrence = F.min(F.struct(*KEY, "first_line")).alias("sequence")
        sizes = [F.any_value(name).alias(name) for name in _SIZE_COLUMNS]
        sequences = store(segments.groupBy("line_ids").agg(first_occurrence, *sizes))
        block_size = (
            math.isqrt(sequences.agg(F.sum(F.size("line_ids"))).first()[0] or 0) + 2
        )
        ranked = sort_suffixes(
            _build_suffixes(sequences, min_lines, min_chars), block_size, store
        )
        matches = _find_earliest_matches(
            store(build_lcp_array(ranked, store).filter("need <= length")),
            block_size,
            store,
        )
        matched_suffixes = salted_join(
            ranked.select("sequence", "offset", "rank"), matches, ["rank"]
        )
        occurrences = salted_join(
            segments.drop(*_SIZE_COLUMNS), sequences.drop(*_SIZE_COLUMNS), ["line_ids"]
        ).drop("line_ids")
        return materialize(
            _maximal_duplicate_spans(
                salted_join(store(occurrences), matched_suffixes, ["sequence"])
            )
        )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int | None = None
) -> DataFrame:
    """Remove lines found by ``find_repeated_runs`` from ``text``, and add ``n_lines``, ``n_removed`` and ``n_runs``.

    The first occurrence is always kept. A document whose lines are all removed is returned with empty text.
    Null text stays null and has no lines; empty text counts as one blank line.
    """
    run = F.struct("first_line", "end_line")
    runs = (
        find_repeated_runs(docs, min_lines, min_chars)
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )
    return with_results(
        docs,
        runs,
        lambda row: _remove_line_spans(
            row["runs"]["first_line"], row["runs"]["end_line"]
        ),
    )


def _find_repeated_segments(texts: DataFrame, store: Materializer) -> DataFrame:
    """Return each maximal segment of repeated lines, with its ``line_ids`` and line lengths (``chars``).

    For each line, ``to_word`` is the number of lines from that position needed to include a word. If the rest
    of the segment has no word, it is null or extends past the end of the segment.
    """

    def describe_line(line: Column) -> Column:
        hashes = [
            F.xxhash64(F.lit(seed), line).alias(name)
            for seed, name in enumerate(_LINE_KEY)
        ]
        has_word = line.rlike(_LETTER_OR_DIGIT).alias("has_word")
        return F.struct(*hashes, (F.length(line) + 1).alias("chars"), has_word)

    hashed = texts.select(
        *KEY, F.transform(F.split("text", "\n"), describe_line).alias("lines")
    ).dropDuplicates(KEY)
    lines = store(
        hashed.select(*KEY, F.posexplode("lines").alias("line_no", "line")).select(
            *KEY, "line_no", "line.*"
        )
    )
    repeated = lines.groupBy(*_LINE_KEY).count().filter("count > 1")
    # Materialize before use, since a retried task could assign different line ids.
    dictionary = store(
        repeated.select(*_LINE_KEY, F.monotonically_increasing_id().alias("line_id"))
    )
    reverse_window = (
        Window.partitionBy(*KEY)
        .orderBy(F.desc("line_no"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segment_id = F.col("line_no") + F.row_number().over(reverse_window)
    lines_to_word = (
        F.min(F.when(F.col("has_word"), F.col("line_no"))).over(reverse_window)
        - F.col("line_no")
        + 1
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("line_no", "line_id", *_SIZE_COLUMNS))
    )
    return (
        salted_join(lines, dictionary, _LINE_KEY)
        .withColumns({"stretch": segment_id, "to_word": lines_to_word})
        .groupBy(*KEY, "stretch")
        .agg(F.min("line_no").alias("first_line"), sorted_lines.alias("lines"))
        .select(
            *KEY,
            "first_line",
            F.col("lines.line_id").alias("line_ids"),
            "lines.chars",
            "lines.to_word",
        )
    )


def _build_suffixes(
    sequences: DataFrame, min_lines: int, min_chars: int | None
) -> DataFrame:
    """Return every suffix with ``need``, the number of lines it must match to count as a duplicate.

    ``need`` is null or exceeds the suffix length if the suffix cannot qualify.
    """

    def make_accumulator(lines: Column, chars: Column) -> Column:
        return F.struct(lines.alias("lines"), chars.alias("chars"))

    def add_line(acc: Column, chars: Column) -> Column:
        updated = make_accumulator(acc["lines"] + 1, acc["chars"] + chars)
        return F.when(acc["chars"] < min_chars, updated).otherwise(acc)

    def get_required_lines(acc: Column) -> Column:
        return F.when(
            acc["chars"] >= min_chars, F.greatest(acc["lines"], F.lit(min_lines))
        )

    def build_suffix(symbol: Column, offset: Column) -> Column:
        length = F.size("line_ids") - offset
        if min_chars is None:
            lines_to_word = F.get("to_word", offset)
            required_lines = F.when(
                lines_to_word.isNotNull(), F.greatest(lines_to_word, F.lit(min_lines))
            )
        else:
            line_lengths = _part(
                F.col("chars"), offset + 1, F.least(length, F.lit(min_chars))
            )
            required_lines = F.aggregate(
                line_lengths,
                make_accumulator(F.lit(0), F.lit(0)),
                add_line,
                get_required_lines,
            )
        return F.struct(
            offset.alias("offset"),
            symbol.alias("symbol"),
            length.alias("length"),
            required_lines.alias("need"),
        )

    return sequences.select("sequence", F.inline(F.transform("line_ids", build_suffix)))


def _find_earliest_matches(
    entries: DataFrame, block_size: int, store: Materializer
) -> DataFrame:
    """For each ``rank``, return the ``source`` of its LCP interval and their common prefix length (``shared``).

    An interval continues while adjacent suffixes share the required number of lines, and its source is its
    earliest suffix. The LCP of two suffixes is the minimum LCP of the adjacent pairs between them.
    """
    interval_start = F.when(F.col("lcp_before") < F.col("need"), F.col("rank"))
    entries = with_running_aggregate(
        entries.withColumn("opening", interval_start),
        ["bucket"],
        "rank",
        F.max,
        "opening",
        block_size,
    )
    entries = store(
        entries.withColumnRenamed("running", "interval").drop(
            "bucket", "opening", "need"
        )
    )
    sources = entries.groupBy("interval").agg(
        F.min(F.struct("sequence", "offset", "rank")).alias("source")
    )
    rank_diff = F.col("rank") - F.col("source.rank")
    lcp_toward_source = F.when(rank_diff > 0, F.col("lcp_before")).when(
        rank_diff < 0, F.col("lcp_after")
    )
    sides = salted_join(entries, sources, ["interval"]).select(
        F.struct("interval", (rank_diff > 0).alias("after")).alias("side"),
        "rank",
        "source",
        F.abs(rank_diff).alias("distance"),
        lcp_toward_source.otherwise(F.col("length")).alias("lcp"),
    )
    match_lengths = with_running_aggregate(
        sides, ["side"], "distance", F.min, "lcp", block_size
    )
    return match_lengths.select("rank", "source", F.col("running").alias("shared"))


def _maximal_duplicate_spans(matches: DataFrame) -> DataFrame:
    first_line = F.col("first_line") + F.col("offset")
    duplicates = matches.filter(
        (F.struct(*KEY, "first_line") != F.col("source.sequence"))
        | (F.col("offset") != F.col("source.offset"))
    ).select(
        *KEY,
        first_line.alias("first_line"),
        (first_line + F.col("shared")).alias("end_line"),
        F.col("source.sequence.doc_id").alias("source_doc_id"),
        (F.col("source.sequence.first_line") + F.col("source.offset")).alias(
            "source_line"
        ),
    )
    return spans.drop_nested(duplicates, KEY, "first_line", "end_line")


def _part(values: Column, position: Column, size: Column) -> Column:
    """Slice an array without ``slice``, which would copy the whole array on every call inside a lambda."""
    return F.transform(
        F.array_repeat(position, size), lambda start, i: F.get(values, start + i - 1)
    )


def _remove_line_spans(starts: Column, ends: Column) -> dict[str, Column]:
    def get_remaining_lines(lines: Column) -> Column:
        return spans.between(starts, ends, F.size(lines), partial(_part, lines))

    text = F.col("text").cast("string")
    deduplicated_text = F.array_join(
        F.flatten(bind_once(F.split(text, "\n"), get_remaining_lines)), "\n"
    )
    n_newlines = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit("\n"), F.lit(""))
    )
    return {
        "text": F.when(starts.isNull(), text).otherwise(deduplicated_text),
        "n_lines": F.coalesce(n_newlines + 1, F.lit(0)).cast("bigint"),
        "n_removed": spans.covered_length(starts, ends),
        "n_runs": F.coalesce(F.array_size(starts), F.lit(0)).cast("bigint"),
    }
