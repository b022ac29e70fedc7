"""Small synthetic document tables for testing the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits.execution import create_local_df

# Names that collide with the operators' intermediate columns or need escaping.
CONFLICTING_COLUMNS = (
    "version",
    "_result0",
    "others",
    "rank",
    "digest",
    "spans",
    "place",
    "set",
    "a.b",
    "x`y",
)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, adding each of ``CONFLICTING_COLUMNS`` with its name as its value."""
    return create_local_df(spark, rows, schema).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, asserting that the conflicting columns are unchanged and dropping them."""
    rows = df.toArrow().to_pylist()
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def select_columns(rows: Iterable[dict], *columns: str) -> list[tuple]:
    """Return the given columns as tuples in a deterministic order."""
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows that may contain nulls."""
    return sorted(rows, key=repr)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def passes_luhn(value: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for card numbers."""
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def generate_random_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` random words separated by spaces."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        edit_type = rng.choice(["replace", "add", "drop"])
        words[position : position + (edit_type != "add")] = (
            [] if edit_type == "drop" else [f"new{rng.randrange(10**6)}"]
        )
    return " ".join(words)
