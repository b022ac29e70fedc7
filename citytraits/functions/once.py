"""Helpers that prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def compute_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so downstream filters don't re-evaluate it.

    Catalyst pushes a filter through a projection by inlining the projected expression into the predicate.
    It cannot push a filter through the generator that produces the column.
    """
    return F.explode(F.array(expr))


def compute_all_once(**values: Column) -> Column:
    """Like ``compute_once``, but for multiple columns, each aliased to its keyword."""
    return F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in values.items()]))
    )


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, binding ``expr`` to a lambda variable so it is evaluated only once."""
    return F.transform(F.array(expr), func)[0]
