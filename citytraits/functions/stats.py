"""Statistical expressions that handle degenerate groups safely."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def correlation(x: str, y: str) -> Column:
    """Return an aggregate for the Pearson correlation, which is null if either column is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def mean_vector(vector_col: str, n_dims: int) -> Column:
    """Return an aggregate for the element-wise mean of an array column."""
    return F.array(*[F.avg(F.col(vector_col)[dim]) for dim in range(n_dims)])


def euclidean(a: Column, b: Column | Sequence[float], n_dims: int) -> Column:
    """Return the Euclidean distance between two fixed-length vectors, unrolled to allow codegen."""
    return F.sqrt(sum_columns(F.pow(a[dim] - b[dim], 2) for dim in range(n_dims)))
