"""HTTP status code classification for service calls. A call that timed out has a null status code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = 200
NOT_FOUND = 404
TOO_MANY_REQUESTS = 429


def classify_status_code(status_col: str) -> Column:
    """Map a status code to ``ok``, ``rate_limited`` or ``not_found``, defaulting to ``error``."""
    return (
        F.when(F.col(status_col) == OK, "ok")
        .when(F.col(status_col) == TOO_MANY_REQUESTS, "rate_limited")
        .when(F.col(status_col) == NOT_FOUND, "not_found")
        .otherwise("error")
    )


def is_success() -> Column:
    """Return a null-safe check that ``http_code`` is 200."""
    return F.col("http_code").eqNullSafe(OK)
