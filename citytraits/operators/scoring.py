"""Score documents with a caller-supplied function."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytraits.functions.http import OK
from citytraits.functions.traits import TRAITS, drop_trait_field
from citytraits.operators.responses import parse_responses

# Takes a document as JSON and returns a profile tree as JSON. It runs on the executors.
Scorer = Callable[[str], str]

RESULT_SCHEMA = (
    "screen_name string, city string, n_items int, outcome string,"
    " traits array<struct<facet: string, score: double>>, body string, error string"
)
ATTEMPT_SCHEMA = (
    "screen_name string, city string, n_items int, body string, error string"
)
USERS_PER_CHUNK = 200


def attempt(scorer: Scorer, request: dict) -> dict:
    """Call ``scorer`` on a request's ``document``. Exceptions are recorded in ``error`` and fail only this request."""
    try:
        # The encode/decode round trip rejects a response that is not a string or cannot be encoded as UTF-8.
        return request | {"body": scorer(request["document"]).encode().decode()}
    except Exception as exc:
        return request | {"error": ascii(exc)}


def results_of(attempts: DataFrame) -> DataFrame:
    """Extract the key facets from each response. ``outcome`` is ``error`` if the attempt failed or has no facets."""
    has_facets = F.size("facets") > 0
    return parse_responses(attempts.withColumn("http_code", F.lit(OK))).select(
        "screen_name",
        "city",
        "n_items",
        F.when(has_facets, "ok").otherwise("error").alias("outcome"),
        F.when(has_facets, drop_trait_field("facets")).alias("traits"),
        "body",
        F.when(~has_facets, F.coalesce("error", "reason")).alias("error"),
    )


def dry_run_scorer(document: str) -> str:
    """Return a well-formed profile computed from text length alone, for smoke-testing a deployment.

    Like a real model, it rejects documents that are too short: fewer than three items raises ``ValueError``.
    """
    items = json.loads(document)["contentItems"]
    if len(items) < 3:
        raise ValueError(f"{len(items)} items are too few to score")
    length = sum(len(item["content"] or "") for item in items)
    traits = [
        {
            "id": trait,
            "children": [
                {
                    "id": f"{trait}_f{index}",
                    "percentage": (length * factor + index) % 101 / 100,
                }
                for index in range(6)
            ],
        }
        for factor, trait in enumerate(TRAITS, start=1)
    ]
    return json.dumps({"tree": {"children": [{"children": [{"children": traits}]}]}})
