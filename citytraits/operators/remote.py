"""Call external services from the executors.

These operators have side effects, so write their result to a table before using it.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citytraits import limits
from citytraits.functions.http import NOT_FOUND, OK, TOO_MANY_REQUESTS
from citytraits.functions.utc import MICROS_PER_SECOND
from citytraits.operators.calls import get_latest_calls
from citytraits.operators.ordering import with_place
from citytraits.sources.journal import check_speculation_disabled
from citytraits.sources.services import (
    ServiceResponse,
    Clock,
    ScoringService,
    TimelineService,
)

# Landed calls can be read as both ``fetch_log`` and ``timeline_pages``.
CALL_SCHEMA = (
    "call_id bigint, page_id bigint, screen_name string, app string, requested_at timestamp,"
    " fetched_at timestamp, page_no int, http_code int, body string, finished boolean"
)
# Landed responses can be read as ``profile_responses``.
RESPONSE_SCHEMA = "response_id bigint, screen_name string, scored_at timestamp, http_code int, body string, interrupted boolean"
SEND_SCHEMA = (
    "screen_name string, micros bigint, http_code int, body string, interrupted boolean"
)

USERS_PER_WINDOW = limits.RATE_LIMIT // limits.PAGES_PER_USER

_RAW_CALL_SCHEMA = pa.schema(
    {
        "screen_name": pa.string(),
        "app": pa.string(),
        "micros": pa.int64(),
        "page_no": pa.int32(),
        "http_code": pa.int32(),
        "body": pa.string(),
        "finished": pa.bool_(),
    }
)


def get_unfetched_members(
    members: DataFrame, fetch_log: DataFrame, landed_calls: DataFrame
) -> DataFrame:
    """Return members whose timeline is neither fully fetched nor a 404 in ``fetch_log`` or ``landed_calls``."""
    is_complete = (F.col("last_code") == OK) & (
        F.col("page_no") == limits.PAGES_PER_USER
    )
    finished_users = get_latest_calls(fetch_log).where(
        is_complete | (F.col("last_code") == NOT_FOUND)
    )
    return members.join(finished_users, "screen_name", "left_anti").join(
        landed_calls.where("finished"), "screen_name", "left_anti"
    )


def assign_to_apps(users: DataFrame, n_apps: int, tasks_per_app: int) -> DataFrame:
    """Assign users, in roster order, to an app's rate-limit ``window`` and to one of its partitions (``lane``)."""
    batch_index = F.floor((F.col("place") - 1) / USERS_PER_WINDOW)
    return with_place(
        users.select("screen_name", "number"), [], ["number", "screen_name"]
    ).select(
        "screen_name",
        "place",
        (batch_index % n_apps + n_apps * (F.col("place") % tasks_per_app))
        .cast("int")
        .alias("lane"),
        F.floor(batch_index / n_apps).alias("window"),
    )


def fetch_timelines(
    assignments: DataFrame,
    service: TimelineService,
    apps: Sequence[str],
    tasks_per_app: int,
    clock: Clock,
) -> DataFrame:
    """Fetch timeline pages for the assigned users, with one task per ``lane``.

    ``window`` is zero-based, and a task sleeps on ``clock`` for one batch pause per window it advances. The first
    HTTP 429 skips the task's remaining users in that window. A retried task makes no calls, since the failed
    attempt may have used up its quota. In both cases, skipped users produce no rows.
    """

    def fetch_until_rate_limited(users: Iterable[dict]) -> Iterator[dict]:
        for user in users:
            for call in _fetch_user(
                service, apps[user["lane"] % len(apps)], user["screen_name"], clock
            ):
                yield call
                if call["http_code"] == TOO_MANY_REQUESTS:
                    return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        current_window = 0
        users = (
            user for batch in batches if is_first_attempt for user in batch.to_pylist()
        )
        for window, window_users in itertools.groupby(
            users, lambda user: user["window"]
        ):
            if window > current_window:
                clock.sleep((window - current_window) * limits.BATCH_PAUSE_SECONDS)
                current_window = window
            yield pa.RecordBatch.from_pylist(
                list(fetch_until_rate_limited(window_users)), _RAW_CALL_SCHEMA
            )

    check_speculation_disabled(assignments.sparkSession)
    # The id breaks ties between calls with the same timestamp, so its low bits hold the page number.
    call_id = F.shiftleft(F.shiftright(_row_id(), 8), 8) + F.col("page_no")
    timestamp = F.timestamp_micros("micros")
    return (
        assignments.repartitionById(len(apps) * tasks_per_app, "lane")
        .sortWithinPartitions("place")
        .mapInArrow(fetch_partition, from_arrow_schema(_RAW_CALL_SCHEMA))
        .withColumns(
            {
                "call_id": call_id,
                "page_id": call_id,
                "requested_at": timestamp,
                "fetched_at": timestamp,
            }
        )
    )


def send(service: ScoringService, clock: Clock, request: dict) -> dict:
    """Send a request's ``document`` to the scoring service and return a ``SEND_SCHEMA`` record."""
    return (
        request
        | service.profile(request["document"])._asdict()
        | {"micros": _now_micros(clock), "interrupted": False}
    )


def interrupted(clock: Clock, request: dict) -> dict:
    """Return a placeholder response for an interrupted request that may already have been sent."""
    return request | {"micros": _now_micros(clock), "interrupted": True}


def as_responses(sends: DataFrame) -> DataFrame:
    """Convert ``SEND_SCHEMA`` rows to scoring responses by adding ``response_id`` and ``scored_at``."""
    return sends.withColumns(
        {"response_id": _row_id(), "scored_at": F.timestamp_micros("micros")}
    )


def _fetch_user(
    service: TimelineService, app: str, screen_name: str, clock: Clock
) -> Iterator[dict]:
    """Paginate backwards from the newest status until the page limit, an empty page or a failure."""
    max_id = None
    for page_no in range(1, limits.PAGES_PER_USER + 1):
        micros = _now_micros(clock)
        response = service.page(app, screen_name, limits.PAGE_SIZE, max_id)
        status_ids = _parse_status_ids(response)
        is_complete = status_ids is not None and (
            not status_ids or page_no == limits.PAGES_PER_USER
        )
        call = {
            "screen_name": screen_name,
            "app": app,
            "micros": micros,
            "page_no": page_no,
        }
        yield call | response._asdict() | {
            "finished": is_complete or response.http_code == NOT_FOUND
        }
        if not status_ids:
            return
        max_id = min(status_ids) - 1


def _parse_status_ids(response: ServiceResponse) -> list[int] | None:
    """Return the status ids on a page, or None if the call failed or the body is not a JSON array."""
    try:
        page = json.loads(response.body or "") if response.http_code == OK else None
    except ValueError:
        return None
    if not isinstance(page, list):
        return None
    return [
        status["id"]
        for status in page
        if isinstance(status, dict) and type(status.get("id")) is int
    ]


def _now_micros(clock: Clock) -> int:
    return int(clock.now() * MICROS_PER_SECOND)


def _row_id() -> Column:
    """Return a hash-based row id, which avoids sharing a counter between tasks or runs."""
    return F.shiftrightunsigned(F.xxhash64("screen_name", "micros"), 1)
