"""Analysis of the timeline service call log: outcomes, retries and rate limiting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits import limits
from citytraits.functions import utc
from citytraits.functions.http import (
    NOT_FOUND,
    OK,
    TOO_MANY_REQUESTS,
    classify_status_code,
)
from citytraits.operators.ordering import (
    as_of_join,
    latest_per_key,
    with_previous,
    with_running_sums,
)

_CALL_ORDER = ["requested_at", "call_id"]


def get_latest_calls(fetch_log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``last_code`` and ``last_outcome`` per user in the log, plus any extra aggregates over their calls."""
    calls = fetch_log.select(
        "screen_name", *_CALL_ORDER, "page_no", F.col("http_code").alias("last_code")
    )
    latest_calls = latest_per_key(calls, ["screen_name"], _CALL_ORDER, *extra_aggs)
    return latest_calls.withColumn(
        "last_outcome", classify_status_code("last_code")
    ).drop(*_CALL_ORDER)


def audit_rate_limit(
    fetch_log: DataFrame,
    limit: int = limits.RATE_LIMIT,
    window_seconds: int = limits.RATE_WINDOW_SECONDS,
) -> DataFrame:
    """Annotate each call with its app's call count in the trailing window ending at that call.

    Each call emits a +1 delta when it is made and a -1 delta when it leaves the window.
    The count is the running sum of these deltas, which avoids a sliding window frame for high-volume apps.
    """
    calls = fetch_log.select("call_id", "app", "requested_at", "http_code").distinct()
    deltas = F.array(
        F.struct("requested_at", F.lit(1).alias("change")),
        F.struct(
            utc.plus_seconds("requested_at", window_seconds).alias("requested_at"),
            F.lit(-1).alias("change"),
        ),
    )
    net_deltas = (
        calls.select("app", F.inline(deltas))
        .groupBy("app", "requested_at")
        .agg(F.sum("change").alias("change"))
    )
    window_counts = with_running_sums(
        net_deltas, ["app"], ["requested_at"], n_in_window=F.col("change")
    )
    return calls.join(window_counts, ["app", "requested_at"]).select(
        *calls.columns,
        "n_in_window",
        (F.col("n_in_window") > limit).alias("over_limit"),
        F.col("http_code").eqNullSafe(TOO_MANY_REQUESTS).alias("refused"),
    )


def count_calls_per_window(calls: DataFrame, slide_seconds: int) -> DataFrame:
    """Count already deduplicated ``calls`` per app and sliding window, setting ``alert`` above the rate limit."""
    window = F.window(
        "requested_at",
        f"{limits.RATE_WINDOW_SECONDS} seconds",
        f"{slide_seconds} seconds",
    )
    counts = calls.groupBy("app", window).agg(
        F.count("*").alias("n_calls"),
        F.count_if(F.col("http_code") == TOO_MANY_REQUESTS).alias("n_rate_limited"),
        F.count_if(F.col("http_code").isNull()).alias("n_timeouts"),
    )
    is_over_limit = F.col("n_calls") > limits.RATE_LIMIT
    return counts.withColumns(
        {"window_start": F.col("window.start"), "alert": is_over_limit}
    ).drop("window")


def find_failure_streaks(fetch_log: DataFrame) -> DataFrame:
    """Find each user's streaks of consecutive failed calls and the response, if any, that ended each one.

    A streak's failures and the call that ends it are grouped by the preceding OK or NOT_FOUND call.
    """
    http_code = F.col("http_code")
    is_terminal = F.coalesce(http_code.isin(OK, NOT_FOUND), F.lit(False))
    calls = fetch_log.select("screen_name", *_CALL_ORDER, "http_code").distinct()
    streaks = (
        with_previous(
            calls,
            ["screen_name"],
            _CALL_ORDER,
            after_call=F.when(is_terminal, F.col("call_id")),
        )
        .groupBy("screen_name", "after_call")
        .agg(
            F.min(F.when(~is_terminal, F.struct(*_CALL_ORDER))).alias("first"),
            F.count_if(~is_terminal).alias("n_failures"),
            F.count_if(http_code == TOO_MANY_REQUESTS).alias("n_rate_limited"),
            F.max(F.when(is_terminal, F.col("requested_at"))).alias("ended_at"),
            F.max(F.when(is_terminal, http_code)).alias("http_code"),
        )
    )
    return streaks.filter(F.col("n_failures") > 0).select(
        F.col("first.call_id").alias("first_call_id"),
        "screen_name",
        F.col("first.requested_at").alias("started_at"),
        "n_failures",
        "n_rate_limited",
        "ended_at",
        F.when(http_code == OK, "recovered")
        .when(http_code == NOT_FOUND, "not_found")
        .otherwise("open")
        .alias("ending"),
    )


def get_completed_fetches(fetch_log: DataFrame) -> DataFrame:
    """Return the calls that successfully fetched the last page of a timeline."""
    completed = fetch_log.filter(
        (F.col("page_no") == limits.PAGES_PER_USER) & (F.col("http_code") == OK)
    )
    return completed.select("call_id", "screen_name", "requested_at")


def match_fetches_to_responses(
    fetches: DataFrame, responses: DataFrame, max_delay_seconds: int
) -> DataFrame:
    """Join each fetch to its user's earliest scoring response within ``max_delay_seconds`` after it, if any."""
    # Negate the timestamps to turn the backward as-of join into a forward one.
    keyed_fetches = fetches.distinct().withColumn(
        "countdown", -F.unix_micros("requested_at")
    )
    keyed_responses = responses.select(
        "screen_name",
        (-F.unix_micros("scored_at")).alias("countdown"),
        F.bitwise_not("response_id").alias("tie"),
        F.struct(
            "response_id", "scored_at", F.col("http_code").alias("score_code")
        ).alias("answer"),
    ).distinct()
    is_within_max_delay = F.col("answer.scored_at") <= utc.plus_seconds(
        "requested_at", max_delay_seconds
    )
    return (
        as_of_join(
            keyed_fetches, keyed_responses, "screen_name", "countdown", "tie", "answer"
        )
        .withColumn("answer", F.when(is_within_max_delay, F.col("answer")))
        .select(*fetches.columns, "answer.*")
    )
