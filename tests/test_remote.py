"""Test fetching and scoring through external services, using fake services, responses and tokens."""

from __future__ import annotations

import collections
import io
import json
import os
import sys
import urllib.error
import urllib.request
import urllib.response
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark import TaskContext, cloudpickle

from citytraits.plans import fetching, profiles, scoring, statuses
from citytraits.sources.services import (
    ServiceResponse,
    Clock,
    HttpScoring,
    HttpTimelines,
)
from tests.compare import to_sorted_rows
from tests.rows import at, make_uniform_profile, status, write_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILE = make_uniform_profile(0.5)
MANY_USERS = [f"u{number}" for number in range(200)]


@dataclass
class FakeClock(Clock):
    """Clock that advances simulated time instead of sleeping."""

    time: float

    def now(self) -> float:
        return self.time

    def sleep(self, seconds: float) -> None:
        self.time += seconds


@dataclass
class FakeTimelineService:
    """Timeline service with per-user timeline ``lengths`` (default 2) and error responses for users in ``codes``."""

    lengths: dict[str, int]
    codes: dict[str, int | None]

    def page(
        self, app: str, screen_name: str, count: int, max_id: int | None
    ) -> ServiceResponse:
        if screen_name in self.codes:
            return ServiceResponse(self.codes[screen_name], None)
        ids = range(
            self.lengths.get(screen_name, 2) if max_id is None else max_id, 0, -1
        )[:count]
        return ServiceResponse(
            200, json.dumps([{"id": status_id, "user": {"id": 7}} for status_id in ids])
        )


@dataclass
class FakeScoringService:
    """Scoring service that logs each request's user to a file. Expects the document text to be the screen name."""

    journal: Path
    refuses: str = ""
    dies_on: str = ""
    stops_after: int | None = None

    def profile(self, document: str) -> ServiceResponse:
        name = json.loads(document)["contentItems"][0]["content"]
        if (
            self.stops_after
            and self.journal.exists()
            and self.received().total() >= self.stops_after
        ):
            raise SystemExit("the run is stopped")
        with self.journal.open("a") as log_file:
            log_file.write(f"{name}\n")
        if name == self.dies_on and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return (
            ServiceResponse(503, None)
            if name == self.refuses
            else ServiceResponse(200, PROFILE)
        )

    def received(self) -> collections.Counter:
        return collections.Counter(self.journal.read_text().split())


def make_roster_rows(names: list[str]) -> list[tuple]:
    return [("run.txt", f"{number},Rio,{name}") for number, name in enumerate(names)]


def write_author_tables(directory: Path, names: list[str]) -> Path:
    status_rows = [
        status(status_id, name, name)
        for status_id, name in enumerate([*names, "outsider"])
    ]
    return write_tables(
        directory,
        roster_lines=make_roster_rows([*names, "silent"]),
        statuses=status_rows * 2,
    )


def test_fetch_paginates_backwards_and_rerun_retries_only_transient_failures(
    spark, tmp_path
):
    names = ["long", "none", "gone", "limited", "timeout", "logged"]
    input_dir = write_tables(
        tmp_path,
        roster_lines=make_roster_rows(names),
        fetch_log=[(1, "logged", "a", at(0), 2, 200)],
    )
    output_dir = tmp_path / "out"
    timeline_lengths = {"long": 450, "none": 0}

    def run_fetch(status_codes: dict, start_time: float) -> list[tuple]:
        service = FakeTimelineService(timeline_lengths, status_codes)
        clock = FakeClock(start_time)
        calls_df = fetching.timeline_fetch_remote(
            spark, input_dir, output_dir, service=service, apps=["a"], clock=clock
        )
        return to_sorted_rows(calls_df, "screen_name", "page_no", "outcome")

    failed_calls = [
        ("gone", 1, "not_found"),
        ("limited", 1, "rate_limited"),
        ("timeout", 1, "error"),
    ]
    first_run_calls = sorted(
        [*failed_calls, ("long", 1, "ok"), ("long", 2, "ok"), ("none", 1, "ok")]
    )
    assert (
        run_fetch({"gone": 404, "limited": 429, "timeout": None}, 1e9)
        == first_run_calls
    )
    retry_calls = [
        (name, page_no, "ok") for name in ("limited", "timeout") for page_no in (1, 2)
    ]
    assert run_fetch({}, 1.1e9) == sorted(first_run_calls + retry_calls)

    fetched_df = statuses.timeline_pages_parsed(
        spark, {"timeline_pages": output_dir / "calls"}
    )
    assert to_sorted_rows(fetched_df.filter("screen_name = 'long'"), "id") == [
        (status_id,) for status_id in range(51, 451)
    ]


def test_fetch_respects_per_app_rate_limit(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, roster_lines=make_roster_rows([f"u{number}" for number in range(700)])
    )
    fetching.timeline_fetch_remote(
        spark,
        input_dir,
        tmp_path / "out",
        service=FakeTimelineService({}, {}),
        apps=["a", "b"],
        clock=FakeClock(1e9),
    )
    audit_rows = to_sorted_rows(
        fetching.rate_limit_audit(spark, {"fetch_log": tmp_path / "out/calls"}),
        "app",
        "n_in_window",
    )
    assert collections.Counter(app for app, _ in audit_rows) == {"a": 800, "b": 600}
    assert max(call_count for _, call_count in audit_rows) == 300


def test_task_crash_affects_only_in_flight_chunk(spark, tmp_path):
    service = FakeScoringService(tmp_path / "journal", dies_on="u77")
    input_dir = write_author_tables(tmp_path / "a", MANY_USERS)
    result_df = scoring.personality_scoring_remote(
        spark, input_dir, tmp_path / "out", service=service, senders=2
    )
    outcomes = dict(to_sorted_rows(result_df, "screen_name", "outcome"))
    scored_users = {name for name, outcome in outcomes.items() if outcome == "ok"}
    assert (
        result_df.count() == 200
        and outcomes["u77"] == "interrupted"
        and len(scored_users) >= 190
    )
    assert set(service.received().values()) == {1} and scored_users <= set(
        service.received()
    )


def test_restart_sends_remaining_requests_without_duplicates(spark, tmp_path):
    input_dir = write_author_tables(tmp_path / "a", MANY_USERS)
    output_dir = tmp_path / "out"
    aborting_service = FakeScoringService(tmp_path / "journal", stops_after=155)
    service = FakeScoringService(tmp_path / "journal")
    with pytest.raises(Exception, match="the run is stopped"):
        scoring.personality_scoring_remote(
            spark, input_dir, output_dir, service=aborting_service, senders=1
        )
    result_df = scoring.personality_scoring_remote(
        spark, input_dir, output_dir, service=service, senders=2
    )
    # Each of the two task attempts was aborted with one request in flight.
    assert to_sorted_rows(result_df.groupBy("outcome").count()) == [
        ("interrupted", 2),
        ("ok", 198),
    ]
    assert sorted(service.received().values()) == [1] * 198


def test_missing_token_fails_job_without_marking_users_as_attempted(spark, tmp_path):
    input_dir = write_author_tables(tmp_path / "a", ["ann", "bob"])
    output_dir = tmp_path / "out"
    service_without_token = HttpScoring("https://scores.example", "UNSET_TOKEN")
    with pytest.raises(Exception, match="no token in UNSET_TOKEN"):
        scoring.personality_scoring_remote(
            spark, input_dir, output_dir, service=service_without_token, senders=1
        )
    result_df = scoring.personality_scoring_remote(
        spark,
        input_dir,
        output_dir,
        service=FakeScoringService(tmp_path / "journal"),
        senders=1,
    )
    assert to_sorted_rows(result_df, "screen_name", "outcome") == [
        ("ann", "ok"),
        ("bob", "ok"),
    ]


def test_custom_scorer_restart_reuses_saved_scores_and_writes_report(spark, tmp_path):
    input_dir = write_author_tables(tmp_path / "a", MANY_USERS)
    output_dir = tmp_path / "out"

    def run_pipeline(service: FakeScoringService) -> list[tuple]:
        options = {
            "cities": [" RIO"],
            "scorer": lambda document: service.profile(document).body,
            "users_per_chunk": 1,
        }
        return to_sorted_rows(
            profiles.scorer_to_city_profiles(spark, input_dir, output_dir, **options),
            "n",
            "mean",
            "fixed_mean",
        )

    with pytest.raises(Exception, match="the run is stopped"):
        run_pipeline(FakeScoringService(tmp_path / "journal", stops_after=150))
    assert (
        run_pipeline(service := FakeScoringService(tmp_path / "journal"))
        == [(200, 0.5, 0.1)] * 5
    )
    assert service.received() == dict.fromkeys(MANY_USERS, 1)
    with pytest.raises(FileExistsError):
        run_pipeline(service)


def test_rate_limit_error_defers_remaining_users_to_next_window(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, roster_lines=make_roster_rows(["ann", "limited", "cy"])
    )
    options = {
        "service": FakeTimelineService({"ann": 0, "cy": 0}, {"limited": 429}),
        "apps": ["a"],
        "tasks_per_app": 1,
    }
    calls_df = fetching.timeline_fetch_remote(
        spark, input_dir, tmp_path / "out", clock=FakeClock(0), **options
    )
    request_times_df = calls_df.selectExpr("screen_name", "unix_seconds(requested_at)")
    assert to_sorted_rows(request_times_df) == [
        ("ann", 915),
        ("cy", 1830),
        ("limited", 915),
    ]


def test_fast_windows_are_batched_without_changing_calls_or_timestamps(spark, tmp_path):
    names = [f"u{number}" for number in range(3000)]
    input_dir = write_tables(tmp_path, roster_lines=make_roster_rows(names))
    output_dir = tmp_path / "out"
    options = {
        "service": FakeTimelineService({}, {"u1000": 429}),
        "apps": ["a"],
        "tasks_per_app": 1,
    }
    calls_df = fetching.timeline_fetch_remote(
        spark, input_dir, output_dir, clock=FakeClock(0), **options
    )
    window_by_user = {
        name: 21 if 1000 < number < 1050 else number // 150 + 1
        for number, name in enumerate(names)
    }
    expected = [
        (name, page_no, 915 * window_by_user[name])
        for name in names
        for page_no in (1, 2)
        if (name, page_no) != ("u1000", 2)
    ]
    assert to_sorted_rows(
        calls_df.selectExpr("screen_name", "page_no", "unix_seconds(requested_at)")
    ) == sorted(expected)
    assert len(list(output_dir.glob("calls/batch=*"))) <= 10


def test_windows_exceeding_batch_duration_are_written_separately(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("citytraits.plans.steps._WAVE_SECONDS", 0.001)
    input_dir = write_tables(
        tmp_path, roster_lines=make_roster_rows([f"u{n}" for n in range(450)])
    )
    output_dir = tmp_path / "out"
    fetching.timeline_fetch_remote(
        spark,
        input_dir,
        output_dir,
        service=FakeTimelineService({}, {}),
        apps=["a"],
        clock=FakeClock(0),
    )
    calls_df = spark.read.parquet(str(output_dir / "calls"))
    assert to_sorted_rows(calls_df.groupBy("batch").count()) == [
        (0, 300),
        (1, 300),
        (2, 300),
    ]


def test_http_clients_send_auth_token_and_parameters(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return urllib.response.addinfourl(
            io.BytesIO("[é]".encode()), {}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("TOKEN_main", "made-up-token")
    assert HttpTimelines("https://timelines.example/x", "TOKEN_{app}").page(
        "main", "a&b", 200, 7
    ) == (200, "[é]")
    assert HttpScoring("https://scores.example").profile('"é"') == (200, "[é]")
    page_request, profile_request = requests
    assert (
        page_request.full_url
        == "https://timelines.example/x?screen_name=a%26b&count=200&max_id=7"
    )
    assert page_request.get_header("Authorization") == "Bearer made-up-token"
    assert (
        profile_request.get_method(),
        profile_request.data.decode(),
        profile_request.get_header("Authorization"),
    ) == ("POST", '"é"', None)


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (
            urllib.error.HTTPError(
                "https://scores.example", 429, "", {}, io.BytesIO(b"later")
            ),
            (429, "later"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_error_or_timeout_returns_response_instead_of_raising(
    monkeypatch, failure, expected
):
    def failing_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert HttpScoring("https://scores.example").profile("{}") == expected
