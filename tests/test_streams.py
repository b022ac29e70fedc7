"""Tests that streaming jobs match their batch definitions across micro-batch boundaries, restarts and replays."""

from __future__ import annotations

import os
import time
from concurrent.futures import Future
from pathlib import Path

import pyarrow as pa
import pytest

from citytraits.streaming.monitoring import stream_message_health, stream_rate_windows
from citytraits.streaming.runner import Pace
from tests import awkward
from tests.compare import assert_matches_sql, query_duckdb_rows, to_sorted_rows
from tests.rows import (
    make_stream_rows,
    at,
    land,
    make_message,
    status,
    write_file,
    write_tables,
)
from tests.runs import JOBS, get_selected_jobs

STREAMING_JOBS = sorted(
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("citytraits.streaming")
)
STREAMED_TABLES = ("stream_messages", "fetch_log", "statuses", "profile_responses")
ONE_FILE_AT_A_TIME = Pace(files_per_batch=1)


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing and committing a micro-batch."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def run_with_a_crash(spark, job: str, folder: Path) -> tuple[pa.Table, Path]:
    """Run the job on two thirds of each streamed table, simulate a crash, then add the rest and resume."""
    remaining_rows = {}
    for table, rows in awkward.generate_tables().items():
        if table in STREAMED_TABLES:
            rows, chunk_size = (
                sorted(rows) if table == "stream_messages" else rows
            ), len(rows) // 3
            land(folder, table, rows[:chunk_size], rows[chunk_size : 2 * chunk_size])
            remaining_rows[table] = rows[2 * chunk_size :]
        else:
            write_file(folder / f"{table}.parquet", table, rows)
    JOBS[job](spark, folder, folder / "out", pace=ONE_FILE_AT_A_TIME)
    delete_last_commits(folder / "out")
    for table, rows in remaining_rows.items():
        land(folder, table, rows)
    return (
        JOBS[job](spark, folder, folder / "out", pace=ONE_FILE_AT_A_TIME).toArrow(),
        folder,
    )


@pytest.fixture(scope="module")
def resumed(request, spark, pool, tmp_path_factory) -> dict[str, Future]:
    jobs = get_selected_jobs(request)
    return {
        job: pool.submit(run_with_a_crash, spark, job, tmp_path_factory.mktemp(job))
        for job in jobs
    }


@pytest.mark.parametrize("job", ["roster_collect_stream", "stream_message_health"])
def test_each_invalid_message_is_quarantined_once(spark, resumed, job):
    _, folder = resumed[job].result()
    expected_rows = query_duckdb_rows(
        folder,
        "screened_messages",
        "SELECT seq, reason FROM screened_messages WHERE reason NOTNULL",
    )
    assert (
        to_sorted_rows(
            spark.read.parquet(str(folder / "out/quarantine/messages")), "seq", "reason"
        )
        == expected_rows
    )


@pytest.mark.parametrize("job", ["stream_city_activity"])
def test_each_message_outside_time_tolerance_is_quarantined_once(spark, resumed, job):
    _, folder = resumed[job].result()
    on_time_predicate = "id NOTNULL AND abs(epoch(received_at - created_at)) <= 3600"
    expected_rows = query_duckdb_rows(
        folder,
        "messages",
        f"SELECT seq FROM messages WHERE ({on_time_predicate}) IS NOT TRUE",
    )
    assert (
        to_sorted_rows(spark.read.parquet(str(folder / "out/untimely")), "seq")
        == expected_rows
    )


@pytest.mark.parametrize("job", ["user_traits_upsert"])
def test_invalid_responses_are_quarantined(spark, resumed, job):
    _, folder = resumed[job].result()
    query = "SELECT response_id FROM profile_responses EXCEPT SELECT response_id FROM usable_answers"
    quarantined_df = (
        spark.read.parquet(str(folder / "out/quarantine/responses"))
        .select("response_id")
        .distinct()
    )
    assert to_sorted_rows(quarantined_df) == query_duckdb_rows(
        folder, "usable_answers", query
    )


def test_rate_windows_count_duplicate_and_late_calls_once(spark, tmp_path):
    for hours in ([900], [900, 899, 1]):
        land(
            tmp_path,
            "fetch_log",
            [(hour, "ann", "app", at(3600 * hour), 1, 200) for hour in hours],
        )
        windows_df = stream_rate_windows(spark, tmp_path, tmp_path / "out")
    window_starts = [
        at(3600 * hour - offset) for hour in (1, 899, 900) for offset in (600, 300, 0)
    ]
    assert to_sorted_rows(windows_df, "window_start", "n_calls") == [
        (start, 1) for start in window_starts
    ]


def test_micro_batch_does_not_read_previous_batch_output(spark, tmp_path):
    write_file(
        tmp_path / "trait_lexicon.parquet", "trait_lexicon", [("calm", "Poise", 3.0)]
    )
    land(
        tmp_path,
        "statuses",
        [
            status(1, "ann", "calm calm"),
            status(2, "ann", "calm"),
            status(3, "bob", "calm"),
        ],
    )
    JOBS["stream_lexicon_scores"](spark, tmp_path, tmp_path / "out", newest=2)
    # Corrupt the first batch's output files so that reading any of them would fail.
    for output_file in (tmp_path / "out").glob("*/batch=0/*.parquet"):
        output_file.write_bytes(b"unreadable")
    land(
        tmp_path, "statuses", [status(4, "ann", "rough sea"), status(3, "bob", "calm")]
    )
    JOBS["stream_lexicon_scores"](spark, tmp_path, tmp_path / "out", newest=2)
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/lexicon_scores/batch=1"))
    ) == [("ann", "Poise", 2, 2, 1.0)]


def test_file_with_old_modification_time_is_still_read(spark, tmp_path):
    land(tmp_path, "stream_messages", make_stream_rows([None]))
    stream_message_health(spark, tmp_path, tmp_path / "out")
    land(tmp_path, "stream_messages", make_stream_rows([None], first=2))
    os.utime(tmp_path / "stream_messages.parquet/load-1.parquet", (1e9, 1e9))
    assert to_sorted_rows(
        stream_message_health(spark, tmp_path, tmp_path / "out"), "n_messages"
    ) == [(2,)]


def test_interval_trigger_processes_new_files_until_stopped(spark, pool, tmp_path):
    session = spark.newSession()
    output_dir = tmp_path / "out"
    land(tmp_path, "stream_messages", make_stream_rows([make_message("ann")]))
    job_future = pool.submit(
        stream_message_health,
        session,
        tmp_path,
        output_dir,
        pace=Pace(interval="200 milliseconds"),
    )

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (output_dir / f"checkpoints/health/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    try:
        wait_for_batch(0)
        land(tmp_path, "stream_messages", make_stream_rows([None], first=2))
        wait_for_batch(1)
    finally:
        for query in session.streams.active:
            query.stop()
    assert to_sorted_rows(job_future.result(), "n_messages", "n_valid", "n_blank") == [
        (2, 1, 1)
    ]


def test_large_status_micro_batch_is_scored_across_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "citytraits.streaming.scores._STATUSES_PER_TASK", 100, raising=False
    )
    statuses = [
        status(i, f"u{i % 400}", "calm " * (i % 7) + "sea") for i in range(2000)
    ]
    data = write_tables(
        tmp_path,
        statuses=statuses,
        trait_lexicon=[("calm", "f", 0.5), ("sea", "g", -1.0)],
    )
    scores_df = JOBS["stream_lexicon_scores"](spark, data, tmp_path / "out")
    assert_matches_sql(scores_df.toArrow(), "stream_lexicon_scores", data)
    weights_df = spark.read.parquet(str(tmp_path / "out/status_weights"))
    per_user_counts_df = weights_df.selectExpr(
        "_metadata.file_name", "json_array_length(get_json_object(event, '$.new')) AS n"
    )
    statuses_per_file = [
        count
        for _, count in to_sorted_rows(per_user_counts_df.groupBy("file_name").sum("n"))
    ]
    assert sum(statuses_per_file) == 2000 and max(statuses_per_file) <= 200
