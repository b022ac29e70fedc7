"""Test batch job outputs and rerun behaviour against an existing output directory."""

from __future__ import annotations

import json
import logging
import sys

import pytest
from pyspark import cloudpickle

from citytraits.plans import profiles, rosters, scoring, statuses
from citytraits.sources.folders import Folder
from citytraits.sources.members import MemberTable
from citytraits.sources.tables import SCHEMAS, table_path
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.rows import (
    KEY_FACETS,
    make_stream_rows,
    at,
    make_uniform_profile,
    make_message,
    make_timeline_item,
    status,
    read_text_lines,
    write_file,
    write_tables,
)
from tests.runs import JOBS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEXICON = [("calm", "Poise", 2.0), ("absent", "Drive", 1.0)]
PROFILE = make_uniform_profile(0.5)


def make_roster_rows(*lines: str) -> list[tuple]:
    return [("run.txt", line) for line in lines]


def make_fetch_log_rows(**status_codes: int | None) -> list[tuple]:
    return [
        (call_id, name, "app", at(0), 2, code)
        for call_id, (name, code) in enumerate(status_codes.items())
    ]


def make_response_rows(**bodies: str) -> list[tuple]:
    return [
        (response_id, name, at(0), 200, body)
        for response_id, (name, body) in enumerate(bodies.items())
    ]


def test_report_counts_excluded_users_and_is_never_overwritten(spark, tmp_path, caplog):
    names = ["ann", "bob", "gone", "unscored", "uncalled", "limited", "unselected"]
    input_dir = write_tables(
        tmp_path,
        roster_lines=make_roster_rows(
            *[f"{number}, RIO ,{name}" for number, name in enumerate(names)], "broken"
        ),
        fetch_log=make_fetch_log_rows(
            ann=200, bob=200, gone=404, unscored=200, limited=429, unselected=200
        ),
        profile_responses=make_response_rows(
            ann=PROFILE,
            bob=make_uniform_profile(1.0),
            gone=PROFILE,
            unscored="{",
            unselected=PROFILE,
        ),
    )
    output_dir = tmp_path / "out"
    with caplog.at_level(logging.INFO, "citytraits"):
        means_df = profiles.city_profile_report(
            spark, input_dir, output_dir, batch_size=3, batches=2
        )

    assert_rows_equal(
        means_df, [("rio", facet, 6, 2, 1.5, 0.75, 0.0015) for facet in KEY_FACETS]
    )
    (report_file,) = (output_dir / "profiles").glob("part-*")
    assert json.loads(report_file.read_text()) == {
        "city": "rio",
        "traits": dict.fromkeys(KEY_FACETS, 0.75),
    }
    expected_exclusions = [
        ("rio", reason, 1)
        for reason in ("not_found", "pending", "rate_limited", "unscored")
    ]
    assert (
        to_sorted_rows(spark.read.parquet(str(output_dir / "left_out")))
        == expected_exclusions
    )
    assert to_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine/roster_lines")), "line"
    ) == [("broken",)]
    assert to_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine/responses")), "body", "reason"
    ) == [("{", "corrupt")]
    assert "started at" in caplog.text and "ended at" in caplog.text
    with pytest.raises(FileExistsError):
        profiles.city_profile_report(spark, input_dir, output_dir)


def test_pipeline_restart_reuses_completed_stages(spark, tmp_path):
    tables = {"city_boxes": [(0, "Rio", 0.0, 0.0, 1.0, 1.0)], "trait_lexicon": LEXICON}
    input_dir = write_tables(
        tmp_path / "a",
        stream_messages=make_stream_rows([make_message("ann"), make_message("silent")]),
        **tables,
    )
    (input_dir / "statuses.parquet").unlink()
    output_dir = tmp_path / "out"
    with pytest.raises(Exception, match="statuses.parquet"):
        profiles.messages_to_city_profiles(spark, input_dir, output_dir)

    admission_files = sorted((output_dir / "admissions").iterdir())
    write_file(
        input_dir / "statuses.parquet", "statuses", [status(1, "ann", "Calm sea")]
    )
    means_df = profiles.messages_to_city_profiles(spark, input_dir, output_dir)
    assert sorted((output_dir / "admissions").iterdir()) == admission_files
    assert_rows_equal(
        means_df,
        [(0, "Drive", "Rio", 2, 1, 0.0, 0.0), (0, "Poise", "Rio", 2, 1, 1.0, 0.001)],
    )
    assert read_text_lines(output_dir / "roster") == ["1,Rio,ann", "2,Rio,silent"]
    assert read_text_lines(output_dir / "profiles") == [
        '{"city_pos":0,"city":"Rio","traits":{"Drive":0.0,"Poise":1.0}}'
    ]


def test_scoring_skips_already_scored_users(spark, tmp_path):
    def run_scoring(subdir: str, roster_rows: list[tuple], text: str) -> list[tuple]:
        status_rows = [
            status(1, "ann", text),
            status(2, "bob", text),
            status(3, "mute", "123"),
        ]
        input_dir = write_tables(
            tmp_path / subdir,
            roster_lines=roster_rows,
            statuses=status_rows,
            trait_lexicon=LEXICON[:1],
        )
        return to_sorted_rows(
            scoring.user_scoring(spark, input_dir, tmp_path / "out"),
            "screen_name",
            "score",
        )

    roster_rows = make_roster_rows("1,Rio,ann", "2,Rio,mute", "3,Rio,silent")
    assert run_scoring("a", roster_rows, "calm") == [("ann", 2.0)]
    assert run_scoring(
        "b", roster_rows + make_roster_rows("4,Rio,bob"), "calm sea"
    ) == [("ann", 2.0), ("bob", 1.0)]
    empty_outcomes_df = spark.read.parquet(str(tmp_path / "out/scores")).filter(
        "outcome = 'empty'"
    )
    assert to_sorted_rows(empty_outcomes_df, "screen_name") == [("mute",), ("silent",)]


def test_scorer_errors_are_isolated_and_only_failed_users_are_retried(spark, tmp_path):
    names = ["fine", "raises", "no text", "no tree"]
    input_dir = write_tables(
        tmp_path,
        roster_lines=make_roster_rows(*[f"1,Rio,{name}" for name in names]),
        statuses=[
            status(status_id, name, name) for status_id, name in enumerate(names)
        ],
    )
    retry_profile = make_uniform_profile(0.25)

    def flaky_scorer(document: str) -> str | None:
        return {"fine": PROFILE, "no text": None, "no tree": "{}"}[
            json.loads(document)["contentItems"][0]["content"]
        ]

    def run_scoring(scorer) -> dict:
        result_df = scoring.custom_scorer_run(
            spark, input_dir, tmp_path / "out", scorer=scorer
        )
        return {
            row[0]: row[1:]
            for row in to_sorted_rows(
                result_df.selectExpr("screen_name", "outcome", "traits[0].score")
            )
        }

    assert run_scoring(flaky_scorer) == dict.fromkeys(names, ("error", None)) | {
        "fine": ("ok", 0.5)
    }
    assert run_scoring(lambda document: retry_profile) == dict.fromkeys(
        names, ("ok", 0.25)
    ) | {"fine": ("ok", 0.5)}


def test_statuses_upsert_is_idempotent(spark, tmp_path):
    body = json.dumps(
        [make_timeline_item(1), make_timeline_item(2, "edited"), make_timeline_item(3)]
    )
    pages = [(1, "ann", at(0), 200, body), (2, "ann", at(0), 503, None)]
    input_dir = write_tables(
        tmp_path,
        statuses=[status(status_id, "ann") for status_id in (0, 1, 2, 2)],
        timeline_pages=pages,
    )
    output_dir = tmp_path / "out"
    first_run, second_run = (
        to_sorted_rows(statuses.statuses_upsert(spark, input_dir, output_dir))
        for _ in range(2)
    )
    assert [row[-1] for row in first_run] == [
        "unchanged",
        "unchanged",
        "updated",
        "inserted",
    ]
    assert second_run == [(*row[:-1], "unchanged") for row in first_run]
    assert sorted(path.name for path in (output_dir / "statuses").iterdir()) == [
        "batch=0",
        "batch=1",
    ]
    assert to_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine/pages")), "page_id", "reason"
    ) == [(2, "http_error")]
    items = to_sorted_rows(
        statuses.content_items(spark, {"statuses": output_dir / "statuses"}),
        "id",
        "content",
    )
    assert items == [
        ("0", "made up"),
        ("1", "made up"),
        ("2", "edited"),
        ("3", "made up"),
    ]


def test_member_table_filters_by_city_and_privacy_sweep_is_idempotent(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        roster_lines=make_roster_rows(
            "1,São/Paulo,ann",
            "2,São/Paulo,hidden",
            "3,Sío Paulo,bob",
            "4,Rio,gone",
            "5,Rio,cy",
        ),
        stream_messages=make_stream_rows(
            [make_message("hidden"), make_message("hidden", protected=True)]
        ),
        fetch_log=make_fetch_log_rows(gone=404),
    )
    output_dir = Folder(spark, str(tmp_path / "out"))
    rosters.roster_members(spark, input_dir, output_dir.path)
    member_table = MemberTable(output_dir / "members")
    assert to_sorted_rows(member_table.read(" SÃO/paulo"), "screen_name") == [
        ("ann",),
        ("hidden",),
    ]

    for _ in range(2):
        rosters.roster_privacy_sweep(spark, input_dir, output_dir.path)
    assert sorted((output_dir / "members").names()) == ["batch=0", "batch=1"]
    assert to_sorted_rows(member_table.read(), "screen_name") == [
        ("ann",),
        ("bob",),
        ("cy",),
    ]
    assert to_sorted_rows(
        rosters.roster_members(spark, input_dir, output_dir.path)
    ) == to_sorted_rows(member_table.read())
    removals = to_sorted_rows(
        (output_dir / "removals").read_table(), "screen_name", "verdict"
    )
    assert removals == [("gone", "remove_gone"), ("hidden", "remove_protected")]


def test_resume_skips_completed_users_after_logs_are_deleted(spark, tmp_path):
    roster_rows = make_roster_rows("1,Rio,ann", "2,Rio,gone", "3,Rio,bob", "4,Rio,cy")
    log_tables = {
        "fetch_log": make_fetch_log_rows(gone=404),
        "profile_responses": make_response_rows(ann=PROFILE),
    }
    expected = [("bob", "rio", 3, "new", 1, 0), ("cy", "rio", 4, "new", 2, 1)]
    for batch_id, tables in enumerate([log_tables, {}]):
        input_dir = write_tables(
            tmp_path / str(batch_id), roster_lines=roster_rows, **tables
        )
        assert (
            to_sorted_rows(
                rosters.scoring_resume(spark, input_dir, tmp_path / "out", batch_size=1)
            )
            == expected
        )
        assert (
            to_sorted_rows(
                spark.read.parquet(str(tmp_path / f"out/work_list/batch={batch_id}"))
            )
            == expected
        )


@pytest.mark.parametrize("job", ["home_city", "observation_numbers", "city_funnel"])
def test_jobs_accept_parsed_messages_and_stored_members_instead_of_raw_tables(
    spark, runs, awkward_tables, job
):
    input_paths = {
        table: table_path(awkward_tables, table)
        for table in SCHEMAS.keys() - {"stream_messages", "roster_lines"}
    }
    input_paths["parsed_messages"] = (
        runs.output("messages_parsed", awkward_tables) / "messages"
    )
    input_paths["members"] = runs.output("roster_members", awkward_tables) / "members"
    assert_matches_sql(JOBS[job](spark, input_paths), job, awkward_tables)


def test_request_schedule_rejects_batch_size_above_rate_limit(spark, empty_tables):
    with pytest.raises(ValueError, match="300 calls"):
        rosters.request_schedule(spark, empty_tables, batch_size=151)
