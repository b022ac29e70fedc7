"""End-to-end CLI tests, from input files in several formats to the final report."""

from __future__ import annotations

import json

import pytest

from citytraits import cli
from tests.compare import to_sorted_rows
from tests.rows import (
    KEY_FACETS,
    make_stream_rows,
    at,
    make_uniform_profile,
    make_message,
    status,
    read_text_lines,
    write_tables,
    format_api_timestamp,
)


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for job_name in cli.get_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job_name, "--help"])
        assert exc_info.value.code == 0
        assert "--data" in capsys.readouterr().out


def test_report_reads_collected_roster_and_rejects_overwrite(command, tmp_path, capsys):
    payloads = [make_message("ann"), make_message("late"), make_message("bob", (5, 5))]
    records = [
        {"seq": seq, "received_at": format_api_timestamp(seq), "payload": payload}
        for seq, payload in enumerate(payloads)
    ]
    (tmp_path / "landed.jsonl").write_text("\n".join(map(json.dumps, records)))
    (tmp_path / "cities.csv").write_text(
        "city_pos,city,west,south,east,north\n0,Rio,0,0,1,1\n1,Zug,4,4,6,6\n"
    )
    input_args = [
        "--messages",
        tmp_path / "landed.jsonl",
        "--gazetteer",
        tmp_path / "cities.csv",
    ]
    command(
        "roster_collect", *input_args, "--quota", 1, "--output", tmp_path / "collected"
    )
    assert read_text_lines(tmp_path / "collected/roster") == ["1,Rio,ann", "2,Zug,bob"]

    data_dir = write_tables(
        tmp_path / "tables",
        fetch_log=[(1, "bob", "app", at(0), 2, 200)],
        profile_responses=[(1, "bob", at(0), 200, make_uniform_profile(0.5))],
    )
    report_args = [
        "city_profile_report",
        "--data",
        data_dir,
        "--roster",
        tmp_path / "collected/roster",
        "--output",
        tmp_path,
    ]
    command(*report_args)
    (line,) = read_text_lines(tmp_path / "profiles")
    assert json.loads(line) == {"city": "zug", "traits": dict.fromkeys(KEY_FACETS, 0.5)}
    with pytest.raises(SystemExit):
        command(*report_args)
    assert "never overwritten" in capsys.readouterr().err


def test_scores_selected_cities_and_writes_profiles(spark, command, tmp_path):
    lines = [
        ("run.txt", line)
        for line in ("1,Rio,ann", "2,Rio,brief", "3,Rio,silent", "4,Zug,bob")
    ]
    authors = ["ann"] * 3 + ["bob"] * 3 + ["brief"]
    data_dir = write_tables(
        tmp_path,
        roster_lines=lines,
        statuses=[status(*id_and_author, "ab") for id_and_author in enumerate(authors)],
    )
    options = [
        "--city",
        "RIO",
        "--scorer",
        "citytraits.operators.scoring:dry_run_scorer",
        "--output",
        tmp_path / "out",
    ]
    command(
        "scorer_to_city_profiles",
        "--data",
        data_dir,
        *options,
        "--result",
        tmp_path / "means",
    )
    (line,) = read_text_lines(tmp_path / "out/profiles")
    expected_traits = dict(zip(KEY_FACETS, [0.09, 0.14, 0.23, 0.25, 0.34], strict=True))
    assert json.loads(line) == {"city": "rio", "traits": expected_traits}
    assert (
        to_sorted_rows(
            spark.read.parquet(str(tmp_path / "means")), "n_members", "n_failed", "n"
        )
        == [(3, 1, 1)] * 5
    )
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/results")), "screen_name"
    ) == [("ann",), ("brief",)]


def test_uses_default_cities_without_gazetteer(spark, command, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stream_messages=make_stream_rows(
            [make_message("ann", (-74.0, 40.7)), make_message("bob")]
        ),
    )
    command(
        "geofence_hits",
        "--messages",
        data_dir / "stream_messages.parquet",
        "--result",
        tmp_path / "hits",
    )
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "hits")), "screen_name", "city"
    ) == [("ann", "NewYork")]


def test_missing_table_error_names_required_option(command, capsys):
    with pytest.raises(SystemExit):
        command("rate_limit_audit")
    assert "give --fetch-log or --data" in capsys.readouterr().err
