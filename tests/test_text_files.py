"""Tests for reading raw JSONL messages and CSV gazetteers. All messages, including corrupt ones, are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from citytraits.plans import collection, geography, intake
from citytraits.streaming.collection import roster_collect_stream
from tests.compare import to_sorted_rows
from tests.rows import make_stream_rows, make_message, write_tables

CHICAGO = (-87.7, 41.8)
TRUNCATED_MESSAGE = make_message("cut", CHICAGO)[:-9]
ROSTER = [("1,Chicago,ann",), ("3,Chicago,bob",), ("4,Chicago,cy",)]


@pytest.fixture
def captures(tmp_path) -> Path:
    (folder := tmp_path / "captures").mkdir()
    (folder / "2.jsonl").write_text(f"\n{make_message('cy', CHICAGO, seq=7)}")
    first_file_lines = [
        make_message("ann", CHICAGO),
        TRUNCATED_MESSAGE,
        make_message("hidden", CHICAGO, True) + "\r",
        make_message("bob", CHICAGO),
        "",
    ]
    (folder / "1.jsonl").write_text("\n".join(first_file_lines))
    return folder


@pytest.mark.parametrize("job", [collection.roster_collect, roster_collect_stream])
def test_collector_reads_raw_lines_and_quarantines_truncated_line_unchanged(
    spark, tmp_path, captures, job
):
    assert (
        to_sorted_rows(
            job(spark, {"stream_messages": captures}, tmp_path / "out"), "line"
        )
        == ROSTER
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine/messages"))
    assert to_sorted_rows(quarantined_df, "seq", "payload", "reason") == [
        (2, TRUNCATED_MESSAGE, "corrupt"),
        (5, "", "blank"),
    ]


def test_ingested_lines_keep_sequence_numbers_and_are_readable_by_collector(
    spark, tmp_path, captures
):
    data = {"stream_messages": captures}
    output_dir = tmp_path / "out"
    first_run_rows = to_sorted_rows(intake.raw_lines_ingest(spark, data, output_dir))
    assert [(*row[:3], *row[4:]) for row in first_run_rows] == [
        ("1.jsonl", 1, 1, "valid", "ann", False),
        ("1.jsonl", 2, 2, "corrupt", None, None),
        ("1.jsonl", 3, 3, "valid", "hidden", True),
        ("1.jsonl", 4, 4, "valid", "bob", False),
        ("2.jsonl", 1, 5, "blank", None, None),
        ("2.jsonl", 2, 6, "valid", "cy", False),
    ]
    (captures / "3.jsonl").write_text("{}\n")
    second_run_rows = to_sorted_rows(intake.raw_lines_ingest(spark, data, output_dir))
    assert second_run_rows == [
        *first_run_rows,
        ("3.jsonl", 1, 7, "{}", "no_user", None, None),
    ]
    quarantined_rows = to_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine/lines")),
        "file_name",
        "line_no",
        "payload",
    )
    assert quarantined_rows == [
        ("1.jsonl", 2, TRUNCATED_MESSAGE),
        ("2.jsonl", 1, ""),
        ("3.jsonl", 1, "{}"),
    ]
    assert (
        to_sorted_rows(
            collection.roster_collect(
                spark, {"stream_messages": output_dir / "messages"}
            ),
            "line",
        )
        == ROSTER
    )


def test_sequence_numbers_do_not_depend_on_file_splits(spark, tmp_path):
    (tmp_path / "long.jsonl").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 2001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    quarantined_df = intake.messages_quarantined(
        session, {"stream_messages": tmp_path / "long.jsonl"}
    )
    assert to_sorted_rows(quarantined_df, "seq", "payload") == [
        (line_no, str(line_no)) for line_no in range(1, 2001)
    ]


def test_csv_columns_are_resolved_by_name_and_invalid_box_is_reported(spark, tmp_path):
    csv_lines = [
        "city,south,west,north,east,city_pos",
        "Chicago,41.6,-88,42,-87.5,0",
        "Typo,41.6,-88,4z,-87.5,1",
    ]
    (tmp_path / "cities.csv").write_text("\n".join(csv_lines))
    write_tables(
        tmp_path, stream_messages=make_stream_rows([make_message("ann", CHICAGO)])
    )
    data = {
        "stream_messages": tmp_path / "stream_messages.parquet",
        "city_boxes": tmp_path / "cities.csv",
    }
    coverage = to_sorted_rows(
        geography.gazetteer_coverage(spark, data), "city", "well_formed", "n_posts"
    )
    assert coverage == [("Chicago", True, 1), ("Typo", False, 0)]
