"""Test parsing and validation of messages, roster lines, timeline page statuses and facets.

The malformed payloads and response bodies are synthetic.
"""

from __future__ import annotations

import json

from citytraits.functions.traits import TRAITS
from citytraits.plans import intake, profiles, rosters, statuses
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.rows import (
    make_stream_rows,
    at,
    make_message,
    make_timeline_item,
    profile,
    status,
    make_trait_node,
    write_tables,
    format_api_timestamp,
)

SCORES = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5]
ALL_TRAIT_NODES = [make_trait_node(name, SCORES) for name in TRAITS]


def make_response_rows(*bodies: str | None) -> list[tuple]:
    return [
        (response_id, "ann", at(0), 200, body)
        for response_id, body in enumerate(bodies)
    ]


def test_invalid_messages_are_quarantined_with_first_matching_reason(spark, tmp_path):
    valid_json = make_message("ann")
    payloads_by_reason = {
        "blank": [None, "", " \t\r\n"],
        "corrupt": [
            *(
                valid_json[:-1],
                f"{valid_json} trailing",
                valid_json + valid_json,
                f"{valid_json},{valid_json}",
                f"{valid_json}]",
                f"{valid_json},1]",
                f"[{valid_json}]",
            ),
            *(
                valid_json.replace('"', "'"),
                valid_json[:-1] + ",}",
                valid_json[:-1] + ', "x": NaN}',
                f"/* note */{valid_json}",
            ),
            *("<html>", "7", "null", '"text"', "\xa0"),
        ],
        "no_user": [
            "{}",
            '{"user": null}',
            '{"user": [1]}',
            '{"User": {}}',
            f'{{"quoted_status": {valid_json}}}',
        ],
        "bad_name": [
            '{"user": {}}',
            make_message(None),
            make_message(7, protected=None),
            make_message(["ann"]),
        ],
        "bad_protected": [
            make_message("ann", protected=flag) for flag in (None, "false", 0, {})
        ],
    }
    valid_payloads = [
        valid_json,
        f" \n{valid_json}\t",
        make_message(""),
        '{"user": 1, "user": {"protected": true, "screen_name": "b"}}',
    ]
    expected = [
        (payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    input_dir = write_tables(
        tmp_path,
        stream_messages=make_stream_rows(
            valid_payloads + [payload for payload, _ in expected]
        ),
    )

    assert_rows_equal(
        intake.messages_quarantined(spark, input_dir).select("payload", "reason"),
        expected,
    )
    parsed_df = intake.messages_parsed(spark, input_dir)
    assert to_sorted_rows(parsed_df, "seq", "screen_name") == [
        (1, "ann"),
        (2, "ann"),
        (3, ""),
        (4, "b"),
    ]


def test_type_mismatch_nulls_only_affected_field(spark, tmp_path):
    payloads = [
        make_message(
            "a", (1, -2.5, 99), id=2**63 - 1, created_at=format_api_timestamp(5)
        ),
        make_message("a", (1e300, 1e-7), id=2**63, created_at="2024-02-30T00:00:00Z"),
        make_message("a", ("1", 2), id="3", created_at="2024-03-04 00:00:00"),
        make_message("a", (1,), id=3.0, created_at="2024-03-04T24:00:00Z"),
        make_message("a", id=-3, created_at="2024-03-04T23:59:60Z", coordinates=[1, 2]),
        make_message(
            "a",
            (0.1, 41.123456789012345),
            id=-3,
            created_at=format_api_timestamp(5) + "\n",
        ),
        make_message(
            "a", (True, 2), id=True, created_at={"at": format_api_timestamp(5)}
        ),
    ]
    parsed_df = intake.messages_parsed(
        spark, write_tables(tmp_path, stream_messages=make_stream_rows(payloads))
    )
    assert to_sorted_rows(
        parsed_df, "seq", "id", "created_at", "lon", "lat", "redelivery"
    ) == [
        (1, 2**63 - 1, at(5), 1.0, -2.5, False),
        (2, None, None, 1e300, 1e-7, False),
        (3, None, None, None, None, False),
        (4, None, None, None, None, False),
        (5, -3, None, None, None, False),
        (6, -3, None, 0.1, 41.123456789012345, True),
        (7, None, None, None, None, False),
    ]


def test_member_deduplication_keeps_first_line_by_number_then_city(spark, tmp_path):
    lines = [
        "10,Rio,ann",
        " 009 , SÃO Paulo , ann ,x",
        "9,Zug,ann",
        "1,Rio,Ann",
        "1,\tRio,tab\t",
    ]
    lines += ["١,Rio,ann", "1,Rio"]
    input_dir = write_tables(
        tmp_path, roster_lines=[("run.txt", line) for line in lines]
    )
    expected_members = [
        ("ann", 9, "são paulo", 3),
        ("Ann", 1, "rio", 1),
        ("tab\t", 1, "\trio", 1),
    ]
    assert_rows_equal(rosters.roster_members(spark, input_dir), expected_members)
    rejected_df = rosters.roster_rejects(spark, input_dir).select("line", "reason")
    assert_rows_equal(
        rejected_df, [("١,Rio,ann", "bad_number"), ("1,Rio", "too_few_fields")]
    )


def test_page_parsing_preserves_item_index_and_id_precision(spark, tmp_path):
    items = [
        None,
        make_timeline_item(2**53 + 1, 'é "quoted"\n'),
        make_timeline_item("2"),
        make_timeline_item(3, 5, lang=[], user={"id": -1}),
    ]
    pages = [
        (1, "ann", at(0), 200, json.dumps(items)),
        (2, "ann", at(0), 200, json.dumps(items) + "x"),
    ]
    parsed_df = statuses.timeline_pages_parsed(
        spark, write_tables(tmp_path, timeline_pages=pages), tmp_path / "out"
    )
    assert to_sorted_rows(parsed_df, "item_no", "id", "user_id", "lang", "text") == [
        (1, 2**53 + 1, 7, "en", 'é "quoted"\n'),
        (3, 3, -1, None, None),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine/pages")).select(
        "page_id", "item_no", "reason"
    )
    assert_rows_equal(
        quarantined_df,
        [(1, 0, "bad_element"), (1, 2, "bad_element"), (2, None, "corrupt")],
    )


def test_duplicate_trait_uses_last_numeric_score(spark, tmp_path):
    body = profile(
        [
            make_trait_node("Openness", SCORES, trait_score)
            for trait_score in (0.2, 0.8, "high")
        ]
    )
    input_dir = write_tables(
        tmp_path,
        roster_lines=[("f", "1,Rio,ann")],
        profile_responses=make_response_rows(body),
    )
    assert_rows_equal(
        profiles.city_big_five(spark, input_dir),
        [("rio", 1, 0.8, None, None, None, None)],
    )


def test_documents_contain_latest_statuses_with_all_eight_fields(spark, tmp_path):
    timeline = [
        status(status_id, "ann", None, lang=None, reply_to=1 if status_id % 2 else None)
        for status_id in range(401)
    ]
    input_dir = write_tables(tmp_path, statuses=timeline + timeline[-5:])
    statuses.user_documents(spark, input_dir, tmp_path / "out")
    (document,) = [
        json.loads(row.value)
        for row in spark.read.text(str(tmp_path / "out/documents")).collect()
    ]
    assert [item["id"] for item in document["contentItems"]] == [
        str(status_id) for status_id in range(400, 0, -1)
    ]
    assert document["contentItems"][0] == {
        "userid": "7",
        "id": "400",
        "sourceid": "python-twitter",
        "contenttype": "text/plain",
        "language": None,
        "content": None,
        "reply": True,
        "forward": False,
    }
