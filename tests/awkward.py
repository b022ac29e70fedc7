"""Small edge-case tables with malformed rows, duplicates, ties and skew (one user has a third of all rows).

All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import json
import random

from citytraits.functions.traits import TRAITS
from tests.rows import (
    KEY_FACETS,
    at,
    make_uniform_profile,
    make_message,
    make_timeline_item,
    profile,
    status,
    make_trait_node,
    format_api_timestamp,
)

HOT_USER = "feed"
USERS = [f"user{i}" for i in range(40)] + ["User1", "zoë", "😀", "ｚ"]
BOXES = [
    (2, "Alpha", 0.0, 0.0, 1.0, 1.0),
    (5, " SÃO Beta", 0.5, 0.5, 2.0, 2.0),
    (6, "Swapped", 4.0, 0.0, 3.0, 1.0),
    (7, "alpha", -1.0, -1.0, 0.0, 0.0),
    (9, "Beyond", 170.0, 80.0, 200.0, 95.0),
]
_POINTS = [
    (0, 0),
    (1, 1),
    (0.5, 0.5),
    (0.505, 0.515),
    (0.25, 0.75),
    (1.5, 2),
    (-0.5, -0.005),
    (3.5, 0.5),
    (190, 91),
]
_WORDS = [
    "calm",
    "Calm",
    "BOLD",
    "bold's",
    "café",
    "sun-lit",
    "rain",
    "x1y",
    "\n",
    "дом",
    "quiet",
]
_LARGE_ID = 2**60


def generate_tables() -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(11)
    return {
        "stream_messages": _generate_messages(rng),
        "city_boxes": BOXES,
        "districts": [
            (1, "North", 2, 0.0, 0.5, 1.0, 1.0),
            (2, "North", 2, 0.0, 0.0, 1.0, 0.5),
            (3, None, 5, 0.499, 0.499, 0.502, 0.502),
            (4, "Idle", 5, 10.0, 10.0, 17.0, 17.0),
        ],
        "roster_lines": _generate_roster(rng),
        "fetch_log": _generate_calls(rng),
        "statuses": _generate_statuses(rng),
        "timeline_pages": _generate_pages(),
        "profile_responses": _generate_responses(rng),
        "trait_lexicon": [
            ("calm", KEY_FACETS[0], 0.5),
            ("calm", KEY_FACETS[1], -0.25),
            ("bold", KEY_FACETS[0], 1.5),
            ("rain", KEY_FACETS[4], 0.0),
            ("café", KEY_FACETS[2], 2.0),
            ("caf", "unscored facet", 1.0),
        ],
    }


def _random_user(rng: random.Random) -> str:
    return HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 5) + [rows[0]] * 20
    return rng.sample(rows, len(rows))


def _generate_messages(rng: random.Random) -> list[tuple]:
    invalid_payloads = [
        None,
        "",
        " \t\r\n",
        "<html>",
        "[]",
        "7",
        "null",
        '{"delete": {"id": 1}}',
        '{"user": "x"}',
    ]
    invalid_payloads += [
        make_message("cut")[:-1],
        make_message(7),
        make_message("text", protected="false"),
        make_message("none", protected=None),
    ]
    invalid_coordinates = [None, [], [1], ["0.5", 0.5], [0.5, None]]
    rows = []
    for seq in range(0, 1500, 3):
        arrival_seconds = 700 * seq // 3
        created_at = format_api_timestamp(
            arrival_seconds + rng.choice([0, 0, -3600, 3600, -3601, -90_000])
        )
        payload = make_message(
            _random_user(rng),
            rng.choice(_POINTS * 4 + invalid_coordinates),
            rng.random() < 0.2,
            id=rng.choice(
                [_LARGE_ID + seq] * 6
                + [_LARGE_ID + seq - 3, _LARGE_ID, None, "12", 2**64]
            ),
            created_at=rng.choice([created_at] * 9 + ["2024-02-30T00:00:00Z", 5]),
        )
        rows.append(
            (
                seq,
                at(arrival_seconds),
                rng.choice(invalid_payloads) if rng.random() < 0.1 else payload,
            )
        )
    # Include delete notices that arrive before or after their post, are duplicated, or match no post.
    deleted_ids = [
        _LARGE_ID,
        _LARGE_ID + 1497,
        _LARGE_ID + 1494,
        _LARGE_ID + 6,
        str(_LARGE_ID + 12),
        _LARGE_ID + 9,
        _LARGE_ID,
        5,
    ]
    delete_notices = [
        (seq, at(700 * seq // 3), json.dumps({"delete": {"status": {"id": post_id}}}))
        for seq, post_id in zip(range(1, 1500, 210), deleted_ids, strict=True)
    ]
    return rng.sample(rows, len(rows)) + delete_notices


def _generate_roster(rng: random.Random) -> list[tuple]:
    cities = ["Alpha", " ALPHA ", "são beta", "SÃO Beta", "Unlisted", "a/b=c"]
    lines = [
        f"{rng.randrange(12):0{rng.choice([1, 3])}},{rng.choice(cities)}, {_random_user(rng)}"
        for _ in range(90)
    ]
    lines += [
        "",
        "  ",
        "1,Alpha",
        ",,",
        "x,Alpha,bad",
        "-1,Alpha,bad",
        f"{10**18},Alpha,bad",
        "3,,bad",
        "3,Alpha, ",
    ]
    lines += ["4,Alone,loner,extra,fields", "5,Alpha,silent"]
    return _with_duplicates(
        rng, [(rng.choice(["a.txt", "b.txt"]), line) for line in lines]
    )


def _generate_calls(rng: random.Random) -> list[tuple]:
    http_codes = [200] * 5 + [404, 429, 429, 503, None]
    rows = [
        (
            call_id,
            _random_user(rng),
            rng.choice("aA"),
            at(rng.randrange(12) * 300),
            rng.choice([1, 2]),
            rng.choice(http_codes),
        )
        for call_id in range(120)
    ]
    burst_rows = [
        (1000 + i, HOT_USER, "a", at(600 + i / 2), 2, 200) for i in range(310)
    ]
    return _with_duplicates(rng, rows + burst_rows)


def _generate_statuses(rng: random.Random) -> list[tuple]:
    authors = [HOT_USER] * 450 + [
        rng.choice([*USERS, "outsider1", "outsider2"]) for _ in range(300)
    ]
    rows = [
        status(
            _LARGE_ID + i,
            author,
            rng.choice(
                [None, "", "123"]
                + [" ".join(rng.choices(_WORDS, k=rng.randrange(1, 9)))] * 9
            ),
            rng.choice(
                [
                    None,
                    None,
                    _LARGE_ID + i - 1,
                    _LARGE_ID + i - 1,
                    _LARGE_ID + i,
                    _LARGE_ID + rng.randrange(800),
                ]
            ),
            lang=rng.choice(["en", "en", "EN", "de", "und", None]),
            seconds=rng.randrange(-200_000, 900_000),
        )
        for i, author in enumerate(rng.sample(authors, len(authors)))
    ]
    # Add a reply chain through users outside the roster, and an author isolated in the reply graph.
    rows += [
        status(status_id, f"far{status_id // 2}", "quiet", status_id - 1)
        for status_id in range(2, 14)
    ]
    return _with_duplicates(
        rng, [*rows, status(1, "loner", None), status(20, "hermit", "rain")]
    )


def _generate_pages() -> list[tuple]:
    invalid_items = [
        None,
        5,
        make_timeline_item("8"),
        make_timeline_item(2**63),
        make_timeline_item(9, user=None),
    ]
    wrong_types_item = make_timeline_item(
        31, 5, lang=None, created_at="yesterday", in_reply_to_status_id=1.5
    )
    pages = [
        (
            "hermit",
            200,
            json.dumps(
                [
                    make_timeline_item(20, "rain"),
                    *invalid_items,
                    make_timeline_item(30, "first"),
                    make_timeline_item(30, "é\n"),
                ]
            ),
        ),
        (
            "user1",
            200,
            json.dumps(
                [
                    wrong_types_item,
                    make_timeline_item(
                        _LARGE_ID + 3, created_at=format_api_timestamp(10**7)
                    ),
                ]
            ),
        ),
        ("user2", 200, json.dumps([make_timeline_item(31, "later page")])),
        ("user3", 200, "[]"),
        ("user3", 200, json.dumps([make_timeline_item(40)])[:-1]),
        ("user3", 200, '{"errors": []}'),
        ("user3", 200, None),
        ("user4", 429, json.dumps([make_timeline_item(41)])),
        ("user4", None, None),
    ]
    return [
        (page_id, screen_name, at(0), http_code, body)
        for page_id, (screen_name, http_code, body) in enumerate(pages)
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    def generate_body() -> str | None:
        traits = [
            make_trait_node(
                name, [rng.randrange(20) / 20 for _ in range(6)], rng.random()
            )
            for name in TRAITS
        ]
        rng.shuffle(traits)
        duplicate_trait = make_trait_node(traits[0]["id"], [0.9] * 6, None)
        malformed_trait = make_trait_node(
            traits[0]["id"], [0.1, None, "0.3", True, 2], "high"
        )
        edge_cases = [
            traits[:3],
            [{"id": "Other"}, *traits],
            [*traits[:4], duplicate_trait],
            [malformed_trait, *traits[1:]],
            [None, 3],
            [],
        ]
        invalid_bodies = [None, "[]", '{"tree": null}', profile(traits)[:-2]]
        return rng.choice(
            [profile(traits)] * 14
            + [profile(nodes) for nodes in edge_cases]
            + invalid_bodies
        )

    offset_seconds = [0, 900, 1500, 86_400, 604_799, 604_800, 1_900_000, -5]
    rows = [
        (
            response_id,
            _random_user(rng),
            at(rng.choice(offset_seconds)),
            rng.choice([200] * 9 + [400, None]),
            generate_body(),
        )
        for response_id in range(180)
    ]
    return _with_duplicates(
        rng, [*rows, (500, "loner", at(0), 200, make_uniform_profile(0.3))]
    )
