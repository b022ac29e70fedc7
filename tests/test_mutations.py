"""Fuzz the parsers against Python's JSON module with thousands of randomly mutated synthetic payloads."""

from __future__ import annotations

import copy
import json
import random
from collections.abc import Iterator

import pytest

from citytraits.functions.traits import KEY_FACET_POSITION, TRAITS
from citytraits.plans import intake, statuses
from tests.compare import to_sorted_rows
from tests.rows import (
    make_stream_rows,
    at,
    make_message,
    make_timeline_item,
    profile,
    make_trait_node,
    write_tables,
)

FUZZ_VALUES = [
    *(
        None,
        True,
        False,
        0,
        -1,
        2**63 - 1,
        -(2**63),
        2**63,
        10**40,
        100.0,
        0.1 + 0.2,
        1e-9,
        -1e22,
    ),
    *(
        "",
        "true",
        "7",
        "1.5",
        "NaN",
        "é😀\0",
        "Openness",
        "Openness_f3",
        [],
        [1, 2],
        {},
        {"id": 1},
    ),
]
FUZZ_CHARACTERS = "{}[],:\"'\\ \t\n\0\x0c\xa0\ufeff-+.0e/#"


def iter_container_keys(value: object) -> Iterator[tuple]:
    """Recursively yield ``(container, key)`` for every dict key and list index in a value."""
    if isinstance(value, dict | list):
        for key in value if isinstance(value, dict) else range(len(value)):
            yield value, key
            yield from iter_container_keys(value[key])


def mutate_json(text: str, rng: random.Random, max_replacements: int) -> str:
    """Replace up to ``max_replacements`` JSON values, then sometimes insert, delete or replace a character."""
    value = json.loads(text)
    for container, key in rng.sample(
        list(iter_container_keys(value)), rng.randrange(max_replacements + 1)
    ):
        container[key] = copy.deepcopy(rng.choice(FUZZ_VALUES))
    text = json.dumps(value, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.6:
        return text
    position = rng.choice([0, len(text), *rng.sample(range(len(text)), 6)])
    return (
        text[:position]
        + rng.choice(["", *FUZZ_CHARACTERS])
        + text[position + rng.randrange(2) :]
    )


def parse_json(text: str) -> object:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    # An unpaired surrogate cannot be encoded as UTF-8; Spark stores it as a question mark.
    return json.loads(json.dumps(value, ensure_ascii=False).encode(errors="replace"))


def get_at_path(value: object, path: list, *allowed_types: type) -> object:
    """Return the value at ``path``, or None if it is missing or its type is not in ``allowed_types``."""
    for key in path:
        if isinstance(key, str):
            value = value.get(key) if isinstance(value, dict) else None
        else:
            value = value[key] if isinstance(value, list) and key < len(value) else None
    return value if type(value) in allowed_types else None


def get_id_at_path(value: object, *path: str) -> int | None:
    id_value = get_at_path(value, list(path), int)
    return id_value if id_value is not None and -(2**63) <= id_value < 2**63 else None


def test_fuzzed_messages_match_reference_parser(spark, tmp_path):
    rng = random.Random(1)
    rows = make_stream_rows(
        mutate_json(make_message("ann", (-12.795, 53.0), id=2**53 + 1), rng, 2)
        for _ in range(6000)
    )
    expected = []
    for seq, _, payload in rows:
        message = parse_json(payload)
        user = get_at_path(message, ["user", "screen_name"], str), get_at_path(
            message, ["user", "protected"], bool
        )
        point = [
            get_at_path(message, ["coordinates", "coordinates", axis], int, float)
            for axis in (0, 1)
        ]
        if None not in user:
            point = (None, None) if None in point else map(float, point)
            expected.append((seq, get_id_at_path(message, "id"), *user, *point))

    parsed_df = intake.messages_parsed(
        spark, write_tables(tmp_path, stream_messages=rows)
    )
    assert (
        to_sorted_rows(parsed_df, "seq", "id", "screen_name", "protected", "lon", "lat")
        == expected
    )


def test_fuzzed_timeline_pages_match_reference_parser(spark, tmp_path):
    rng = random.Random(3)
    valid_body = json.dumps([make_timeline_item(2**53 + i) for i in range(3)])
    rows = [
        (page_id, "ann", at(0), 200, mutate_json(valid_body, rng, 5))
        for page_id in range(1500)
    ]
    expected = [
        (
            page_id,
            item_no,
            get_id_at_path(item, "id"),
            get_id_at_path(item, "user", "id"),
            get_at_path(item, ["text"], str),
        )
        for page_id, *_, body in rows
        for item_no, item in enumerate(get_at_path(parse_json(body), [], list) or [])
    ]
    parsed_df = statuses.timeline_pages_parsed(
        spark, write_tables(tmp_path, timeline_pages=rows)
    )
    actual = to_sorted_rows(parsed_df, "page_id", "item_no", "id", "user_id", "text")
    assert actual == [row for row in expected if None not in row[:4]]


@pytest.fixture(scope="module")
def bodies() -> list[str]:
    rng = random.Random(2)
    valid_body = profile(
        [make_trait_node(name, [0.0, 0.1, 0.2, 0.3, 0.4, 1]) for name in TRAITS]
    )
    return [mutate_json(valid_body, rng, 12) for _ in range(1500)]


@pytest.fixture
def answer_tables(spark, bodies, tmp_path):
    rows = [
        (response_id, "ann", at(0), 200, body)
        for response_id, body in enumerate(bodies)
    ]
    return write_tables(tmp_path, profile_responses=rows)


def extract_facets(bodies: list[str], key_facets_only: bool) -> list[tuple]:
    facet_rows = {}
    for response_id, body in enumerate(bodies):
        for node in (
            get_at_path(
                parse_json(body),
                ["tree", "children", 0, "children", 0, "children"],
                list,
            )
            or []
        )[:5]:
            trait = get_at_path(node, ["id"], str)
            for position, child in enumerate(
                get_at_path(node, ["children"], list) or []
            ):
                facet = get_at_path(child, ["id"], str)
                score = get_at_path(child, ["percentage"], int, float)
                if (
                    trait in TRAITS
                    and None not in (facet, score)
                    and (position == KEY_FACET_POSITION[trait] or not key_facets_only)
                ):
                    facet_rows[response_id, facet] = (
                        response_id,
                        trait,
                        facet,
                        float(score),
                    )
    return list(facet_rows.values())


def flatten_tree(node: object, path: str, parent_id: str | None) -> Iterator[tuple]:
    if isinstance(node, dict):
        node_id = get_at_path(node, ["id"], str)
        score = get_at_path(node, ["percentage"], int, float)
        children = get_at_path(node, ["children"], list) or []
        is_leaf = not any(isinstance(child, dict) for child in children)
        yield path, path.count("."), node_id, parent_id, (
            None if score is None else float(score)
        ), is_leaf
        for position, child in enumerate(children):
            yield from flatten_tree(child, f"{path}.{position}", node_id)
