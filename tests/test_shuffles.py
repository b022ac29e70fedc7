"""Tests for shuffle row counts and for correctness on skewed keys and edge-case rows.

All accounts, texts and response bodies are synthetic.
"""

from __future__ import annotations

import itertools
import json
import random
import threading
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytraits.execution import BROADCAST_BYTES, is_hot_key, create_local_df
from citytraits.operators import messages, responses
from citytraits.plans import behaviour, intake
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.rows import make_stream_rows, make_message, status, write_tables

POST_SCHEMA = "user_id long, seq long, screen_name string, protected boolean"
RESPONSE_SCHEMA = "response_id long, http_code int, body string"
TERMS = ["".join(letters) for letters in itertools.product("abcdef", repeat=3)]
ROSTER = [("f", f"{i},{'Rio' if i % 2 else 'Zug'},u{i}") for i in range(200)]


def iter_shuffle_row_counts(plan) -> Iterator[int]:
    """Yield the number of rows written by each shuffle in an executed plan."""
    name, children = plan.nodeName(), plan.children()
    if name == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    elif name == "AdaptiveSparkPlan":
        yield from iter_shuffle_row_counts(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from iter_shuffle_row_counts(plan.plan())
    for i in range(children.size()):
        yield from iter_shuffle_row_counts(children.apply(i))


@pytest.fixture
def with_shuffles(spark, monkeypatch):
    """Provide a runner that returns a job's rows and shuffle row counts, including those of checkpointed plans."""
    df_class = type(spark.range(0))
    test_thread = threading.current_thread()
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        if threading.current_thread() is test_thread:
            checkpointed_dfs.append(df)
        return original_checkpoint(df)

    def run(
        job: Callable[..., DataFrame], *args: object
    ) -> tuple[list[tuple], list[int]]:
        checkpointed_dfs.clear()
        rows = to_sorted_rows(result_df := job(*args))
        plans = [
            df._jdf.queryExecution().executedPlan()
            for df in (*checkpointed_dfs, result_df)
        ]
        return rows, [
            count for plan in plans for count in iter_shuffle_row_counts(plan)
        ]

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return run


def iter_expected_intervals(posts: list[tuple]) -> Iterator[tuple]:
    for user_id, user_posts in itertools.groupby(
        sorted(posts, key=lambda post: post[:2]), lambda post: post[0]
    ):
        runs = [
            list(run) for _, run in itertools.groupby(user_posts, lambda post: post[2:])
        ]
        for interval_no, run in enumerate(runs, start=1):
            to_seq = runs[interval_no][0][1] if interval_no < len(runs) else None
            yield user_id, interval_no, *run[0][2:], len(run), run[0][1], to_seq, runs[
                -1
            ][0][2]


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_is_hot_key_classifies_every_row(spark, hot_key):
    other_keys = [*map(str, range(100)), "hot" if hot_key is None else None]
    df = create_local_df(spark, zip([hot_key] * 50 + other_keys), "key string")
    is_hot = is_hot_key(df, "key")
    assert to_sorted_rows(df.filter(is_hot)) == [(hot_key,)] * 50
    assert_rows_equal(df.filter(~is_hot), zip(other_keys))
    assert df.filter(~is_hot_key(df.limit(0), "key")).count() == 151


def test_account_intervals_shuffle_posts_once(spark, with_shuffles):
    posts = [
        (seq % 100, seq, "new" if seq % 10 == 0 and seq > 1500 else "old", False)
        for seq in range(3000)
    ]
    intervals, shuffle_row_counts = with_shuffles(
        messages.account_spells, create_local_df(spark, posts, POST_SCHEMA)
    )
    assert_rows_equal(intervals, iter_expected_intervals(posts))
    assert len(posts) <= sum(shuffle_row_counts) < 1.2 * len(posts)


def test_account_intervals_handle_hot_key_and_null_fields(spark):
    rng = random.Random(0)
    account_states = [
        ("a", False),
        ("a", True),
        ("A", False),
        (None, False),
        ("a", None),
    ]
    user_ids = [7 if rng.random() < 0.4 else rng.randrange(200) for _ in range(1500)]
    posts = [
        (user_id, 3 * i - 99, *rng.choices(account_states, [12, 1, 1, 1, 1])[0])
        for i, user_id in enumerate(user_ids)
    ]
    rng.shuffle(posts)
    posts_df = create_local_df(spark, [*posts, (None, 10**6, "a", False)], POST_SCHEMA)
    assert_rows_equal(messages.account_spells(posts_df), iter_expected_intervals(posts))


def test_duplicate_and_invalid_messages_do_not_split_account_intervals(spark, tmp_path):
    def make_post(user_id: int | None, post_id: int | None, name: str = "ann") -> str:
        return make_message(
            name,
            id=post_id,
            user={"id": user_id, "screen_name": name, "protected": False},
        )

    payloads = [
        make_post(user_id, post_id)
        for user_id in range(30)
        for post_id in (user_id, None)
    ]
    rows = make_stream_rows(
        [
            *payloads,
            make_post(5, 5, "redelivered"),
            make_post(99, 6),
            make_post(None, 100),
            None,
            "",
        ],
        first=0,
    )
    intervals_df = intake.account_history(
        spark, write_tables(tmp_path, stream_messages=rows * 2)
    )
    assert_rows_equal(
        intervals_df,
        [
            (user_id, 1, "ann", False, 2, 2 * user_id, None, "ann")
            for user_id in range(30)
        ],
    )


def make_tree_json(node_id: str) -> str:
    return json.dumps({"tree": {"id": node_id}})


def make_root_node_row(response_id: int | None, node_id: str) -> tuple:
    return response_id, "0", 0, node_id, None, None, True


@pytest.mark.parametrize("n_copies", [1, 3000])
def test_response_bodies_are_shuffled_once_regardless_of_duplicate_count(
    spark, with_shuffles, n_copies
):
    response_rows = [(i, 200, make_tree_json(f"n{i}")) for i in range(300)]
    responses_df = create_local_df(
        spark, response_rows + response_rows[:1] * n_copies, RESPONSE_SCHEMA
    )
    nodes, shuffle_row_counts = with_shuffles(responses.tree_nodes, responses_df)
    assert_rows_equal(nodes, [make_root_node_row(i, f"n{i}") for i in range(300)])
    assert len(response_rows) <= sum(shuffle_row_counts) < 1.1 * len(response_rows)


def test_distinct_bodies_with_same_id_are_all_parsed_across_partitions(spark):
    nodes_df = responses.tree_nodes(
        create_local_df(
            spark,
            [(7, 200, make_tree_json(f"n{i}")) for i in range(300)],
            RESPONSE_SCHEMA,
        )
    )
    partition_sizes = [
        count
        for _, count in to_sorted_rows(nodes_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 300 and max(partition_sizes) < 150


def test_tree_nodes_handles_duplicate_failed_and_null_responses(spark):
    base_rows = [(i, 200, make_tree_json("a")) for i in range(100)]
    duplicate_or_null_id_rows = [
        (1, 200, make_tree_json("b")),
        (2, 200, make_tree_json("a") + " "),
        (None, 200, make_tree_json("c")),
    ]
    invalid_rows = [
        (3, 500, make_tree_json("d")),
        (4, None, make_tree_json("e")),
        (5, 200, None),
        (6, 200, ""),
        (None, 200, None),
    ]
    nodes_df = responses.tree_nodes(
        create_local_df(
            spark,
            (base_rows + duplicate_or_null_id_rows + invalid_rows) * 2,
            RESPONSE_SCHEMA,
        )
    )
    assert_rows_equal(
        nodes_df,
        [
            *(make_root_node_row(i, "a") for i in range(100)),
            make_root_node_row(1, "b"),
            make_root_node_row(2, "a"),
            make_root_node_row(None, "c"),
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_distinctive_terms_avoid_shuffling_each_member_term_pair(
    spark, tmp_path, monkeypatch, with_shuffles, broadcast_bytes
):
    monkeypatch.setattr("citytraits.execution.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    statuses = [
        status(i, f"u{i % 200}", " ".join(rng.sample(TERMS, 50))) for i in range(400)
    ]
    data = write_tables(tmp_path, roster_lines=ROSTER, statuses=statuses)
    terms, shuffle_row_counts = with_shuffles(
        behaviour.city_distinctive_terms, spark, data
    )
    assert len(terms) == 2 * 20
    assert len(ROSTER) < sum(shuffle_row_counts) < 20 * len(ROSTER)


def test_high_volume_author_terms_are_not_aggregated_into_one_row(
    spark, tmp_path, with_shuffles
):
    statuses = [
        status(i, f"u{i % 2 * 2}", TERMS[i // 2 % len(TERMS)]) for i in range(21_000)
    ]
    data = write_tables(tmp_path, roster_lines=ROSTER, statuses=statuses)
    terms, shuffle_row_counts = with_shuffles(
        behaviour.city_distinctive_terms, spark, data
    )
    assert [row[:5] for row in terms] == [
        ("zug", term, rank, 2, 0) for rank, term in enumerate(TERMS[:20], start=1)
    ]
    assert 2 * len(TERMS) <= max(shuffle_row_counts) < len(statuses) / 10


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_distinctive_terms_handle_skew_empty_text_duplicates_and_null_authors(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("citytraits.execution.BROADCAST_BYTES", broadcast_bytes)
    texts_by_author = {
        "u0": ["Sun, sun and rain", None, "", "  fog  "] * 3000,
        "u1": [None, "123"] * 6000,
        "u2": [None, "", " ", "42 \u6771\u4eac"],
        "u3": ["", "sun", None, "caf\u00e9s\tRAIN\n", "7"],
        "u4": ["rain", "bow"],
        "u5": ["rainbow " * 2000],
        "U5": ["unlisted"],
        None: ["nameless"],
    }
    posts = [
        (author, text) for author, texts in texts_by_author.items() for text in texts
    ]
    statuses = [status(i, *post) for i, post in enumerate(posts)]
    data = write_tables(
        tmp_path, roster_lines=[*ROSTER, ("f", None)] * 2, statuses=statuses * 2
    )
    assert_matches_sql(
        behaviour.city_distinctive_terms(spark, data), "city_distinctive_terms", data
    )
