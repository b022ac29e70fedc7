"""Test the roster collectors against a reference implementation that processes messages sequentially."""

from __future__ import annotations

import random
from typing import NamedTuple

import pytest

from citytraits.plans import collection
from citytraits.streaming.collection import roster_collect_stream
from citytraits.streaming.runner import Pace
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.rows import (
    make_stream_rows,
    land,
    make_message,
    read_text_lines,
    write_file,
    write_tables,
)

BOUNDING_BOXES = [
    (1, "West", 0.0, 0.0, 4.0, 1.0),
    (3, "Middle", 2.0, 0.0, 6.0, 1.0),
    (4, "East", 5.0, 0.0, 9.0, 1.0),
]


class Post(NamedTuple):
    name: str
    lon: int
    protected: bool = False


def make_random_posts(seed: int, count: int = 120) -> list[Post]:
    rng = random.Random(seed)
    return [
        Post(f"u{rng.randrange(25)}", rng.randrange(11), rng.random() < 0.25)
        for _ in range(count)
    ]


def posts_to_stream_rows(posts: list[Post]) -> list[tuple]:
    return make_stream_rows(
        make_message(post.name, (post.lon, 1), post.protected) for post in posts
    )


def simulate_collector(
    posts: list[Post], quota: int, from_the_start: bool = False
) -> list[tuple]:
    """Return the expected roster rows by scanning the messages for one bounding box at a time."""
    roster = {}
    hit_count = 0
    stream = enumerate(posts, start=1)
    for city_pos, city, west, _, east, _ in BOUNDING_BOXES:
        remaining_quota = quota
        for seq, post in enumerate(posts, start=1) if from_the_start else stream:
            if west <= post.lon <= east:
                hit_count += 1
                if not post.protected and post.name not in roster:
                    roster[post.name] = (
                        post.name,
                        hit_count,
                        city_pos,
                        city,
                        seq,
                        f"{hit_count},{city},{post.name}",
                    )
                    remaining_quota -= 1
                    if not remaining_quota:
                        break
    return list(roster.values())


@pytest.mark.parametrize(("seed", "quota"), [(0, 1), (1, 4), (2, 7), (3, 11), (4, 50)])
def test_live_and_replayed_rosters_match_reference(spark, tmp_path, seed, quota):
    posts = make_random_posts(seed)
    shuffled_rows = random.Random(seed).sample(posts_to_stream_rows(posts), len(posts))
    data_dir = write_tables(
        tmp_path, stream_messages=shuffled_rows, city_boxes=BOUNDING_BOXES[::-1]
    )
    assert_rows_equal(
        collection.roster_collect(spark, data_dir, quota=quota),
        simulate_collector(posts, quota),
    )
    assert_rows_equal(
        collection.roster_replay(spark, data_dir, quota=quota),
        simulate_collector(posts, quota, from_the_start=True),
    )


def test_user_skipped_after_quota_stays_eligible_for_next_city(spark, tmp_path):
    posts = [
        Post("hidden", 0, True),
        Post("ann", 0),
        Post("bob", 0),
        Post("ann", 3),
        Post("bob", 3),
    ]
    data_dir = write_tables(
        tmp_path, stream_messages=posts_to_stream_rows(posts), city_boxes=BOUNDING_BOXES
    )
    assert to_sorted_rows(
        collection.roster_collect(spark, data_dir, quota=1), "line"
    ) == [("2,West,ann",), ("4,Middle,bob",)]


def test_rerun_is_idempotent(spark, tmp_path):
    posts = make_random_posts(5)
    output_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path,
        stream_messages=[*posts_to_stream_rows(posts), *make_stream_rows(["{"], 999)],
        city_boxes=BOUNDING_BOXES,
    )
    for _ in range(2):
        collection.roster_collect(spark, data_dir, output_dir, quota=5)
    assert read_text_lines(output_dir / "roster") == sorted(
        row[-1] for row in simulate_collector(posts, 5)
    )
    assert to_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine/messages")), "seq", "reason"
    ) == [(999, "corrupt")]


def test_quarantines_names_containing_delimiters(spark, tmp_path):
    posts = [Post("ann", 0), Post("x\n1,West,forged", 0), Post("ann,other", 0)]
    data_dir = write_tables(
        tmp_path, stream_messages=posts_to_stream_rows(posts), city_boxes=BOUNDING_BOXES
    )
    assert collection.roster_collect(spark, data_dir, tmp_path / "out").count() == 3
    assert read_text_lines(tmp_path / "out/roster") == ["1,West,ann"]
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine/roster_users"))
    assert to_sorted_rows(quarantined_df, "number", "reason") == [
        (2, "bad_name"),
        (3, "bad_name"),
    ]


def test_rejects_city_name_containing_delimiter_before_writing(spark, tmp_path):
    boxes = [(0, "Washington, DC", 0.0, 0.0, 4.0, 1.0)]
    data_dir = write_tables(
        tmp_path,
        stream_messages=posts_to_stream_rows([Post("ann", 0)]),
        city_boxes=boxes,
    )
    with pytest.raises(ValueError, match="Washington, DC"):
        collection.roster_collect(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_rejects_rerun_with_changed_settings_or_messages(spark, tmp_path):
    rows = posts_to_stream_rows([Post("ann", 0), Post("bob", 0), Post("cy", 0)])
    output_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path, stream_messages=rows[:2], city_boxes=BOUNDING_BOXES
    )
    collection.roster_collect(spark, data_dir, output_dir)
    with pytest.raises(FileExistsError, match="other quota"):
        collection.roster_collect(spark, data_dir, output_dir, quota=1)
    write_file(data_dir / "stream_messages.parquet", "stream_messages", rows)
    with pytest.raises(FileExistsError, match="other stream_messages"):
        collection.roster_collect(spark, data_dir, output_dir)


def test_stream_matches_reference_across_batches_restarts_and_replays(spark, tmp_path):
    posts = make_random_posts(6)
    output_dir = tmp_path / "out"
    rows = posts_to_stream_rows(posts)
    write_file(tmp_path / "city_boxes.parquet", "city_boxes", BOUNDING_BOXES)

    def run_stream(*batches: list[tuple]) -> list[tuple]:
        land(tmp_path, "stream_messages", *batches)
        return to_sorted_rows(
            roster_collect_stream(
                spark, tmp_path, output_dir, quota=5, pace=Pace(files_per_batch=1)
            )
        )

    assert_rows_equal(
        run_stream(rows[:3], rows[3:25]), simulate_collector(posts[:25], 5)
    )
    # Simulate a crash by deleting the last commit, which forces that micro-batch to be replayed.
    for commit_file in (output_dir / "checkpoints/collector/commits").glob("*1*"):
        commit_file.unlink()
    assert_rows_equal(
        run_stream(rows[25:100], rows[100:]), simulate_collector(posts, 5)
    )
    assert len(simulate_collector(posts[:100], 5)) == 5 * len(BOUNDING_BOXES)
    assert read_text_lines(output_dir / "roster") == sorted(
        row[-1] for row in simulate_collector(posts, 5)
    )


def test_append_continues_numbering_and_skips_existing_users(spark, tmp_path):
    posts = [
        Post("known", 0),
        Post("new", 10),
        Post("new", 3, True),
        Post("new", 5),
        Post("Known", 9),
    ]
    lines = [
        ("old.txt", "7,Rio,known"),
        ("old.txt", "40,Zug,known"),
        ("old.txt", "99,broken"),
    ]
    data_dir = write_tables(
        tmp_path,
        stream_messages=posts_to_stream_rows(posts),
        city_boxes=BOUNDING_BOXES,
        roster_lines=lines,
    )
    output_dir = tmp_path / "out"

    expected = [
        ("known", 7, "rio", False),
        ("new", 43, "middle", True),
        ("Known", 44, "east", True),
    ]
    assert_rows_equal(collection.roster_append(spark, data_dir, output_dir), expected)
    assert_rows_equal(
        collection.roster_append(spark, data_dir, output_dir),
        [(*row[:3], False) for row in expected],
    )
    assert read_text_lines(output_dir / "roster") == ["43,middle,new", "44,east,Known"]


def test_random_sample_is_unbiased_by_arrival_order_or_name(spark, tmp_path):
    posts = [Post(f"u{i:04}", 3) for i in range(3000)] + [
        Post("few", 9),
        Post("hidden", 9, True),
    ]
    rows = posts_to_stream_rows(posts)
    orderings = {"forward": rows, "backward": rows[::-1]}
    data_dirs = [
        write_tables(
            tmp_path / name, stream_messages=ordered_rows, city_boxes=BOUNDING_BOXES
        )
        for name, ordered_rows in orderings.items()
    ]
    samples = [
        to_sorted_rows(
            collection.roster_random_sample(spark, data_dir, data_dir / "out")
        )
        for data_dir in data_dirs
    ]
    assert samples[0] == samples[1]
    assert samples[0][0] == ("few", 4, 1)
    assert {row[1:] for row in samples[0][1:]} == {(1, 3000)}
    assert (
        len(samples[0]) == len(read_text_lines(tmp_path / "forward/out/roster")) == 1001
    )
    assert 450 <= sum(name < "u1500" for name, _, _ in samples[0][1:]) <= 550


def test_quota_must_be_positive(spark, empty_tables):
    with pytest.raises(ValueError, match="quota"):
        collection.roster_collect(spark, empty_tables, quota=0)
