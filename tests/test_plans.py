"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import itertools
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from citytraits.execution import (
    join_lookup,
    create_local_df,
    prepare_lookup,
    materialize,
    salted_join,
)
from citytraits.operators import lexicon, ordering, timelines
from citytraits.operators.geofence import Geofence
from citytraits.plans import comparison, fetching, geography, rosters, scoring, statuses
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder
from citytraits.sources.members import MemberTable
from citytraits.sources.stored import compute_covering_ranges, build_range_filter
from citytraits.sources.tables import SCHEMAS
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.rows import status, write_tables
from tests.runs import JOBS


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [geography.district_activity, geography.home_city, comparison.city_contrast]
)
def test_json_is_parsed_once_without_python_udfs(spark, sample_tables, plan_of, job):
    plan = plan_of(job(spark, sample_tables))
    assert plan.count("parseJson") == 1
    assert not re.search("Python|InArrow|InPandas", plan)


def test_spatial_join_is_planned_as_equi_join(spark, sample_tables, plan_of):
    plan = plan_of(geography.district_activity(spark, sample_tables))
    assert "BroadcastHashJoin [_cell_x" in plan
    assert not re.search("NestedLoop|Cartesian", plan)


def test_status_texts_are_shuffled_once(spark, sample_tables, capsys):
    statuses.newest_statuses(spark, sample_tables).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*(text|buf)#", capsys.readouterr().out))
        == 1
    )


def test_large_roster_is_joined_after_timelines_are_truncated(
    spark, sample_tables, plan_of
):
    inputs = Inputs(spark, sample_tables)
    assert "LeftSemi" not in plan_of(
        timelines.get_latest_statuses_for_users(
            inputs.members(), 10**9, inputs.table("statuses"), "text"
        )
    )


def test_global_bounding_box_adds_one_candidate_per_point(spark, sample_tables):
    inputs = Inputs(spark, sample_tables)
    districts_df = inputs.table("districts")
    points_df = inputs.messages("lon", "lat").dropna()
    global_box_df = create_local_df(
        spark, [(-1, "World", 0, -180.0, -90.0, 180.0, 90.0)], SCHEMAS["districts"]
    )
    baseline_count, count_with_global_box = (
        Geofence(boxes_df, ["district_id"]).candidates(points_df).count()
        for boxes_df in (districts_df, districts_df.union(global_box_df))
    )
    assert count_with_global_box - baseline_count == points_df.count() < baseline_count


def test_tokens_are_not_shuffled_by_term(spark, sample_tables, plan_of):
    assert "hashpartitioning(term" not in plan_of(
        scoring.lexicon_service_agreement(spark, sample_tables)
    )


def test_term_correlations_checkpoint_one_row_per_user_not_per_user_term_pair(
    spark, checkpoint_sizes
):
    rng = random.Random(0)
    terms = list(map("".join, itertools.product("abcde", repeat=2)))
    tokens_by_user = {
        f"u{number}": rng.choices(terms, k=40 + number) for number in range(20)
    }
    scores = {name: rng.random() for name in tokens_by_user}
    texts = [
        (name, " ".join(chunk))
        for name, tokens in tokens_by_user.items()
        for chunk in (tokens[:9], tokens[9:])
    ]
    statuses_df = create_local_df(
        spark,
        [*texts, ("u0", None), ("mute", "123")],
        "screen_name string, text string",
    )
    scores_df = create_local_df(
        spark, [*scores.items(), ("mute", 0.5)], "screen_name string, score double"
    )
    lexicon_df = create_local_df(spark, [("ab", "f", 1.0)], SCHEMAS["trait_lexicon"])

    def make_expected_row(term: str) -> tuple:
        frequencies = [
            tokens.count(term) / len(tokens) for tokens in tokens_by_user.values()
        ]
        return (
            "f",
            term,
            20,
            sum(map(bool, frequencies)),
            statistics.correlation(frequencies, [*scores.values()]),
            term == "ab",
        )

    assert_rows_equal(
        lexicon.compute_term_correlations(
            statuses_df, scores_df.withColumn("facet", F.lit("f")), lexicon_df
        ),
        [*map(make_expected_row, terms)],
    )
    assert max(checkpoint_sizes) == 20


def test_scan_prunes_unused_columns(spark, sample_tables, plan_of):
    assert "ReadSchema: struct<screen_name:string>\n" in plan_of(
        fetching.fetch_outcomes(spark, sample_tables)
    )


def test_city_filter_prunes_partitions(spark, awkward_tables, tmp_path, plan_of):
    rosters.roster_members(spark, awkward_tables, tmp_path)
    plan = plan_of(MemberTable(Folder(spark, str(tmp_path / "members"))).read("Alpha"))
    assert re.search(r"PartitionFilters: \[.*city_key#\d+ = alpha", plan)


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of):
    lookup_df = spark.range(100).withColumn("name", F.repeat(F.lit("x"), 1000))
    assert "BroadcastHashJoin" in plan_of(
        spark.range(9).join(prepare_lookup(lookup_df, 200_000), "id")
    )
    assert "Broadcast" not in plan_of(
        spark.range(9).join(prepare_lookup(lookup_df, 50_000), "id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 50 + [None] * 45 + ["a", "b", "b", "unknown"]
    df = create_local_df(spark, enumerate(keys), "id long, key string")
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("b", 5), ("c", 6)],
        "key string, n int",
    )
    assert to_sorted_rows(salted_join(df, lookup_df, ["key"], how)) == to_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert salted_join(df.limit(0), lookup_df, ["key"], how).isEmpty()


def test_salted_join_distributes_hot_key_and_rejects_mismatched_key_types(spark):
    df = spark.range(9000).withColumn("key", F.lit(7))
    lookup_df = create_local_df(spark, [(7,)], "key int")
    joined_df = salted_join(
        materialize(df), materialize(lookup_df).hint("merge"), ["key"]
    )
    partition_counts = [
        count
        for _, count in to_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_counts) == 9000 and max(partition_counts) < 6500
    with pytest.raises(TypeError, match="same types"):
        salted_join(df, create_local_df(spark, [(7,)], "key long"), ["key"])


@pytest.mark.parametrize("hot_key", ["hot", None])
@pytest.mark.parametrize("counted", [False, True])
def test_lookup_join_distributes_hot_key_above_broadcast_threshold(
    spark, monkeypatch, hot_key, counted
):
    monkeypatch.setattr("citytraits.execution.BROADCAST_BYTES", 0)
    edge_case_columns = {
        "key": F.lit(hot_key).cast("string"),
        "a.b": F.create_map(F.lit("id"), "id"),
    }
    df = materialize(spark.range(9000, numPartitions=1).withColumns(edge_case_columns))
    lookup_df = create_local_df(
        spark, [("hot", 9000 if hot_key else 0)], "key string, n long"
    )
    joined_df = join_lookup(
        df, lookup_df, "key", "left", F.col("n") if counted else None
    )
    partition_counts = to_sorted_rows(
        joined_df.groupBy("n", F.spark_partition_id()).count(), "n", "count"
    )
    assert {n for n, _ in partition_counts} == {9000 if hot_key else None}
    assert (
        sum(count for _, count in partition_counts) == 9000
        and max(count for _, count in partition_counts) < 6500
    )


def test_row_numbering_distributes_hot_key_across_partitions(spark):
    numbered_df = ordering.with_place(
        spark.range(9000).withColumn("key", F.lit("hot")), ["key"], ["id"]
    )
    partition_counts = [
        count
        for _, count in to_sorted_rows(
            numbered_df.groupBy(F.spark_partition_id()).agg(F.count_distinct("place"))
        )
    ]
    assert sum(partition_counts) == 9000 and max(partition_counts) < 4500


def test_skewed_statuses_are_filtered_and_deduplicated_before_shuffle(
    spark, tmp_path, plan_of
):
    timeline = [status(status_id, "feed", f"w{status_id}") for status_id in range(5000)]
    input_dir = write_tables(
        tmp_path, statuses=[*timeline, *timeline[-1:] * 3000, status(9000, "ann", None)]
    )
    latest_df = timelines.get_latest_statuses(
        Inputs(spark, input_dir).table("statuses"), "text", limit=2
    )
    assert re.search(
        r"(?s)Exchange hashpartitioning.*partial_collect_set.*Filter .*>= oldest_id",
        plan_of(latest_df),
    )
    assert to_sorted_rows(latest_df) == [
        ("ann", 9000, None, 1),
        ("feed", 4998, "w4998", 2),
        ("feed", 4999, "w4999", 1),
    ]


def test_unsplittable_file_is_repartitioned_across_all_cores(spark, tmp_path, plan_of):
    rng = random.Random(0)
    input_dir = write_tables(
        tmp_path,
        statuses=[
            status(status_id, "ann", rng.randbytes(5000).hex())
            for status_id in range(900)
        ],
    )
    assert "REPARTITION_BY_NUM" in plan_of(
        Inputs(spark, input_dir).spread_table("statuses")
    )
    assert "Exchange" not in plan_of(
        Inputs(spark, input_dir).spread_table("stream_messages")
    )


@pytest.mark.parametrize("n_files", [3, 30])
def test_batch_with_one_late_row_reads_two_files_regardless_of_history_size(
    spark, tmp_path, n_files
):
    source_df = spark.range(100 * n_files, numPartitions=n_files).toDF("second")
    history_df = Folder(spark, str(tmp_path / "history")).write_table(source_df)
    batch_df = create_local_df(
        spark, [(50,), (None,), (now := 100 * n_files,)], "second long"
    )
    filtered_df = history_df.where(
        build_range_filter("second", compute_covering_ranges(batch_df, "second"), 1)
    )
    assert sorted(second for (second,) in filtered_df.collect()) == [
        49,
        50,
        51,
        now - 1,
    ]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 200
    assert history_df.where(
        build_range_filter(
            "second", compute_covering_ranges(batch_df.limit(0), "second"), 1
        )
    ).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "messages_parsed",
        "account_history",
        "newest_statuses",
        "stale_scores",
        "city_distinctive_terms",
    ],
)
def test_job_output_is_unchanged_when_lookups_exceed_broadcast_threshold(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr("citytraits.execution.BROADCAST_BYTES", 0)
    assert_matches_sql(
        JOBS[name](spark, awkward_tables).toArrow(), name, awkward_tables
    )
