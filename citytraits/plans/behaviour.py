"""Jobs that compare posting behaviour across cities, based on member timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citytraits.operators import replies, sketches, writing
from citytraits.plans.inputs import Inputs
from citytraits.sources.tables import DataPaths


def city_posting_habits(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Summarize posting volume, reply share and peak posting hour for each city's members."""
    inputs = Inputs(spark, data)
    return writing.summarize_posting_habits(inputs.table("statuses"), inputs.members())


def city_distinctive_terms(
    spark: SparkSession, data: DataPaths, *, count: int = 20
) -> DataFrame:
    """Find the terms that best distinguish each city's members from those of other cities."""
    inputs = Inputs(spark, data)
    return writing.find_distinctive_terms(
        inputs.spread_table("statuses"), inputs.members(), count
    )


def approx_city_terms(
    spark: SparkSession, data: DataPaths, *, min_share: float = 0.004
) -> DataFrame:
    """Find each city's most frequent terms with approximate counts, and flag those missing from the lexicon."""
    inputs = Inputs(spark, data)
    return sketches.estimate_frequent_terms(
        inputs.table("statuses"),
        inputs.members(),
        inputs.table("trait_lexicon"),
        min_share,
    )


def city_conversations(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Resolve reply chains to their root status to measure conversation length and locality."""
    inputs = Inputs(spark, data)
    return replies.summarize_conversations(inputs.table("statuses"), inputs.members())


def city_by_reply_ties(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Infer a city for authors not on the roster by propagating members' city labels over the reply graph."""
    inputs = Inputs(spark, data)
    return replies.propagate_city_labels(inputs.table("statuses"), inputs.members())
