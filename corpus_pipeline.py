"""Build a tokenised training corpus from raw documents: filter, deduplicate, decontaminate and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citytraits.llm import stages

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("line_dedup", stages.drop_repeated_lines),
    ("jaccard_join", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("byte_bpe", stages.tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``. Each stage's Parquet table is saved under ``output``, if given."""
    return stages.run_stages(spark, sf_dir, STAGES, output)
