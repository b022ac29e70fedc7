"""Queries that apply each corpus operator, with its production settings, to a full table in a data folder."""

from __future__ import annotations

import hashlib
import logging
import os
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits.execution import materialize
from citytraits.llm import decontamination, html_extraction, language_id, quality, warc
from citytraits.llm.batches import make_text_udf
from citytraits.llm.bpe import Tokenizer, load_ranks
from citytraits.llm.documents import text_or_empty, with_struct_fields
from citytraits.llm.html_examples import generate_example_pages
from citytraits.llm.jaccard_join import cluster_near_duplicates
from citytraits.llm.line_dedup import remove_repeated_lines
from citytraits.llm.pseudonyms import pseudonymise
from citytraits.llm.substring_dedup import remove_repeated_passages
from citytraits.sources.folders import Folder
from citytraits.sources.tables import DataPaths, repartition_if_needed, table_path

log = logging.getLogger(__name__)

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
KEY_SETTING = "spark.citytraits.pseudonyms.secret"
# Lets the report run without any setup. This key is public, so its pseudonyms offer no protection.
_DEMO_KEY = "trial"


def read_corpus_table(spark: SparkSession, data: DataPaths, table: str) -> DataFrame:
    """Read all columns of a Parquet table, repartitioning it across all cores if it has too few partitions."""
    return repartition_if_needed(
        spark.read.parquet(table_path(data, table)), data, table
    )


def load_default_tokenizer(
    spark: SparkSession, vocab_dir: str | None = None
) -> Tokenizer:
    """Load the multilingual tokenizer from ``vocab_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer(
        spark,
        load_ranks(Path(vocab_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE),
    )


def document_languages(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Predict every document's language with a model trained on the two thirds that are not ``held_out``."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_corpus_table(spark, data, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    return language_id.predict_languages(docs.drop("lang"), model).drop("text")


def archived_pages(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Round-trip all pages through Zstandard-compressed WARC files and return each page's record metadata."""
    with Folder.scratch(spark) as scratch:
        archive_path = (scratch / "archives").path
        warc.write_archives(read_corpus_table(spark, data, "pages"), archive_path)
        records = materialize(
            warc.read_archives(spark, archive_path).drop(
                "file", "date", "url", "payload"
            )
        )
    resolved = warc.resolve_revisits(records).withColumn(
        "refers_to", F.col("original_page_id")
    )
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def documents_without_repeated_lines(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Deduplicate non-blank runs of lines across all documents, keeping the first occurrence."""
    return remove_repeated_lines(
        read_corpus_table(spark, data, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Extract the main text of every page, using a decision tree trained on the built-in example pages."""
    tree = html_extraction.fit_block_tree(generate_example_pages(spark))
    extracted = html_extraction.extract_main_text(
        read_corpus_table(spark, data, "pages"), tree
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def pseudonymised_documents(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Pseudonymise the PII in every document, using the key in ``spark.citytraits.pseudonyms.secret``."""
    docs = read_corpus_table(spark, data, "documents").select("doc_id", "text")
    if (key := spark.conf.get(KEY_SETTING, _DEMO_KEY)) == _DEMO_KEY:
        log.warning("%s is not set, so anyone can undo these pseudonyms.", KEY_SETTING)
    return pseudonymise(docs, key)


def near_duplicate_components(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Link documents with Jaccard similarity >= 0.85 on four-word shingles, and label the connected components."""
    docs = read_corpus_table(spark, data, "documents").select("doc_id", "text")
    return cluster_near_duplicates(docs, shingle_words=4, similarity=0.85).drop("text")


def repeated_passage_report(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Remove 50-word passages found in an earlier document; report word counts and a digest of the remaining words."""

    def summarize_text(text: bytes) -> tuple[int, str]:
        words = text.split()
        return len(words), hashlib.sha256(b" ".join(words)).hexdigest()

    deduped_docs = remove_repeated_passages(
        read_corpus_table(spark, data, "documents").select("doc_id", "text"), window=50
    )
    summary_udf = make_text_udf(
        lambda texts: map(summarize_text, texts), "n_kept long, kept_sha256 string"
    )
    return with_struct_fields(deduped_docs, summary_udf(text_or_empty())).select(
        "doc_id",
        (F.col("n_kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        "kept_sha256",
    )


def contamination_report(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Flag documents that contain a benchmark item or 13 consecutive words of one, allowing up to 20% edits."""
    docs = read_corpus_table(spark, data, "documents").select("doc_id", "text")
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data, "benchmark")
    )
    return decontamination.flag_leaks(docs, leaks).drop("text")


def token_report(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Encode and decode every document; report the token count and digests of the token ids and decoded text."""

    def summarize_tokens(ids: np.ndarray, decoded: bytes) -> tuple[int, str, str]:
        return (
            len(ids),
            hashlib.sha256(ids.astype("<u4")).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    tokenizer = load_default_tokenizer(spark)
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    docs = read_corpus_table(spark, data, "documents").select("doc_id", "text")
    return with_struct_fields(
        docs,
        tokenizer.decode_into(
            tokenizer.encode(F.col("text")), summarize_tokens, schema
        ),
    ).drop("text")


def quality_report(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Report every document's quality metrics and whether it and its host pass the quality checks."""
    docs = read_corpus_table(spark, data, "documents").select(
        "doc_id", "source", "text"
    )
    scored_docs = quality.with_host_quality(
        materialize(quality.apply_rules(docs).drop("text"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_docs.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "failed",
        "host",
        "host_rate",
        "host_rejected",
    )
