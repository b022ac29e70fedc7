"""Jobs that maintain the stored timelines and prepare them for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits.execution import materialize
from citytraits.operators import timelines
from citytraits.plans.inputs import Inputs
from citytraits.sources.folders import Folder, Output
from citytraits.sources.stored import BatchTable, KeyedTable, next_batch_id
from citytraits.sources.tables import SCHEMAS, DataPaths

_REJECT_SCHEMA = "page_id bigint, item_no int, screen_name string, fetched_at timestamp, http_code int, body string, reason string"


def _parse_and_quarantine_pages(inputs: Inputs, folder: Folder) -> DataFrame:
    """Parse pages once, quarantine rejects from pages not already quarantined, and return the valid statuses."""
    parsed_pages = materialize(inputs.screened_pages())
    quarantine = BatchTable(folder / "quarantine/pages", _REJECT_SCHEMA)
    new_rejects = timelines.get_page_rejects(parsed_pages).join(
        quarantine.read(), "page_id", "left_anti"
    )
    quarantine.write(next_batch_id(quarantine.folder), new_rejects)
    return timelines.get_valid_statuses(parsed_pages)


def timeline_pages_parsed(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Parse fetched timeline pages into status rows.

    Writes failed pages, malformed bodies and skipped elements to ``quarantine/pages``.
    """
    return _parse_and_quarantine_pages(
        Inputs(spark, data), Folder.for_output(spark, output)
    )


def statuses_upsert(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Upsert statuses from fetched pages by id, keeping the most recently fetched version.

    The keyed output table ``statuses`` is initialized from the input of the same name. Each merge atomically
    appends only new or changed rows, and jobs that read the table as ``statuses`` see only the latest
    version of each id. Returns the full table with each row's ``merge_action`` for this run.
    Rejects are written to ``quarantine/pages``.
    """
    inputs = Inputs(spark, data)
    folder = Folder.for_output(spark, output)
    table = KeyedTable(folder / "statuses", SCHEMAS["statuses"], ["id"])
    table.write(0, inputs.table("statuses").distinct())
    existing = table.read()
    changes = materialize(
        timelines.get_changed_statuses(
            existing, _parse_and_quarantine_pages(inputs, folder)
        )
    )
    if not changes.isEmpty():
        table.write(next_batch_id(table.folder), changes)
    unchanged = existing.join(changes, "id", "left_anti").withColumn(
        "merge_action", F.lit("unchanged")
    )
    return unchanged.unionByName(changes)


def newest_statuses(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return each user's latest 400 statuses as two pages of 200."""
    latest_statuses = timelines.get_latest_statuses(
        Inputs(spark, data).table("statuses"), "lang", "text"
    )
    page_no = timelines.page_number().cast("int").alias("page_no")
    return latest_statuses.select(
        "id", "screen_name", "recency", page_no, "lang", "text"
    )


def timeline_cursors(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Split each stored timeline into pages of 200, each with the pagination cursor for the next older page."""
    return timelines.build_page_cursors(Inputs(spark, data).table("statuses"))


def content_items(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Convert each status to the content item format that the scoring service expects."""
    statuses = timelines.deduplicate_statuses(
        Inputs(spark, data).table("statuses"), *timelines.ITEM_COLUMNS
    )
    return statuses.select(timelines.content_item().alias("item")).select("item.*")


def user_documents(
    spark: SparkSession, data: DataPaths, output: Output = None
) -> DataFrame:
    """Build one scoring request per user from their latest 400 statuses.

    Writes ``documents`` as JSON Lines, one line per user.
    """
    inputs = Inputs(spark, data)
    latest_statuses = timelines.get_latest_statuses(
        inputs.table("statuses"), *timelines.ITEM_COLUMNS
    )
    documents = materialize(timelines.build_documents(latest_statuses))
    json_lines = documents.select(timelines.document_json("screen_name"))
    (inputs.output(output, "statuses") / "documents").write_lines(json_lines)
    return documents


def stale_scores(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Find users who have posted since they were last scored, for incremental rescoring."""
    inputs = Inputs(spark, data)
    columns = ("id", "screen_name", "created_at")
    fetched_statuses = timelines.get_valid_statuses(inputs.screened_pages())
    statuses = (
        inputs.table("statuses")
        .select(*columns)
        .union(fetched_statuses.select(*columns))
    )
    return timelines.count_statuses_since_scoring(statuses, inputs.current_responses())
