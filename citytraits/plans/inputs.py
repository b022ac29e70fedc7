"""Input tables and derived views shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits.operators import messages, responses, roster, timelines
from citytraits.operators.geofence import Geofence
from citytraits.sources.folders import Folder, Output
from citytraits.sources.members import MemberTable
from citytraits.sources.tables import (
    DataPaths,
    compute_fingerprints,
    has_explicit_path,
    read_stream,
    read_table,
    repartition_if_needed,
    table_path,
)


@dataclass(frozen=True)
class Inputs:
    """Lazy views of the input tables; a job reads only the tables it requests.

    Parsing dominates a job's cost. If ``data`` has a path for ``parsed_messages`` or ``members`` written
    by an upstream job, that table is read instead of the raw messages or the roster text.
    """

    spark: SparkSession
    data: DataPaths

    def output(self, output: Output, *tables: str, **settings: object) -> Folder:
        """Return the output folder, tagged with table fingerprints and settings so reruns can't reuse stale results."""
        folder = Folder.for_output(self.spark, output)
        if output is None:
            return folder
        return replace(
            folder,
            recipe=compute_fingerprints(self.spark, self.data, tables) | settings,
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table as is."""
        return read_table(self.spark, self.data, name)

    def spread_table(self, name: str) -> DataFrame:
        """Read an input table, repartitioning so that expensive per-row work uses all cores even for one small file."""
        return repartition_if_needed(self.table(name), self.data, name)

    def stream(self, name: str, files_per_batch: int | None) -> DataFrame:
        """Read an input table as a file stream."""
        return read_stream(self.spark, self.data, name, files_per_batch)

    def spread_stream(self, name: str, files_per_batch: int | None) -> DataFrame:
        """Read an input table as a file stream, repartitioned as in ``spread_table``."""
        return repartition_if_needed(
            self.stream(name, files_per_batch), self.data, name
        )

    def city_fence(self, *label_columns: str) -> Geofence:
        """Build a geofence from the city bounding boxes, labelled with ``city_pos`` and ``label_columns``."""
        return Geofence(self.table("city_boxes"), ["city_pos", *label_columns])

    def district_fence(self, *label_columns: str) -> Geofence:
        """Build a geofence from the districts, labelled with ``district_id`` and ``label_columns``."""
        return Geofence(self.table("districts"), ["district_id", *label_columns])

    def screened_messages(self, *fields: str) -> DataFrame:
        """Parse the user and the given fields from all stream messages; invalid rows get a rejection reason."""
        return messages.parse_messages(self.spread_table("stream_messages"), fields)

    def messages(self, *columns: str) -> DataFrame:
        """Return the given columns of the valid messages, including redeliveries."""
        if has_explicit_path(self.data, "parsed_messages"):
            return self.table("parsed_messages").select(*columns)
        return messages.filter_valid_messages(self.screened_messages(*columns)).select(
            *columns
        )

    def posts(self, *columns: str) -> DataFrame:
        """Return the given columns of the valid messages, excluding redeliveries."""
        if has_explicit_path(self.data, "parsed_messages"):
            return (
                self.table("parsed_messages").filter("not redelivery").select(*columns)
            )
        return messages.posts(
            messages.filter_valid_messages(self.screened_messages("id", *columns)),
            *columns,
        )

    def public_points(self, *columns: str) -> DataFrame:
        """Return the user, coordinates and given columns of public messages, including redeliveries."""
        return messages.filter_public_messages(
            self.messages("screen_name", "protected", "lon", "lat", *columns)
        )

    def public_posts(self, *columns: str) -> DataFrame:
        """Return the user, coordinates and given columns of public messages, excluding redeliveries."""
        return messages.filter_public_messages(
            self.posts("screen_name", "protected", "lon", "lat", *columns)
        )

    def screened_lines(self) -> DataFrame:
        """Parse all roster lines; invalid rows get a rejection reason."""
        return roster.parse_lines(self.spread_table("roster_lines"))

    def listed_members(self) -> DataFrame:
        """Return the users in the roster text, each with their count of valid lines as ``n_lines``."""
        return roster.members(
            roster.filter_valid_lines(self.screened_lines()),
            F.count("*").alias("n_lines"),
        )

    def members(self) -> DataFrame:
        """Return the ``screen_name``, ``number`` and ``city`` of each roster member."""
        if has_explicit_path(self.data, "members"):
            return (
                MemberTable(Folder(self.spark, table_path(self.data, "members")))
                .read()
                .drop("n_lines")
            )
        return roster.members(roster.filter_valid_lines(self.screened_lines()))

    def screened_pages(self) -> DataFrame:
        """Parse all elements of the fetched timeline pages; invalid rows get a rejection reason."""
        return timelines.parse_pages(self.spread_table("timeline_pages"))

    def member_statuses(self, *columns: str) -> DataFrame:
        """Return each member's latest statuses, with the given columns and the member's ``city``."""
        return timelines.get_latest_statuses(self.table("statuses"), *columns).join(
            self.members(), "screen_name"
        )

    def screened_responses(self) -> DataFrame:
        """Parse the key facets from all scoring responses; invalid rows get a rejection reason."""
        return responses.parse_responses(self.spread_table("profile_responses"))

    def current_responses(self, *columns: Column | str) -> DataFrame:
        """Return the given columns of each user's latest usable response."""
        return responses.get_latest_responses(self.screened_responses(), *columns)

    def scored_members(self, *columns: Column | str) -> DataFrame:
        """Inner join members to the given columns of their latest usable response."""
        return self.members().join(self.current_responses(*columns), "screen_name")

    def member_scores(self) -> DataFrame:
        """Return one row per member and key facet: ``screen_name``, ``facet``, ``city`` and ``score``."""
        scores = responses.explode_facet_scores(
            self.scored_members("facets"), "screen_name", "city"
        )
        return scores.select("screen_name", "facet", "city", "score")

    def member_vectors(self) -> DataFrame:
        """Return ``screen_name``, ``city`` and ``vector`` for members with all five key facets."""
        return responses.trait_vectors(
            self.scored_members("facets"), "screen_name", "city"
        )
