"""The versioned roster table: one row per user, partitioned by city."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits.functions.text import normalize_city_name
from citytraits.sources.folders import Folder
from citytraits.sources.stored import batch_folder, next_batch_id

_SCHEMA = (
    "screen_name string, number bigint, city string, n_lines bigint, city_key string"
)


@dataclass(frozen=True)
class MemberTable:
    """A versioned roster. Reads use the latest version."""

    folder: Folder

    def next_version(self) -> int:
        """Return the next version number, or 0 if no version exists."""
        return next_batch_id(self.folder)

    def write(self, version: int, members_df: DataFrame) -> DataFrame:
        """Write a version unless it already exists, and return its stored rows."""
        keyed_df = members_df.withColumn(
            "city_key", _city_partition_key(F.col("city"))
        ).hint("rebalance", "city_key")
        return (
            batch_folder(self.folder, version)
            .write_table(keyed_df, partition_by=["city_key"])
            .drop("city_key")
        )

    def present(self) -> Folder:
        """Return the folder of the latest version, or of version 0 if none exists yet."""
        return batch_folder(self.folder, max(self.next_version() - 1, 0))

    def read(self, *cities: str) -> DataFrame:
        """Read the current members. If ``cities`` are given (case-insensitive), scan only their partitions."""
        df = self.folder.spark.read.schema(_SCHEMA).parquet(self.present().path)
        if cities:
            names = [normalize_city_name(F.lit(city)) for city in cities]
            df = df.filter(
                F.col("city_key").isin(*map(_city_partition_key, names))
                & F.col("city").isin(*names)
            )
        return df.drop("city_key")


def _city_partition_key(city: Column) -> Column:
    """Return a partition key that is safe on any file system. Several cities may map to the same key."""
    return F.regexp_replace(F.substring(city, 1, 64), "[^a-z0-9]", "-")
