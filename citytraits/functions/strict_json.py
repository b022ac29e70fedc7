"""Strict JSON parsing, with no error recovery or type coercion.

``from_json`` coerces the number 7 to the string "7" and accepts trailing content after the closing brace.
This module parses text as a variant and extracts a field only if it has the expected JSON type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytraits.functions.once import compute_once

_UTC_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


@dataclass(frozen=True, eq=False)
class Json:
    """A JSON path into a variant column. Accessors return null if the value is missing or has the wrong type."""

    variant: Column | str
    path: str = "$"

    def at(self, subpath: str) -> Json:
        """Return an accessor for a nested path, such as ``.user.id`` or ``[0]``."""
        return Json(self.variant, self.path + subpath)

    def typed(self, schema: str) -> Column:
        """Extract the value using ``schema``. Mismatched fields become null without affecting the others.

        Spark casts leaf values between types. To avoid this, declare a leaf as ``variant`` and read it with
        ``Json``, or declare a string as ``binary``, which no other JSON type can be cast to.
        """
        return F.try_variant_get(self.variant, self.path, schema)

    def is_object(self) -> Column:
        """Return whether the value is a JSON object; never null."""
        return self.typed("struct<>").isNotNull()

    def string(self) -> Column:
        """Extract a JSON string."""
        return self.typed("binary").cast("string")

    def boolean(self) -> Column:
        """Extract a JSON boolean."""
        return F.create_map(F.lit("true"), F.lit(True), F.lit("false"), F.lit(False))[
            self._unquoted()
        ]

    def number(self) -> Column:
        """Extract any JSON number as a double."""
        return self._unquoted().try_cast("double")

    def integer(self) -> Column:
        """Extract an integer that fits in 64 bits."""
        return F.when(
            F.schema_of_variant(self.typed("variant")) == "BIGINT", self.typed("bigint")
        )

    def time(self) -> Column:
        """Extract a valid UTC timestamp in the format ``2024-03-05T17:23:15Z``."""
        return F.regexp_extract(self.typed("string"), _UTC_TIME, 0).try_cast(
            "timestamp"
        )

    def _unquoted(self) -> Column:
        """Return the value as text, or null if it is a JSON string."""
        return F.when(self.typed("binary").isNull(), self.typed("string"))


def with_parsed_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse ``text`` once into a column for ``json_root``; null unless it is exactly one well-formed JSON value.

    Duplicate keys resolve to the last value, which Spark supports only through a session config.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. To detect trailing content, wrap the text in an array with its
    # own hash as a sentinel: the sentinel is the second element only if nothing else follows that value.
    sentinel = F.col("_seal")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_valid = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    return (
        df.withColumn("_seal", F.xxhash64(text))
        .withColumn("_sealed", wrapped)
        .select(
            *df.columns,
            compute_once(F.when(is_valid, F.col("_sealed"))).alias(output_col),
        )
    )


def json_root(json_col: str) -> Json:
    """Return an accessor for the document root of a column added by ``with_parsed_json``."""
    return Json(json_col, "$[0]")
