"""Write-once outputs on any Hadoop file system.

Each output is written to a hidden staging folder and committed with a rename, so writes are atomic
and nothing is ever overwritten. This makes jobs restartable: a rerun reuses existing outputs,
computes the missing ones, and fails on any that were built from different inputs or settings.
Like Structured Streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytraits.session import checkpoint_folder

Output = str | os.PathLike | None

_MIN_SPLIT_BYTES = 4 << 20
_MIN_PARALLEL_BYTES = 512 << 10
_MANIFEST_FILE = "_recipe.json"


@dataclass(frozen=True)
class Folder:
    """A path on the cluster's file system. ``folder / "name"`` returns a child path.

    ``recipe`` records the inputs and settings used to build the outputs, and is stored with each as a manifest.
    """

    spark: SparkSession
    path: str
    recipe: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def for_output(cls, spark: SparkSession, output: Output) -> Folder:
        """Return the folder for ``output``, defaulting to a new one under the shared checkpoint folder."""
        if output is None:
            return cls(spark, f"{checkpoint_folder(spark)}/run-{uuid.uuid4().hex}")
        return cls(spark, os.fspath(output))

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[Folder]:
        """Yield a temporary folder under the shared checkpoint folder and delete it on exit."""
        folder = cls.for_output(spark, None)
        try:
            yield folder
        finally:
            folder._files.delete(folder._location, True)

    def __truediv__(self, name: str) -> Folder:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._location)

    def is_cramped(self, min_tasks: int) -> bool:
        """Return whether this Parquet input is large enough to parallelize but has under ``min_tasks`` splits.

        Spark splits a file only at row group boundaries, and never into splits smaller than a few megabytes.
        """
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        total_bytes = 0
        num_splits = 0
        for entry in self._files.listStatus(self._location):
            if entry.getPath().getName().startswith(("_", ".")):
                continue
            if entry.isDirectory() or num_splits >= min_tasks:
                return False
            total_bytes += (file_bytes := entry.getLen())
            if file_bytes <= _MIN_SPLIT_BYTES:
                num_splits += 1
                continue
            file = parquet.util.HadoopInputFile.fromStatus(entry, self._files.getConf())
            with closing(parquet.ParquetFileReader.open(file)) as reader:
                num_splits += min(
                    reader.getRowGroups().size(),
                    math.ceil(file_bytes / _MIN_SPLIT_BYTES),
                )
        return total_bytes > _MIN_PARALLEL_BYTES and num_splits < min_tasks

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def fingerprint(self) -> str:
        """Fingerprint all files at this path by name, size and modification time, without opening them."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        digest = F.bit_xor(
            F.xxhash64(F.substring_index("path", "/", -1), "length", "modificationTime")
        )
        return "{} files, {} bytes, digest {}".format(
            *files_df.agg(F.count("*"), F.sum("length"), digest).first()
        )

    def stored_recipe(self) -> dict[str, object]:
        """Return the manifest published with this output, or an empty dict if there is none."""
        if not (manifest_file := self / _MANIFEST_FILE).exists():
            return {}
        with closing(self._files.open(manifest_file._location)) as file:
            return json.loads(file.readAllBytes())

    def is_published(self) -> bool:
        """Return whether this output exists. Raise ``FileExistsError`` if its manifest conflicts with ``recipe``."""
        if not self.exists():
            return False
        manifest = self.stored_recipe() if self.recipe else {}
        if changed := [
            name
            for name, value in self.recipe.items()
            if manifest.get(name, value) != value
        ]:
            raise FileExistsError(
                f"{self.path} was made with other {' and '.join(changed)}; use a new output folder."
            )
        return True

    def move_to(self, target: Folder) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(
                f"Could not publish {target.path}; is another run writing to it?"
            )

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename the folder's files ending in ``old_suffix`` to end in ``new_suffix``."""
        for name in self.names():
            if name.endswith(old_suffix):
                (self / name).move_to(
                    self / (name.removesuffix(old_suffix) + new_suffix)
                )

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a staging path and rename it into place, unless this output already exists."""
        if self.is_published():
            return
        staging = Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )
        staging /= f"_staging-{uuid.uuid4().hex}"
        try:
            write_fn(staging.path)
            if self.recipe:
                with closing(
                    self._files.create((staging / _MANIFEST_FILE)._location)
                ) as file:
                    file.write(json.dumps(dict(self.recipe)).encode())
            staging.move_to(self)
        except Exception:
            self._files.delete(staging._location, True)
            raise

    def write_table(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish ``rows`` as Parquet if not already published, and return the stored table."""
        self.publish(rows.write.partitionBy(*partition_by).parquet)
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path)
            .select(*map(_quote_identifier, rows.columns))
        )

    def write_lines(self, lines_df: DataFrame) -> None:
        """Publish a single string column as text files if not already published."""
        self.publish(lines_df.write.text)

    def read_table(self) -> DataFrame:
        """Read the Parquet table in this folder."""
        return self.spark.read.parquet(self.path)

    def stage(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it is already published; otherwise call ``build_fn`` and write its result."""
        return (
            self.read_table() if self.is_published() else self.write_table(build_fn())
        )


def _quote_identifier(column: str) -> str:
    return "`{}`".format(column.replace("`", "``"))


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared checkpoint folder.

    A checkpoint inherits its plan's size estimate, which iterative self-joins square on every
    iteration until query planning takes minutes. A Parquet table reports its actual size.
    """
    return Folder.for_output(rows.sparkSession, None).write_table(rows)


@contextmanager
def stored_by(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary table partitioned by ``column`` to enable partition pruning."""
    with Folder.scratch(rows.sparkSession) as temp_folder:
        yield temp_folder.write_table(rows, partition_by=[column])
