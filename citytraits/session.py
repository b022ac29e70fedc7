"""SparkSession setup and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs rerun the same stages; the default codegen cache holds only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # With a class loader per session, every streaming query would recompile the same stages.
    "spark.sql.artifact.isolation.enabled": "false",
    # Some streaming queries keep state for every user or call, which does not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("citytraits").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under the shared ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder until the program
    ends. On a cluster that would be invisible to the other machines and lost with its own.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        if not checkpoint_dir:
            atexit.register(
                shutil.rmtree,
                checkpoint_dir := tempfile.mkdtemp(prefix="citytraits-"),
                ignore_errors=True,
            )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()
