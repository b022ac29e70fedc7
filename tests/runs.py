"""Run each job once per input dataset and share the result across tests."""

from __future__ import annotations

import inspect
from concurrent.futures import Executor, Future
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from citytraits import cli

JOBS = cli.get_jobs()


class BackgroundJobRunner:
    """Run jobs in the background with default settings, caching their results and output directories."""

    def __init__(self, spark: SparkSession, pool: Executor, output_root: Path):
        self._spark = spark
        self._pool = pool
        self._folder = output_root
        self._started: dict[tuple[str, Path], Future] = {}

    def start(self, job: str, data_dir: Path) -> Future:
        """Submit a job for ``data_dir`` unless already submitted, and return its future."""
        if (job, data_dir) not in self._started:
            self._started[job, data_dir] = self._pool.submit(self._run, job, data_dir)
        return self._started[job, data_dir]

    def result(self, job: str, data_dir: Path) -> pa.Table:
        """Wait for the job and return its result as an Arrow table."""
        return self.start(job, data_dir).result()

    def output(self, job: str, data_dir: Path) -> Path:
        """Wait for the job and return its output directory."""
        self.result(job, data_dir)
        return self._folder / data_dir.name / job

    def stored(self, job: str, data_dir: Path, table_name: str) -> DataFrame:
        """Read a Parquet table written by the job."""
        return self._spark.read.parquet(str(self.output(job, data_dir) / table_name))

    def _run(self, job: str, data_dir: Path) -> pa.Table:
        writes_output = "output" in inspect.signature(JOBS[job]).parameters
        job_kwargs = (
            {"output": self._folder / data_dir.name / job} if writes_output else {}
        )
        return JOBS[job](self._spark, data_dir, **job_kwargs).toArrow()


def get_selected_jobs(request) -> list[str]:
    """Return the distinct ``job`` parameter values of the requesting module's tests selected in this session."""
    items = [
        item
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    ]
    return sorted({item.callspec.params["job"] for item in items})
