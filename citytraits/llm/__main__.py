"""Command-line interface: ``python -m citytraits.llm JOB --data FOLDER --result FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from citytraits.llm import queries
from citytraits.session import build_session

_JOBS = (
    queries.archived_pages,
    queries.page_texts,
    queries.document_languages,
    queries.quality_report,
    queries.pseudonymised_documents,
    queries.documents_without_repeated_lines,
    queries.repeated_passage_report,
    queries.near_duplicate_components,
    queries.contamination_report,
    queries.token_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m citytraits.llm", description="Training corpus jobs, on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("``", "'").replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data",
            metavar="FOLDER",
            required=True,
            help="holds TABLE.parquet for each table",
        )
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            required=True,
            help="a new folder for the rows",
        )
        subparser.add_argument(
            "--master",
            help="a Spark master such as local[8]; leave it out under spark-submit",
        )
    arguments = parser.parse_args(argv)
    arguments.job(build_session(arguments.master), arguments.data).write.parquet(
        arguments.result
    )


if __name__ == "__main__":
    main()
