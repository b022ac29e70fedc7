"""Command-line interface: ``citytraits JOB --data FOLDER --output FOLDER``.

Each job is exposed as a subcommand of the same name, with its keyword-only parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from citytraits.plans import (
    answers,
    behaviour,
    collection,
    comparison,
    fetching,
    geography,
    intake,
    learning,
    profiles,
    rosters,
    scoring,
    statuses,
)
from citytraits.session import build_session
from citytraits.sources.services import HttpScoring, HttpTimelines
from citytraits.sources.tables import SCHEMAS, MissingTableError, table_path
from citytraits.streaming import collection as live_collection
from citytraits.streaming import monitoring, scores
from citytraits.streaming.runner import Pace

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    *(intake, collection, rosters, fetching, statuses, scoring, answers, profiles),
    *(comparison, geography, behaviour, learning, live_collection, monitoring, scores),
)
_TABLE_OPTIONS = {
    "stream_messages": "--messages",
    "city_boxes": "--gazetteer",
    "districts": "--districts",
    "roster_lines": "--roster",
    "fetch_log": "--fetch-log",
    "statuses": "--statuses",
    "timeline_pages": "--pages",
    "profile_responses": "--responses",
    "trait_lexicon": "--lexicon",
    "parsed_messages": "--parsed-messages",
    "members": "--members",
}
_SERVICES = {
    fetching.timeline_fetch_remote: HttpTimelines,
    scoring.personality_scoring_remote: HttpScoring,
}


def get_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="citytraits", description="Personality profiles of cities, on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_jobs().items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_common_arguments(subparser, job)
        for parameter in _get_job_parameters(job):
            _add_parameter_option(subparser, parameter)
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the selected job and write or show its result."""
    job, options = arguments.job, vars(arguments)
    paths = (
        {table: table_path(arguments.data, table) for table in SCHEMAS}
        if arguments.data
        else {}
    )
    paths |= {table: options[table] for table in _TABLE_OPTIONS if options[table]}
    kwargs = {
        parameter.name: _get_parameter_value(arguments, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    if "output" in options:
        kwargs["output"] = arguments.output
    result_df = job(spark, paths, **kwargs)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for ``citytraits`` and ``python -m citytraits``."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("citytraits").setLevel(logging.INFO)
    try:
        run(build_session(arguments.master, dict(arguments.set)), arguments)
    except MissingTableError as exc:
        parser.error(
            f"this job reads {exc.table}: give {_TABLE_OPTIONS[exc.table]} or --data"
        )
    except FileExistsError as exc:
        parser.error(str(exc))


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's keyword-only parameters except ``clock``, since the CLI always uses the system clock."""
    parameters = inspect.signature(job).parameters.values()
    return [
        param
        for param in parameters
        if param.kind is param.KEYWORD_ONLY and param.name != "clock"
    ]


def _add_common_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    table_group = parser.add_argument_group("input tables")
    table_group.add_argument(
        "--data", metavar="FOLDER", help="a folder with TABLE.parquet for each table"
    )
    for table, option in _TABLE_OPTIONS.items():
        table_group.add_argument(
            option, dest=table, metavar="PATH", help=f"read {table} from here"
        )
    if "output" in inspect.signature(job).parameters:
        parser.add_argument(
            "--output",
            metavar="FOLDER",
            required=True,
            help="the run's folder; reuse it to resume",
        )
    parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="write the rows as Parquet instead of showing some",
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="override a Spark setting",
    )


def _add_parameter_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    match parameter.name:
        case "pace":
            parser.add_argument(
                "--files-per-batch",
                type=int,
                metavar="N",
                help="bound the size of a micro-batch",
            )
            parser.add_argument(
                "--interval",
                help="keep running, and look for new files this often: '1 minute'",
            )
        case "service":
            parser.add_argument("--url", required=True, help="the service's address")
            parser.add_argument(
                "--token-variable",
                metavar="NAME",
                help="the executors' variable with the token",
            )
        case "apps":
            parser.add_argument(
                option,
                nargs="+",
                required=True,
                help="the callers, each with its own rate limit",
            )
        case "cities":
            parser.add_argument(
                "--city",
                dest="cities",
                nargs="+",
                action="extend",
                default=[],
                metavar="NAME",
            )
        case "scorer":
            parser.add_argument(
                option,
                type=pkgutil.resolve_name,
                default=default,
                metavar="MODULE:FUNCTION",
            )
        case _ if isinstance(default, bool):
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        case _:
            parser.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )


def _get_parameter_value(arguments: argparse.Namespace, name: str) -> object:
    if name == "pace":
        return Pace(arguments.files_per_batch, arguments.interval)
    if name == "service":
        return _SERVICES[arguments.job](arguments.url, arguments.token_variable)
    return getattr(arguments, name)
