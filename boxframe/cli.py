"""Command-line interface with one subcommand per job and one option per scalar job parameter."""

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence

from boxframe.plans.catalog import Job, discover_jobs
from boxframe.session import build_session
from boxframe.sources.job_output import get_current_output_path
from boxframe.workspace import temporary_tables

_OPTION_TYPES = (str, int, float, bool)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs or discover_jobs()).parse_args(argv))
    job, master, result_path, show_limit = (
        options.pop(name) for name in ("job", "master", "result", "show")
    )
    spark = build_session(master)
    with temporary_tables():
        result_df = job(spark, **options)
        if result_path:
            result_df.write.parquet(result_path)
        else:
            result_df.show(show_limit, truncate=60)
    if options.get("output"):
        print(
            "Output:",
            get_current_output_path(spark, options["output"]) or options["output"],
        )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "boxframe", description="Prepare training data and evaluate training runs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master; by default the one given to spark-submit"
        )
        subparser.add_argument(
            "--result",
            help="write the job's result to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to show"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        param_type, *_ = typing.get_args(parameter.annotation) or (
            parameter.annotation,
        )
        option = "--" + name.replace("_", "-")
        if param_type not in _OPTION_TYPES:
            continue
        if param_type is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(option, type=param_type, required=True)
        else:
            parser.add_argument(
                option,
                type=param_type,
                default=parameter.default,
                help="default: %(default)s",
            )
