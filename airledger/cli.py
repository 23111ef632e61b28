"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from airledger.plans.catalogue import JOBS
from airledger.session import session_builder
from airledger.sources.upkeep import compact_tables

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its result or write it to Parquet."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result_dir", None)
    spark = session_builder(f"airledger {job_name}").getOrCreate()
    if job_name == "compact_tables":
        print(*compact_tables(spark, **options), sep="\n")
        return
    result = JOBS[job_name](spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser's subcommands, options and help text from job signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="airledger")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)

    def add_command(function: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        return subparsers.add_parser(
            function.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )

    for job in JOBS.values():
        _add_options(add_command(job), job)
    add_command(compact_tables).add_argument(
        "output_dir", help="folder of stored tables"
    )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="folder of input tables, each as NAME.parquet")
    parser.add_argument(
        "--result-dir", help="new folder for the result, which is otherwise shown"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        flag = "--" + name.replace("_", "-")
        if name == "output_dir":
            parser.add_argument(
                flag, help="folder for stored tables, models and saved progress"
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            kwargs = _get_argument_kwargs(parameter.annotation) | {
                "default": parameter.default
            }
            parser.add_argument(flag, help="default: %(default)s", **kwargs)


def _get_argument_kwargs(annotation: type) -> dict:
    if annotation is bool:
        return {"action": "store_true"}
    value_type = (*typing.get_args(annotation), annotation)[0]
    is_sequence = typing.get_origin(annotation) is Sequence
    return {
        "type": _PARSERS.get(value_type, value_type),
        "nargs": "+" if is_sequence else None,
    }
