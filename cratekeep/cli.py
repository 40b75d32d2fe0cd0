"""Catalog, audit and repair a music library: run a job, or look at what one has published."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import Conventions
from cratekeep.plans.catalog.jobs import IncompleteScan
from cratekeep.registry import JOBS
from cratekeep.session import build_session
from cratekeep.sources.formats import FILE_FORMATS, write_table
from cratekeep.sources.snapshots import open_snapshot
from cratekeep.sources.tables import SchemaMismatchError

# Parsers for ``--option`` values, keyed by the type annotation of the job parameter.
_OPTION_TYPES: dict[Any, Callable[[str], Any]] = {
    bool: lambda text: bool(json.loads(text)),
    int: int,
    int | None: int,
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: json.loads(text) if text.startswith("[") else [text],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cratekeep").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (
        FileExistsError,
        FileNotFoundError,
        IncompleteScan,
        SchemaMismatchError,
    ) as error:
        raise SystemExit(f"cratekeep: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="Spark master; by default that of the deployment"
    )
    session.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--rows", type=int, default=20, help="how many rows to print")
    output.add_argument(
        "--result", help="write the result to this new folder instead of printing it"
    )
    output.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="file format for --result",
    )

    parser = argparse.ArgumentParser(prog="cratekeep", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name all jobs").set_defaults(command=_list_jobs)

    explain = commands.add_parser(
        "explain", help="say what a job does, saves and takes as options"
    )
    explain.add_argument("job", choices=JOBS, metavar="JOB")
    explain.set_defaults(command=_explain_job)

    run = commands.add_parser(
        "run", parents=[session, output], help="run a job and print its result"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, or several joined by commas",
    )
    run.add_argument("--out", help="folder in which the job publishes its tables")
    run.add_argument(
        "--conventions",
        type=Path,
        help="JSON file of lists that override the house rules",
    )
    run.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    run.set_defaults(command=_run)

    sql = commands.add_parser(
        "sql", parents=[session, output], help="query the tables published in a folder"
    )
    sql.add_argument("folder")
    sql.add_argument("query")
    sql.set_defaults(command=_run_sql)

    describe = commands.add_parser(
        "describe", parents=[session], help="show what is published in a folder"
    )
    describe.add_argument("folder")
    describe.set_defaults(command=_print_description)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        "".join(
            f"{name:28}{inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in JOBS.items()
        ),
        end="",
    )


def _explain_job(arguments: argparse.Namespace) -> None:
    defaults = (
        f"  {name} = {parameter.default!r}"
        for name, parameter in _get_job_parameters(arguments.job).items()
    )
    print(inspect.getdoc(JOBS[arguments.job]), "", *defaults, sep="\n")


def _get_job_parameters(job_name: str) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading ``spark`` and ``data_dir``."""
    return dict(list(inspect.signature(JOBS[job_name]).parameters.items())[2:])


def _run(arguments: argparse.Namespace) -> None:
    options = _parse_job_options(arguments)
    _output_result(
        JOBS[arguments.job](_create_session(arguments), arguments.data, **options),
        arguments,
    )


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.result:
        write_table(result, arguments.result, arguments.format)
    else:
        result.show(arguments.rows, truncate=False)


def _parse_job_options(arguments: argparse.Namespace) -> dict[str, Any]:
    parameters = _get_job_parameters(arguments.job)
    options: dict[str, Any] = dict(arguments.option)
    if arguments.out:
        options["out_dir"] = arguments.out
    if arguments.conventions:
        overrides = json.loads(arguments.conventions.read_text(encoding="utf-8"))
        options["conventions"] = Conventions(
            **{name: tuple(values) for name, values in overrides.items()}
        )
    if unknown := sorted(options.keys() - parameters.keys()):
        accepted = ", ".join(parameters) or "none"
        raise SystemExit(
            f"{arguments.job} does not take {', '.join(unknown)}; its options are: {accepted}"
        )
    for name, text in arguments.option:
        try:
            options[name] = _OPTION_TYPES.get(parameters[name].annotation, str)(text)
        except ValueError as error:
            raise SystemExit(f"bad value for {name}: {error}") from error
    return options


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    open_snapshot(spark, arguments.folder).register_views()
    _output_result(spark.sql(arguments.query), arguments)


def _print_description(arguments: argparse.Namespace) -> None:
    snapshot = open_snapshot(_create_session(arguments), arguments.folder)
    description = {
        "tables": {name: snapshot.locations(name) for name in snapshot},
        "notes": snapshot.notes,
        "obsolete_folders": snapshot.obsolete_folders(),
    }
    print(json.dumps(description, indent=2))
