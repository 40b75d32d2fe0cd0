"""Apply a corpus operator to the tables of a data folder, and write its result to a new folder as Parquet."""

import argparse
import inspect
import json
from collections.abc import Sequence

from cratekeep.llm import jobs
from cratekeep.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="cratekeep.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--result", required=True, help="folder to write, which must not exist yet"
        )
        subparser.add_argument(
            "--master", help="Spark master; by default that of the deployment"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="NAME=VALUE"
        )
        for param in _get_job_parameters(name):
            is_string = param.default is None
            help_text = None if is_string else f"default: {json.dumps(param.default)}"
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=str if is_string else json.loads,
                default=param.default,
                help=help_text,
            )
    args = parser.parse_args(argv)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(args.job)
    }
    JOBS[args.job](spark, args.data, **job_kwargs).write.parquet(args.result)


def _get_job_parameters(job: str) -> list[inspect.Parameter]:
    """Return a job's parameters after ``spark`` and ``data_dir``. Those that default to ``None`` are paths."""
    return list(inspect.signature(JOBS[job]).parameters.values())[2:]


if __name__ == "__main__":
    main()
