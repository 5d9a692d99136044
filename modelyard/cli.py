"""Command-line interface: ``python -m modelyard list``, ``describe JOB`` and ``run JOB --data DIR``."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from modelyard.plans import Job, all_jobs
from modelyard.session import build_session


def _parse_parameter(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="modelyard",
        description="Spark jobs for the data work around machine learning.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="explain a job and its parameters"
    )
    describe_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    run_parser.add_argument(
        "--output", help="the folder for the job's reports, models or state"
    )
    run_parser.add_argument(
        "--result",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def _describe_job(job: Job) -> str:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return "\n".join(
        [inspect.getdoc(job), "", *[f"  {parameter}" for parameter in parameters]]
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the CLI for ``jobs``, which defaults to the jobs in ``modelyard.plans``."""
    jobs = jobs or all_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in jobs.items()
            )
        )
        return
    job = jobs[args.job]
    if args.command == "describe":
        print(_describe_job(job))
        return

    parameters = dict(args.set) | ({"output_dir": args.output} if args.output else {})
    try:
        inspect.signature(job).bind(None, args.data, **parameters)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)
    result = job(build_session(args.master), args.data, **parameters)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()
