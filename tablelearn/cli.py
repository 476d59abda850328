"""Command-line interface for listing and running jobs."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelearn import streaming
from tablelearn.plans import (
    darts,
    embeddings,
    flowers,
    games,
    incomes,
    leads,
    stairs,
    titles,
)
from tablelearn.session import build_session
from tablelearn.sources.outputs import publish

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (
        leads,
        incomes,
        darts,
        stairs,
        flowers,
        titles,
        games,
        embeddings,
        streaming,
    )
    for name in package.__all__
}


def run_job(
    spark: SparkSession, job: Job, input_dir: str, output_dir: str, **options: object
) -> DataFrame:
    """Run a job, publishing its reports to ``output_dir`` and its main result to the ``result`` subdirectory."""
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    result = job(spark, input_dir, **options)
    with publish(spark, f"{output_dir}/result") as run:
        return run.table(job.__name__, result)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse command-line arguments and run the requested command."""
    parser = argparse.ArgumentParser(
        prog="tablelearn", description="Supervised learning on large tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=jobs, metavar="job")
    run.add_argument("input_dir")
    run.add_argument("output_dir")
    run.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="name=value",
        help="further parameters of the job",
    )
    run.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of the submitted master",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("tablelearn").setLevel(logging.INFO)
        spark = build_session(args.local)
        run_job(
            spark, jobs[args.job], args.input_dir, args.output_dir, **dict(args.options)
        ).show()


def _option(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value
