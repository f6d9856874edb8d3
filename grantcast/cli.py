"""Command-line interface to list jobs, run a job, or generate submissions from CSV files."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from grantcast.conventions import UnfitDataError
from grantcast.jobs import (
    assessment,
    categories,
    classifiers,
    ingest,
    measures,
    profiling,
    submissions,
    upkeep,
    validation,
)
from grantcast.plans.catalog import SUBMISSIONS
from grantcast.plans.delivery_run import Deliveries, run_submissions
from grantcast.session import build_session
from grantcast.sources.csv_files import list_files, read_lines
from grantcast.storage import publish_table, write_table
from grantcast.streaming import monitoring, requests
from grantcast.streaming.loading import stream_load_training_csv

_JOB_MODULES = (
    ingest,
    profiling,
    categories,
    measures,
    classifiers,
    assessment,
    validation,
    submissions,
    upkeep,
    monitoring,
    requests,
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions whose only required parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for module in _JOB_MODULES:
        for name, func in vars(module).items():
            if inspect.isfunction(func) and func.__module__ == module.__name__:
                parameters = inspect.signature(func).parameters.values()
                required = [
                    param.name for param in parameters if param.default is param.empty
                ]
                if required == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = func
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("grantcast").setLevel(logging.INFO)
    try:
        options.command(options)
    except UnfitDataError as error:
        raise SystemExit(f"grantcast: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("grantcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="folder for the job's outputs and its result table"
    )
    run_parser.set_defaults(command=_run)

    submit_parser = subparsers.add_parser(
        "submit", help="go from CSV files to submissions"
    )
    submit_parser.add_argument("train", help="labelled CSV file, or a folder of them")
    submit_parser.add_argument("score", help="unlabelled CSV file, or a folder of them")
    submit_parser.add_argument("output")
    submit_parser.add_argument("--jobs", nargs="+", choices=SUBMISSIONS, metavar="JOB")
    submit_parser.add_argument(
        "--predictors",
        nargs="+",
        metavar="COLUMN",
        help="default: all but ACTION and id",
    )
    submit_parser.add_argument(
        "--fresh", action="store_true", help="run finished jobs again"
    )
    submit_parser.set_defaults(command=_submit)

    load_parser = subparsers.add_parser(
        "load", help="load the new labelled CSV files of a folder"
    )
    load_parser.add_argument("landing")
    load_parser.add_argument("output")
    load_parser.set_defaults(command=_load)
    return parser


def _list(options: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:30} {job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    writes_output = "output_dir" in inspect.signature(job).parameters
    if writes_output and not options.output:
        raise SystemExit(
            f"grantcast: {options.job} writes tables, so it needs --output"
        )
    result_df = job(
        build_session(), options.data_dir, *([options.output] if writes_output else [])
    )
    if options.output:
        result_df = publish_table(result_df, f"{options.output}/results/{options.job}")
    result_df.show(truncate=False)


def _submit(options: argparse.Namespace) -> None:
    spark = build_session()
    line_dfs = read_lines(spark, options.train), read_lines(spark, options.score)
    run_submissions(
        Deliveries.with_any_columns(*line_dfs, only=options.predictors),
        options.output,
        {job: SUBMISSIONS[job] for job in options.jobs or SUBMISSIONS},
        resume=not options.fresh,
    )
    write_table(
        list_files(spark, options.train, options.score), f"{options.output}/input_files"
    )


def _load(options: argparse.Namespace) -> None:
    spark = build_session()
    stream_load_training_csv(spark, options.landing, options.output).show()
    write_table(list_files(spark, options.landing), f"{options.output}/landed_files")
