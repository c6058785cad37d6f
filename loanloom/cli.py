"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.jobs import JOBS, SUBJECTS, Job
from loanloom.session import build_session
from loanloom.sinks.tables import StoredTable, resolve_target_folder
from loanloom.sources.warehouse import CatalogWarehouse
from loanloom.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for subject, jobs in SUBJECTS.items():
            print(
                subject,
                *[f"  {job.__name__:30} {get_job_summary(job)}" for job in jobs],
                sep="\n",
            )
    elif args.command == "describe":
        print(inspect.getdoc(JOBS[args.job]))
    else:
        try:
            config = ReportConfig(
                args.first_day, args.last_day, tuple(args.exclude_products)
            )
        except ValueError as exc:
            parser.error(str(exc))
        result_df = _run_job(build_session(args.master), config, args)
        if args.show:
            result_df.show(args.show)


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return job.__doc__.partition("\n")[0].replace("``", "`")


def _run_job(
    spark: SparkSession, config: ReportConfig, args: argparse.Namespace
) -> DataFrame:
    job = JOBS[args.job]
    available_kwargs = {
        "config": config,
        "target": args.target,
        "pace": Pace(args.files_per_batch, args.poll_every),
        "run_id": args.run_id,
        "close_through": args.close_through,
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(
        spark, args.source or CatalogWarehouse(spark, dict(args.catalog)), **job_kwargs
    )
    if args.target and "target" not in job_kwargs:
        return StoredTable(
            spark, f"{resolve_target_folder(spark, args.target)}/{args.job}"
        ).overwrite(result_df)
    return result_df


def _table_name(text: str) -> tuple[str, str]:
    logical_name, physical_name = text.split("=")
    return logical_name, physical_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanloom", description="Credit-portfolio marts and risk reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="say what a job does and why"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=JOBS, metavar="JOB")

    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source",
        metavar="FOLDER",
        help="folder that holds <table>.parquet for each table",
    )
    source_group.add_argument(
        "--catalog",
        nargs="*",
        type=_table_name,
        metavar="TABLE=NAME",
        help="read Spark's catalog, under these names",
    )
    run_parser.add_argument(
        "--target",
        metavar="FOLDER",
        help="folder for the job's tables, or else for its result",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print (default: 20)",
    )
    run_parser.add_argument(
        "--master",
        help="Spark master, such as 'local[*]'; leave out under spark-submit",
    )

    report_group = run_parser.add_argument_group("what to report on")
    report_group.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=DEFAULTS.first_day,
        metavar="DATE",
    )
    report_group.add_argument(
        "--last-day", type=date.fromisoformat, default=DEFAULTS.last_day, metavar="DATE"
    )
    report_group.add_argument(
        "--exclude-products",
        nargs="*",
        type=int,
        default=DEFAULTS.excluded_products,
        metavar="CODE",
    )

    job_options = run_parser.add_argument_group("for some jobs only")
    job_options.add_argument(
        "--files-per-batch",
        type=int,
        metavar="FILES",
        help="streams: most files in a micro-batch",
    )
    job_options.add_argument(
        "--poll-every",
        metavar="INTERVAL",
        help="streams: keep running, such as '5 minutes'",
    )
    job_options.add_argument(
        "--run-id", help="publish_all_marts: the run to start or resume"
    )
    job_options.add_argument(
        "--close-through",
        type=date.fromisoformat,
        metavar="DATE",
        help="month_close_restatement: last month to close",
    )
    return parser
