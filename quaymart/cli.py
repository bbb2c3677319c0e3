"""Command-line interface: `quaymart JOB --source URI --target URI`.

A job's keyword-only parameters become its CLI options, and its docstring becomes the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaymart.jobs import JOBS
from quaymart.plans.processed.cleaning import open_processed_lake
from quaymart.plans.processed.deliveries import with_deliveries
from quaymart.session import shuffle_settings, start_session
from quaymart.sources.lake import RAW_LAYOUT, Lake
from quaymart.sources.tables import ALL_TABLES
from quaymart.storage import files
from quaymart.storage.warehouse import DEFAULT_SCHEMA, Warehouse
from quaymart.streaming.running import AVAILABLE_NOW, Pace

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own Spark session. The process exits with a non-zero status if the job fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quaymart").setLevel(logging.INFO)
    with start_session(args.job.__name__) as spark:
        if args.output and files.exists(spark, args.output):
            raise FileExistsError(
                f"--output must name a new folder, and {args.output} exists"
            )
        result_df = run_job(spark, args)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quaymart",
        description="Turn a raw lake into reports and warehouse tables.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job, processed=None, delivered=None)
        _add_common_arguments(subparser, job)
        _add_job_options(subparser, job)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job with the parsed arguments."""
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    if "source" in args:
        options["source"] = lake = _resolve_lake(spark, args)
        for name, value in shuffle_settings(spark, lake.largest_table_bytes()).items():
            spark.conf.set(name, value)
    if "target" in args:
        options["target"] = Warehouse(spark, args.target, args.schema)
    if "every" in args:
        options["pace"] = Pace(args.files_per_batch, args.every)
    return args.job(spark, **options)


def _resolve_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    lake = Lake(spark, args.source, args.layout)
    if args.processed:
        lake = open_processed_lake(lake, Warehouse(spark, args.processed))
    lake = lake.with_locations(**dict(args.table))
    return (
        with_deliveries(lake, Warehouse(spark, args.delivered))
        if args.delivered
        else lake
    )


def _add_common_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    add = parser.add_argument
    parameters = inspect.signature(job).parameters
    if "source" in parameters:
        add("--source", required=True, metavar="URI", help="root folder of the lake")
        add(
            "--layout",
            default=RAW_LAYOUT,
            help="path of a table under the source (default: %(default)s)",
        )
        add(
            "--table",
            action="append",
            default=[],
            type=_table_location,
            metavar="NAME=URI",
            help="a table elsewhere",
        )
    if "source" in parameters and "pace" not in parameters:
        add_exclusive = parser.add_mutually_exclusive_group().add_argument
        add_exclusive(
            "--processed",
            metavar="URI",
            help="read the growing tables from this warehouse's processed layer",
        )
        add_exclusive(
            "--delivered",
            metavar="URI",
            help="also read the orders and lines loaded there from text deliveries",
        )
    if "target" in parameters:
        add(
            "--target",
            required=True,
            metavar="URI",
            help="root folder of the warehouse",
        )
        add(
            "--schema",
            default=DEFAULT_SCHEMA,
            help="catalog schema of the external tables (default: %(default)s)",
        )
    if "pace" in parameters:
        add(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every so often, such as '5 minutes'",
        )
        add(
            "--files-per-batch",
            type=int,
            default=AVAILABLE_NOW.files_per_batch,
            metavar="N",
            help="default: %(default)s",
        )
    add(
        "--output",
        metavar="URI",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for option in _get_job_options(job):
        flag = "--" + option.name.replace("_", "-")
        arg_type, metavar = (
            (date.fromisoformat, "YYYY-MM-DD")
            if option.annotation is date
            else (option.annotation, None)
        )
        if option.default is option.empty:
            parser.add_argument(flag, type=arg_type, metavar=metavar, required=True)
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                metavar=metavar,
                default=option.default,
                help="default: %(default)s",
            )


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        option
        for option in parameters
        if option.kind is option.KEYWORD_ONLY and option.name != "pace"
    ]


def _table_location(text: str) -> tuple[str, str]:
    name, _, uri = text.partition("=")
    table_names = [table.name for table in ALL_TABLES]
    if name not in table_names or not uri:
        raise argparse.ArgumentTypeError(
            f"expected NAME=URI, with NAME one of {', '.join(table_names)}"
        )
    return name, uri
