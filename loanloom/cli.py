"""Command-line interface to load the warehouse, import CSV files, and run jobs or streams."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from types import NoneType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from loanloom import catalog
from loanloom.plans.run_log import STEP_LOG
from loanloom.plans.warehouse_load import load_warehouse
from loanloom.session import get_session
from loanloom.sources.extracts import Extracts
from loanloom.sources.landing import MODES
from loanloom.sources.store import TableStore
from loanloom.streaming import streams
from loanloom.warehouse import csv_import, facts


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler sees a non-zero exit code."""
    execute(_build_parser(), argv)


def execute(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse `argv` and run the selected command in a Spark session with the library's settings."""
    options = vars(parser.parse_args(argv))
    options.pop("command")(get_session(), **options)


def add_job_commands(
    parser: argparse.ArgumentParser, jobs: Iterable[catalog.Job]
) -> None:
    """Register each job as a subcommand, exposing its keyword-only parameters as options."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        summary = inspect.getdoc(job).partition("\n")[0]
        job_parser = subparsers.add_parser(
            job.__name__, help=summary, description=inspect.getdoc(job)
        )
        job_parser.set_defaults(command=_run, job=job)
        job_parser.add_argument("data_dir")
        job_parser.add_argument(
            "--output", help="a new folder for the result; else some rows are shown"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(job_parser, parameter)


def _load(spark: SparkSession, data_dir: str, store_dir: str, **options) -> None:
    store = TableStore(spark, store_dir)
    run = load_warehouse(Extracts(spark, data_dir), store, **options)
    columns = (
        "step_name",
        "status",
        "rows_processed",
        "rows_rejected",
        "duration_seconds",
    )
    steps = store.read(STEP_LOG, [run.id]).orderBy("started_at", "step_name")
    steps.select(*columns).show(len(run.steps), truncate=False)
    print(f"run {run.id}: {run.status}")


def _run(
    spark: SparkSession, job: catalog.Job, data_dir: str, output: str | None, **options
) -> None:
    result = job(spark, data_dir, **options)
    if output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(output)


def _import_loans(
    spark: SparkSession, csv_dir: str, store_dir: str, run_id: int
) -> None:
    result = csv_import.import_loans(TableStore(spark, store_dir), csv_dir, run_id)
    result.groupBy("error_code", "error_field").count().show(truncate=False)


def _follow(
    spark: SparkSession, stream: str, store_dir: str, data_dir: str | None, **options
) -> None:
    extracts = None if data_dir is None else Extracts(spark, data_dir)
    streams.follow(
        stream, TableStore(spark, store_dir), extracts, **options
    ).awaitTermination()


def _list_unused(spark: SparkSession, store_dir: str) -> None:
    print(*TableStore(spark, store_dir).unused_folders(), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load", help="load the star schema from a folder of extracts"
    )
    load_parser.set_defaults(command=_load)
    load_parser.add_argument("data_dir")
    load_parser.add_argument("store_dir")
    load_parser.add_argument("--run-date", type=date.fromisoformat, required=True)
    load_parser.add_argument("--mode", choices=MODES, default="incremental")
    load_parser.add_argument(
        "--dry-run", action="store_true", help="validate, but load nothing"
    )
    load_parser.add_argument(
        "--quarters-until",
        type=int,
        default=facts.QUARTERLY_PARTITIONS_UNTIL,
        help="the last year whose facts are partitioned by quarter",
    )

    import_parser = subparsers.add_parser(
        "import-loans", help="stage loans from a folder of CSV files"
    )
    import_parser.set_defaults(command=_import_loans)
    import_parser.add_argument("csv_dir")
    import_parser.add_argument("store_dir")
    import_parser.add_argument("--run-id", type=int, required=True)

    add_job_commands(
        subparsers.add_parser("run", help="run a job"), catalog.jobs().values()
    )

    follow_parser = subparsers.add_parser(
        "follow", help="run a stream on the files in STORE_DIR/inbox"
    )
    follow_parser.set_defaults(command=_follow)
    follow_parser.add_argument("stream", choices=streams.STREAMS)
    follow_parser.add_argument("store_dir")
    follow_parser.add_argument(
        "--data-dir", help="the extracts that hold the stream's static tables"
    )
    follow_parser.add_argument(
        "--every", help="keep running, with a batch every so often: '1 minute'"
    )
    follow_parser.add_argument(
        "--partition-days", type=int, default=1, help="days in a table partition"
    )
    follow_parser.add_argument(
        "--shuffle-partitions", type=int, help="default: the session's"
    )

    unused_parser = subparsers.add_parser(
        "unused", help="list the folders that a store no longer reads"
    )
    unused_parser.set_defaults(command=_list_unused)
    unused_parser.add_argument("store_dir")
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job's keyword-only parameter; `none` disables an optional filter."""
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    value_types = get_args(annotation) or (annotation,)
    parser.add_argument(
        flag,
        type=_make_converter(value_types[0], is_optional=NoneType in value_types),
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )


def _make_converter(value_type: type, is_optional: bool) -> Callable[[str], object]:
    def convert(text: str):
        if is_optional and text == "none":
            return None
        return (
            value_type.fromisoformat(text)
            if value_type in (date, datetime)
            else value_type(text)
        )

    convert.__name__ = value_type.__name__
    return convert
