"""Command-line interface. See `python -m chartlake --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import functions as F

from chartlake.jobs import discover_jobs
from chartlake.lakehouse import run_lakehouse
from chartlake.session import build_session
from chartlake.sources.lake import Lake
from chartlake.sources.stores import TARGET_FILE_BYTES
from chartlake.stages.audit import audit_storage, summarize_storage
from chartlake.stages.compaction import compact_silver
from chartlake.stages.retention import expire
from chartlake.stages.withdrawal import withdraw, read_withdrawal_log

_MAX_DISPLAY_ROWS = 1000
_OPTION_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartlake", description="A lakehouse for patient records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")

    def add_lake_command(name: str, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument("root", help="the lake's root folder")
        return subparser

    lakehouse_parser = add_lake_command(
        "lakehouse", "bring a lake up to date, from Bronze to the risk report"
    )
    lakehouse_parser.add_argument(
        "--database", help="register Gold in this catalog database"
    )
    lakehouse_parser.add_argument(
        "--allow-empty",
        action="store_true",
        help="count an entity without data as empty",
    )

    withdraw_parser = add_lake_command("withdraw", "take uploads back out of a lake")
    withdraw_parser.add_argument(
        "name", help="a name for this withdrawal, under which it can be resumed"
    )
    withdraw_parser.add_argument(
        "uploads", help="a text file with one upload's name per line"
    )

    compact_parser = add_lake_command("compact", "merge a lake's small Silver batches")
    compact_parser.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the file size to aim for",
    )
    compact_parser.add_argument(
        "--purge",
        action="store_true",
        help="also rewrite large batches that hold removed rows",
    )

    expire_parser = add_lake_command(
        "expire", "mark a lake's replaced files as expired"
    )
    expire_parser.add_argument(
        "--keep", type=int, default=1, help="how many versions of each table stay"
    )

    audit_parser = add_lake_command(
        "audit", "account for a lake's storage, per dataset"
    )
    audit_parser.add_argument(
        "--output", help="also write one row per file to this new Parquet folder"
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of raw tables"
    )
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name from `list`"
    )
    run_parser.add_argument(
        "data_dir",
        help="the folder that holds patients.parquet and the other raw tables",
    )
    run_parser.add_argument(
        "--lake", help="the lake for a job that stores tables; by default a new one"
    )
    run_parser.add_argument(
        "--batch", help="a name for this delivery; a lake takes each name once"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another parameter of the job",
    )
    run_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    return parser


def parse_job_option(job: Callable, name: str, raw_value: str) -> object:
    """Parse a CLI value as the job parameter's annotated type. Lists are comma-separated; dates are `yyyy-MM-dd`."""
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise ValueError(f"{job.__name__} takes no {name}")
    param_type = parameter.annotation
    if get_origin(param_type) is Sequence:
        return [
            _OPTION_PARSERS[get_args(param_type)[0]](item)
            for item in raw_value.split(",")
            if item
        ]
    if param_type not in _OPTION_PARSERS:
        raise ValueError(f"{name} can only be given in Python")
    return _OPTION_PARSERS[param_type](raw_value)


def run_lake_command(args: argparse.Namespace) -> None:
    lake = Lake.open(build_session(), args.root)
    if not lake.root.exists():
        raise FileNotFoundError(args.root)
    if args.command == "lakehouse":
        result = run_lakehouse(lake.spark, args.root, args.database, args.allow_empty)
        result.tier_counts.show(truncate=False)
    elif args.command == "withdraw":
        withdraw(lake, lake.spark.read.text(args.uploads).toDF("file_key"), args.name)
        read_withdrawal_log(lake).where(F.col("withdrawal") == args.name).show(
            truncate=False
        )
    elif args.command == "compact":
        compact_silver(lake, args.target_bytes, args.purge)
    elif args.command == "expire":
        print(expire(lake, args.keep))
    else:
        audit_df = audit_storage(lake)
        if args.output:
            audit_df.write.parquet(args.output)
        summarize_storage(audit_df).show(_MAX_DISPLAY_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("chartlake").setLevel(logging.INFO)

    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command != "run":
        run_lake_command(args)
    else:
        job = discover_jobs()[args.job]
        raw_options = {"lake_root": args.lake, "batch": args.batch}
        raw_options |= {
            name: value
            for name, _, value in (setting.partition("=") for setting in args.set)
        }
        try:
            options = {
                name: parse_job_option(job, name, value)
                for name, value in raw_options.items()
                if value is not None
            }
        except ValueError as error:
            parser.error(str(error))
        result_df = job(build_session(), args.data_dir, **options)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=False)


if __name__ == "__main__":
    main()
