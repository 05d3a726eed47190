"""Command-line interface: `python -m bidtrail <job> --data <folder>`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from bidtrail.config import Config, read_config
from bidtrail.jobs.catalog import JOBS
from bidtrail.session import create_session_builder

# Job-specific arguments, added to a subcommand only if the job's signature declares them.
_JOB_ARGUMENTS = {
    "run_id": {"help": "resume the refresh with this id, or start one under it"},
    "from_ingested": {
        "action": "store_true",
        "help": "take lots and entered bids from the ingested tables",
    },
    "house_id": {"type": int, "required": True, "help": "the house to load again"},
    "cut_off": {
        "type": date.fromisoformat,
        "help": "the day as of which an empty target is first filled",
    },
    "cut_offs": {
        "type": date.fromisoformat,
        "nargs": "*",
        "help": "the days as of which the tables are stored",
    },
    "keep_versions": {"type": int, "help": "how many versions of each table stay"},
    "lookback_days": {
        "type": int,
        "help": "how many days before a sale count towards it",
    },
    "lots_per_house": {"type": int, "help": "how many lots to list for each house"},
    "min_share": {
        "type": float,
        "help": "the share of all clicks from which a page is listed",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bidtrail").setLevel(logging.INFO)

    config = read_config(args.config) if args.config else Config()
    settings = replace(config.settings, target=args.target or config.settings.target)
    job_kwargs = {
        name: value
        for name in _JOB_ARGUMENTS
        if (value := getattr(args, name, None)) is not None
    }

    spark = create_session_builder(f"bidtrail {args.job}").getOrCreate()
    result_df = JOBS[args.job](
        spark, config.sources(spark, args.data), settings, **job_kwargs
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bidtrail", description="Auction traffic attribution on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--config", help="TOML file with settings and databases")
        subparser.add_argument(
            "--target",
            help="folder of the stored tables, instead of the configured one",
        )
        subparser.add_argument(
            "--output", help="new folder to write the result to, instead of printing it"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="how many rows to print"
        )
        for arg_name in sorted(
            _JOB_ARGUMENTS.keys() & inspect.signature(job).parameters
        ):
            subparser.add_argument(
                f"--{arg_name.replace('_', '-')}", **_JOB_ARGUMENTS[arg_name]
            )
    return parser
