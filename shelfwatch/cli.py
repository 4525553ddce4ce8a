"""Command-line interface: ``python -m shelfwatch JOB DATA_DIR [options]``.

Options mirror the job function's optional parameters, except that ``--as-of`` defaults to now.
"""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import get_args

from shelfwatch.catalog import JOBS
from shelfwatch.functions.times import as_utc
from shelfwatch.session import build_session

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

_OPTION_HELP = {
    "as_of": "the moment of the question: an ISO-8601 time, or 'now'",
    "work_dir": "folder for tables and progress; give it again to carry on",
    "every": "keep running, and look for new input at this interval, such as 30s",
    "lookback": "how far back a check looks, such as 5m",
    "lateness": "forget windows older than this, and drop rows that come later still",
    "outage_start": "the time of the first change that meets the rehearsed outage",
    "outage_end": "the time from which changes find the ingest revived",
    "attempts": "how often to make the same run",
    "key": "the column that identifies an order: order_id or id",
    "appends": "the number of small appends to store the orders in",
    "days": "the number of days to cover",
    "top": "how many to name in each group",
    "tolerance": "the longest silence that is no gap",
    "max_age": "the longest that a message may wait",
    "lead_time": "how long a restock takes to arrive",
    "cycle": "how long a restock should last",
    "training_days": "learn from only so many of the last days",
    "min_confidence": "the least share of a product's links that makes a rule",
    "min_support": "the least share of a failure's letters in which a trait is named exactly",
    "percent": "the share of requests that should complete",
}


def moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


def duration(text: str) -> timedelta:
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(f"not a duration: {text}")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwatch",
        description="Stockout detection and order-feed analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, output_path, file_format = (
        options.pop(name) for name in ("job", "output", "format")
    )
    spark = build_session()
    try:
        result_df = JOBS[job_name](spark, **options)
    except KeyboardInterrupt:
        # Stop the streaming queries, or the threads awaiting them would keep the process alive.
        for query in spark.streams.active:
            query.stop()
        raise SystemExit("interrupted") from None
    if output_path:
        result_df.write.format(file_format).option("header", True).save(output_path)
    else:
        result_df.show(truncate=60)


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="folder that holds the input tables")
    for param in list(inspect.signature(job).parameters.values())[2:]:
        param_type = (get_args(param.annotation) or [param.annotation])[0]
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            type={datetime: moment, timedelta: duration}.get(param_type, param_type),
            default="now" if param.name == "as_of" else param.default,
            help=f"{_OPTION_HELP.get(param.name, '')} (default: %(default)s)",
        )
    parser.add_argument("--output", help="write the whole result to this new folder")
    parser.add_argument(
        "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )
