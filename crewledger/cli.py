"""Command-line interface: ``crewledger JOB --source FOLDER [options]``.

Options are generated from each job's signature. Simple types are passed inline, and structured
values such as rule tables as JSON files. The current time is read once and used as the default for
every ``today`` and ``now``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import get_type_hints

from pyspark.sql import SparkSession

from crewledger.catalogue import EDITS, JOBS, STREAMS, Stream
from crewledger.policy import Period
from crewledger.rules import load_rules, with_business_time
from crewledger.session import build_session
from crewledger.sources.snapshot import MissingTableError
from crewledger.sources.warehouse import StepRefused, Warehouse, open_warehouse
from crewledger.streaming.runner import read_feed_stream

EXIT_BAD_INPUT = 2
EXIT_REJECTED = 3

logger = logging.getLogger(__name__)


def period(text: str) -> Period:
    """Parse a date range such as ``2026-05-01..2026-07-31``."""
    start, end = text.split("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end))


_ARGPARSE_KWARGS_BY_TYPE: dict[object, dict] = {
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    str: {"metavar": "TEXT"},
    str | None: {"metavar": "FOLDER"},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "DAY"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    Period: {"type": period, "metavar": "DAY..DAY"},
    Period | None: {"type": period, "metavar": "DAY..DAY"},
    Sequence[int]: {"type": int, "metavar": "N", "nargs": "+"},
    Sequence[str]: {"metavar": "TEXT", "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "metavar": "DAY", "nargs": "+"},
    Sequence[Sequence[date]]: {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "nargs": "+",
        "action": "append",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code, which is 3 if any of its changes was rejected."""
    options = vars(build_parser(datetime.now().replace(microsecond=0)).parse_args(argv))
    job_name = options.pop("job")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("crewledger").setLevel(logging.INFO)
    spark = build_session()
    try:
        if job_name in STREAMS:
            return _run_stream(spark, STREAMS[job_name], **options)
        return _run_job(spark, (JOBS | EDITS)[job_name], **options)
    except StepRefused as exc:
        logger.error("stopped at %s", exc)
        return EXIT_REJECTED
    except (FileNotFoundError, MissingTableError) as exc:
        logger.error("%s", exc.args[-1])
        return EXIT_BAD_INPUT


def build_parser(now: datetime) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crewledger", description="Run a workforce data job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)

    def add_command(name: str, func: Callable) -> argparse.ArgumentParser:
        doc = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--source",
            required=True,
            metavar="FOLDER",
            help="delivered tables, or a warehouse",
        )
        return subparser

    for name, job in (JOBS | EDITS).items():
        subparser = add_command(name, job)
        subparser.add_argument(
            "--output", metavar="FOLDER", help="write the result here as Parquet"
        )
        _add_job_arguments(subparser, job, now)

    for name, stream in STREAMS.items():
        subparser = add_command(name, stream.start)
        subparser.add_argument(
            "--target", required=True, metavar="FOLDER", help="the warehouse"
        )
        subparser.add_argument(
            "--landing",
            required=True,
            metavar="FOLDER",
            help="new files arrive in FOLDER/<table>",
        )
        subparser.add_argument(
            "--interval", metavar="TIME", help="keep running, e.g. '5 minutes'"
        )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable, now: datetime
) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "target":
            parser.add_argument(
                "--target", required=True, metavar="FOLDER", help="where to write"
            )
        elif (
            parameter.kind is parameter.KEYWORD_ONLY
            and parameter.default is parameter.empty
        ):
            parser.add_argument(
                f"--{name}", required=True, **_ARGPARSE_KWARGS_BY_TYPE[hints[name]]
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            default = with_business_time(name, parameter.default, now)
            file_kwargs = {
                "type": partial(_parse_rule_file, hints[name], now),
                "metavar": "FILE",
            }
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=argparse.SUPPRESS if default is parameter.default else default,
                help=f"default: {_format_value(default)}".replace("%", "%%"),
                **_ARGPARSE_KWARGS_BY_TYPE.get(hints[name], file_kwargs),
            )


def _parse_rule_file(kind: object, now: datetime, path: str) -> object:
    try:
        return load_rules(path, kind, now)
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _format_value(value: object) -> str:
    if isinstance(value, Period):
        return f"{value.first}..{value.last}"
    return (
        f"[{' '.join(map(_format_value, value))}]"
        if isinstance(value, tuple)
        else str(value)
    )


def _run_job(
    spark: SparkSession, job: Callable, output: str | None, **parameters: object
) -> int:
    target = parameters.get("target")
    initial_version = Warehouse(spark, target).version if target else 0
    result_df = job(spark, **parameters)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)
    if not target:
        return 0
    warehouse = Warehouse(spark, target)
    step_results = map(warehouse.outcome, warehouse.steps)
    any_rejected = any(
        step.version > initial_version and not step.applied for step in step_results
    )
    return EXIT_REJECTED if any_rejected else 0


def _run_stream(
    spark: SparkSession,
    stream: Stream,
    source: str,
    target: str,
    landing: str,
    interval: str | None,
) -> int:
    feeds = (
        read_feed_stream(spark, f"{landing}/{table.name}", table)
        for table in stream.feeds
    )
    stream.start(
        *feeds, open_warehouse(spark, source, target), interval
    ).awaitTermination()
    return 0
