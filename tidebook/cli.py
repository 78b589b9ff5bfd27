"""Order-book ingestion and market analytics on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tidebook.functions.clock import POLL_INTERVAL
from tidebook.jobs.history import record_book_frame
from tidebook.jobs.vacuum import vacuum
from tidebook.operators.regions import get_regions_to_poll
from tidebook.plans import (
    book,
    estimates,
    feed,
    flow,
    frames,
    history,
    ingest,
    polls,
    tables,
    views,
)
from tidebook.schemas import REGION_CONFIG
from tidebook.session import build_session
from tidebook.sources.crawler import Crawler
from tidebook.sources.environment import DEFAULT_ENVIRONMENT, Environment
from tidebook.sources.feed import LiveFeed
from tidebook.sources.folder import read_table
from tidebook.sources.landing_zone import LandingZone
from tidebook.sources.store import GRACE_SECONDS
from tidebook.streaming.landing import start_polling
from tidebook.streaming.scanner import start_landing_zone_scan


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in :mod:`tidebook.plans`, keyed by name."""
    return {
        name: member
        for module in (
            feed,
            polls,
            ingest,
            tables,
            frames,
            book,
            history,
            flow,
            views,
            estimates,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidebook").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except argparse.ArgumentError as error:
        parser.error(error.message)


def _list(_: argparse.Namespace) -> None:
    """List the built-in jobs with a one-line description of each."""
    jobs = get_builtin_jobs().items()
    lines = (f"{name:26}{inspect.getdoc(job).splitlines()[0]}\n" for name, job in jobs)
    print("".join(lines), end="")


def _run(arguments: argparse.Namespace) -> None:
    """Run a built-in job and show or save its result."""
    job = get_builtin_jobs()[arguments.job]
    location_options = {
        name: vars(arguments)[name] for name in ("output", "environment")
    }
    options = {
        name: value for name, value in location_options.items() if value is not None
    }
    options.update(arguments.set)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if unknown_options := sorted(options.keys() - valid_options):
        message = f"{arguments.job} takes no {unknown_options[0]}; it takes {valid_options or 'no options'}"
        raise argparse.ArgumentError(None, message)
    result_df = job(build_session(), arguments.data, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=False)


def _scan(arguments: argparse.Namespace) -> None:
    """Poll the live feed and keep an environment's book and history up to date."""
    spark = build_session()
    config_df = read_table(spark, arguments.data, REGION_CONFIG)
    try:
        regions = get_regions_to_poll(
            config_df, arguments.environment, arguments.address_template
        )
    except ValueError as error:
        raise argparse.ArgumentError(None, str(error)) from error
    environment = Environment(spark, arguments.output, arguments.environment)
    landing_zone = LandingZone(spark, f"{environment.location}/landing")
    live_feed = LiveFeed(Crawler(allowed_sites=tuple(arguments.allow_site)))
    if arguments.once:
        start_polling(
            landing_zone, regions, live_feed, poll_interval=None
        ).awaitTermination()
        start_landing_zone_scan(
            environment, landing_zone, poll_interval=None
        ).awaitTermination()
    else:
        start_polling(landing_zone, regions, live_feed, arguments.interval)
        # Scan the landing zone frequently so a poll does not wait a full interval to be applied.
        start_landing_zone_scan(environment, landing_zone, arguments.interval / 20)
        spark.streams.awaitAnyTermination()


def _reset(arguments: argparse.Namespace) -> None:
    """Create an environment's tables, or truncate them if they exist."""
    environment = Environment(build_session(), arguments.output, arguments.environment)
    environment.reset()
    environment.publish()


def _frame(arguments: argparse.Namespace) -> None:
    """Append a frame of an environment's stored book to its history and print the outcome."""
    environment = Environment(build_session(), arguments.output, arguments.environment)
    print(*record_book_frame(environment, arguments.time))


def _vacuum(arguments: argparse.Namespace) -> None:
    """Compact an environment's small files and list the directories readers no longer need."""
    environment = Environment(build_session(), arguments.output, arguments.environment)
    print("".join(f"{path}\n" for path in vacuum(environment, arguments.grace)), end="")


def _option(text: str) -> tuple[str, int | str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, int(value) if value.isdecimal() else value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=get_builtin_jobs(), metavar="job", help="a name from 'list'"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument("--output", help="folder of the tables that the job stores")
    run_parser.add_argument(
        "--environment", help="environment whose tables the job changes"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="another argument of the job, such as frame_time=1709773200",
    )
    run_parser.add_argument(
        "--save", help="new folder to write the result to, as Parquet"
    )

    scan_parser = add_command("scan", _scan)
    scan_parser.add_argument(
        "--data", required=True, help="folder that holds region_config.parquet"
    )
    scan_parser.add_argument(
        "--output", required=True, help="folder of the environments"
    )
    scan_parser.add_argument("--environment", default=DEFAULT_ENVIRONMENT)
    scan_parser.add_argument(
        "--address-template", required=True, help="with {} for the region id"
    )
    scan_parser.add_argument(
        "--interval", type=float, default=POLL_INTERVAL, help="seconds between polls"
    )
    scan_parser.add_argument("--once", action="store_true", help="poll once and stop")
    scan_parser.add_argument(
        "--allow-site",
        action="append",
        default=[],
        metavar="ADDRESS",
        help="another site that pages may link to, such as https://cdn.example",
    )

    reset_parser = add_command("reset", _reset)
    frame_parser = add_command("frame", _frame)
    vacuum_parser = add_command("vacuum", _vacuum)
    for subparser in (reset_parser, frame_parser, vacuum_parser):
        subparser.add_argument(
            "--output", required=True, help="folder of the environments"
        )
        subparser.add_argument("--environment", required=True)
    frame_parser.add_argument(
        "--time", type=int, help="in epoch seconds; by default the present"
    )
    vacuum_parser.add_argument(
        "--grace",
        type=float,
        default=GRACE_SECONDS,
        help="seconds for which readers are protected",
    )
    return parser
