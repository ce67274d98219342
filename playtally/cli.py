"""The command line: one command for each job that a team schedules or keeps running."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields, replace
from datetime import date, datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs import upkeep
from playtally.jobs.cold_layer import run_cold_layer
from playtally.jobs.compaction import TARGET_FILE_BYTES, compact_lake
from playtally.jobs.daily_totals import DailyTotals
from playtally.jobs.erasure import anonymise_inactive_users
from playtally.jobs.medallion import refresh_layers
from playtally.jobs.migration import migrate_lake
from playtally.jobs.reprocess import reprocess_quarantine
from playtally.operators.charts import ALL_TIME_CHART_SIZE
from playtally.operators.codec import encode_plays
from playtally.operators.trending import WINDOW_DURATION
from playtally.plans import Query, all_queries
from playtally.schema import CATALOG_SCHEMA, DEFAULT_TOPIC, PLAY_SCHEMA
from playtally.session import open_session
from playtally.sources.lake import read_lake
from playtally.sources.topics import (
    CATCH_UP_CONFIG,
    LIVE_CONFIG,
    Intake,
    Source,
    UnkeptIntake,
    open_source,
    open_topic,
)
from playtally.streaming import boards, songs, trending
from playtally.streaming.drill import run_delivery_drill
from playtally.streaming.hot_layer import run_hot_layer
from playtally.streaming.ingest import DistinctPlays, ValidatedIngest
from playtally.streaming.sessions import LiveSessions
from playtally.streaming.view import LiveView

# The live tables, each with the option that names its second input or output, if it has one.
VIEWS = {
    "running-counts": (trending.RunningCounts, None),
    "closed-windows": (trending.ClosedWindows, None),
    "song-windows": (trending.SongWindows, None),
    "window-listeners": (trending.WindowListeners, None),
    "trending-now": (trending.TrendingNow, None),
    "viral-alerts": (boards.ViralAlerts, None),
    "country-boards": (boards.CountryBoards, None),
    "artist-counts": (boards.ArtistCounts, "catalog"),
    "popularity": (songs.DecayedPopularity, None),
    "song-directory": (songs.SongDirectory, "catalog"),
    "song-totals": (songs.ServingTotals, "lake"),
    "sessions": (LiveSessions, None),
    "distinct-plays": (DistinctPlays, None),
    "validated-plays": (ValidatedIngest, "quarantine"),
}

_MAX_DISPLAY_ROWS = 50


class UsageError(ValueError):
    """Arguments that parse, but do not fit together."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. The master and the resources are the launcher's to set."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    try:
        result = args.run(open_session(f"playtally {args.command}"), args)
    except (UsageError, UnkeptIntake) as error:
        parser.error(str(error))
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the plays of a Parquet table to a topic, as JSON keyed by song."""
    plays = spark.read.schema(PLAY_SCHEMA).parquet(args.plays)
    topic = open_topic(
        spark, args.destination, args.topic, dict(args.kafka), args.file_messages
    )
    topic.publish(encode_plays(plays))


def drill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Send plays through a spare topic to a live consumer, and show any lost or repeated."""
    messages = encode_plays(spark.read.schema(PLAY_SCHEMA).parquet(args.plays))
    topic = open_topic(spark, args.destination, args.topic, dict(args.kafka))
    balance = run_delivery_drill(
        messages, topic, args.target, _build_ingest_config(args)
    )
    return balance.filter("lost > 0 OR repeated > 0")


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive a topic to the lake, and show the top ten after each trigger."""
    counts = args.trending or f"{args.lake.rstrip('/')}-trending"
    with _stop_on_signal() as stop:
        run_hot_layer(
            _open_source_from_args(spark, args),
            args.lake,
            counts,
            _build_ingest_config(args),
            args.window,
            stop,
        )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one live table current from a topic."""
    with _stop_on_signal() as stop:
        _build_view(spark, args).follow(
            _open_source_from_args(spark, args), _build_ingest_config(args), stop
        )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the current state of a live table as plain Parquet; its stream may keep running."""
    _build_view(spark, args).read().write.parquet(args.target)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the lake's total plays, unique songs and all-time top songs."""
    run_cold_layer(spark, args.lake, args.top)


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a lake of many small files to a new one of few large files."""
    span = args.first_day, args.last_day
    return compact_lake(spark, args.lake, args.target, args.file_bytes, *span)


def move(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a stopped stream's lake and checkpoint to a path where both can carry on."""
    migrate_lake(spark, args.lake, args.target)


def erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a lake, and perhaps an older one, without the ids of dormant listeners."""
    lakes = {"current": read_lake(spark, args.lake)}
    if args.legacy:
        lakes["legacy"] = spark.read.parquet(args.legacy)
    return anonymise_inactive_users(lakes, lakes["current"], args.cutoff, args.target)


def backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add those plays of a Parquet table that the lake lacks."""
    return upkeep.backfill(
        spark, args.lake, spark.read.schema(PLAY_SCHEMA).parquet(args.plays)
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move misfiled rows to the folder of their event time."""
    return upkeep.repair_partitions(spark, args.lake)


def dedup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a lake without its exact repeats."""
    upkeep.copy_deduplicated(read_lake(spark, args.lake), args.target)


def rezone(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a lake, taking the senders' clocks as the local time of a zone."""
    upkeep.copy_with_timezone(read_lake(spark, args.lake), args.target, args.zone)


def reprocess(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move quarantined messages with known format slips to the validated lake."""
    return reprocess_quarantine(spark, args.lake, args.quarantine)


def refine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring raw, clean and report layers up to the messages that a topic retains."""
    return refresh_layers(_open_source_from_args(spark, args).read(), args.target)


def rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the new messages of a topic into daily song totals that start from the lake."""
    totals = DailyTotals(spark, args.table)
    totals.seed(read_lake(spark, args.lake))
    totals.merge_arrivals(
        _open_source_from_args(spark, args).read(), args.first_day, args.last_day
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made query on a data folder, and show or store its result."""
    function = all_queries()[args.name]
    result = function(
        spark,
        args.data,
        **dict(_parse_query_parameter(function, text) for text in args.set),
    )
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. A command's name and help are those of its function."""
    parser = argparse.ArgumentParser(
        prog="playtally", description="Song-play analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    queries = all_queries()
    operands = {
        "source": {
            "help": "kafka://HOST:PORT, a folder of topics, or a recording NAME.parquet"
        },
        "destination": {"help": "kafka://HOST:PORT, or a folder of topics"},
        "plays": {"help": "a Parquet table with the nine fields of a play"},
        "lake": {"help": "the folder of the lake"},
        "quarantine": {"help": "the folder of the rejected messages"},
        "table": {"help": "the folder of the table to keep current"},
        "target": {"help": "an unused path for the result"},
        "zone": {"help": "a zone name such as America/New_York"},
        "data": {"help": "a folder with song_plays.parquet and the other tables"},
        "view": {"choices": VIEWS, "metavar": "view", "help": ", ".join(VIEWS)},
        "name": {
            "choices": queries,
            "metavar": "name",
            "help": "one of the queries below",
        },
    }

    def command(run: Callable, *names: str, **layout) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, **layout
        )
        sub.set_defaults(run=run)
        for name in names:
            sub.add_argument(name, **operands[name])
        if {"source", "destination"} & set(names):
            sub.add_argument(
                "--topic", default=DEFAULT_TOPIC, help="default: %(default)s"
            )
            sub.add_argument(
                "--kafka",
                action="append",
                default=[],
                type=client_setting,
                metavar="NAME=VALUE",
                help="a setting of the Kafka client, such as security.protocol=SSL",
            )
        return sub

    sub = command(publish, "plays", "destination")
    sub.add_argument(
        "--file-messages",
        type=int,
        default=LIVE_CONFIG.max_messages,
        help="per file of a folder topic, and so the least cap it can keep; default: %(default)s",
    )

    sub = _add_ingest_options(command(drill, "plays", "destination", "target"))
    sub.set_defaults(topic=f"{DEFAULT_TOPIC}-drill")

    sub = _add_ingest_options(command(stream, "source", "lake"))
    sub.add_argument(
        "--trending", help="the folder of the counts; default: LAKE-trending"
    )
    sub.add_argument(
        "--window",
        type=minutes,
        default=WINDOW_DURATION,
        help="in minutes; default: 10",
    )

    _add_view_options(_add_ingest_options(command(follow, "view", "source", "table")))
    _add_view_options(command(export, "view", "table", "target"))

    sub = command(report, "lake")
    sub.add_argument(
        "--top", type=int, default=ALL_TIME_CHART_SIZE, help="default: %(default)s"
    )

    sub = command(compact, "lake", "target")
    sub.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="default: 128 MiB"
    )
    for option in ("--first-day", "--last-day"):
        sub.add_argument(
            option, type=date.fromisoformat, help="to copy; default: the whole lake"
        )

    sub = command(erase, "lake", "target")
    sub.add_argument(
        "cutoff", type=datetime.fromisoformat, help="who has not played since is gone"
    )
    sub.add_argument("--legacy", help="the folder of an older lake")

    command(move, "lake", "target")
    command(backfill, "plays", "lake")
    command(repair, "lake")
    command(dedup, "lake", "target")
    command(rezone, "lake", "target", "zone")
    command(reprocess, "quarantine", "lake")
    command(refine, "source", "target")

    sub = command(rollup, "source", "lake", "table")
    day = {"type": date.fromisoformat}
    sub.add_argument(
        "--first-day", **day, required=True, help="of arrivals that the lake lacks"
    )
    sub.add_argument(
        "--last-day", **day, help="of arrivals to merge; default: all so far"
    )

    purposes = [
        f"  {name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in queries.items()
    ]
    listing = "\n".join(["queries:", *purposes])
    layout = {
        "epilog": listing,
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    sub = command(query, "name", "data", **layout)
    sub.add_argument(
        "--output", help="an unused path at which to store the result as Parquet"
    )
    sub.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query; dates and times in ISO form, spans in minutes",
    )
    return parser


def minutes(text: str) -> timedelta:
    """A span given as a number of minutes."""
    return timedelta(minutes=float(text))


def cap(text: str) -> int | None:
    """A number of messages, where 0 stands for no cap."""
    if int(text) < 0:
        raise argparse.ArgumentTypeError("must not be negative")
    return int(text) or None


def client_setting(text: str) -> tuple[str, str]:
    """The connector's option for ``NAME=VALUE``."""
    name, value = text.split("=", 1)
    return f"kafka.{name.removeprefix('kafka.')}", value


def _add_view_options(sub: argparse.ArgumentParser) -> None:
    for option in ("catalog", "lake", "quarantine"):
        users = [name for name, (_, needed) in VIEWS.items() if needed == option]
        sub.add_argument(f"--{option}", help=f"its path, for {' and '.join(users)}")


def _add_ingest_options(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
    """Add the fields of an ``Intake``. One that is not given stays absent from the arguments."""
    sub.add_argument(
        "--catch-up",
        action="store_true",
        help="take the waiting messages and end; starts at the earliest and has no cap",
    )
    group = sub.add_argument_group("intake", argument_default=argparse.SUPPRESS)
    group.add_argument(
        "--start",
        choices=["earliest", "latest"],
        help=f"where a consumer without a checkpoint begins; default: {LIVE_CONFIG.start}",
    )
    group.add_argument(
        "--interval", help=f"between triggers; default: {LIVE_CONFIG.interval}"
    )
    group.add_argument(
        "--max-messages",
        type=cap,
        help=f"per trigger, or 0 for all; default: {LIVE_CONFIG.max_messages}",
    )
    group.add_argument(
        "--tolerate-loss",
        action=argparse.BooleanOptionalAction,
        help="carry on if Kafka has lost unread messages; the default unless catching up",
    )
    return sub


def _build_ingest_config(args: argparse.Namespace) -> Intake:
    given = {
        field.name: vars(args)[field.name]
        for field in fields(Intake)
        if field.name in args
    }
    return replace(CATCH_UP_CONFIG if args.catch_up else LIVE_CONFIG, **given)


def _open_source_from_args(spark: SparkSession, args: argparse.Namespace) -> Source:
    return open_source(spark, args.source, args.topic, dict(args.kafka))


def _build_view(spark: SparkSession, args: argparse.Namespace) -> LiveView:
    view, option = VIEWS[args.view]
    openers = {
        "catalog": lambda path: spark.read.schema(CATALOG_SCHEMA).parquet(path),
        "lake": lambda path: read_lake(spark, path),
        "quarantine": str,
    }
    if option and getattr(args, option) is None:
        raise UsageError(f"{args.view} needs --{option}")
    others = [openers[option](getattr(args, option))] if option else []
    return view(spark, args.table, *others)


def _parse_query_parameter(function: Query, assignment: str) -> tuple[str, object]:
    """The name and value in ``NAME=VALUE``, read as the type that the query declares."""
    name, _, text = assignment.partition("=")
    parameters = dict(list(inspect.signature(function).parameters.items())[2:])
    if name not in parameters:
        raise UsageError(
            f"{function.__name__} takes {', '.join(parameters) or 'no parameters'}"
        )
    declared = parameters[name].annotation
    kind = next(iter(get_args(declared)), declared)
    readers = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        timedelta: minutes,
    }
    try:
        return name, readers.get(kind, kind)(text)
    except ValueError as error:
        raise UsageError(f"{name}: {error}") from error


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """An event that is set when the process is interrupted or asked to end.

    Spark's own interrupt handler cancels running jobs, which would fail the trigger under way.
    """
    stop = threading.Event()
    numbers = (signal.SIGINT, signal.SIGTERM)
    before = [signal.signal(number, lambda *_: stop.set()) for number in numbers]
    try:
        yield stop
    finally:
        for number, handler in zip(numbers, before):
            signal.signal(number, handler)
