"""Kerbside's command line: run the streams, look after the tables and produce the reports."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from kerbside.dashboard.board import CITY_BOARD, LEGACY_BOARD, Dashboard
from kerbside.dashboard.layers import ALL_LAYERS, MAP_SPAN
from kerbside.feeds.builtin import FEED_TOPICS, STATIONS_SOURCE_TIME
from kerbside.feeds.decoding import Feed, get_valid_rows
from kerbside.functions.clock import Span, as_utc
from kerbside.functions.geometry import Viewport
from kerbside.plans.registry import PLANS
from kerbside.session import build_session, new_workspace
from kerbside.sources import maintenance
from kerbside.sources.catalog import Catalog
from kerbside.sources.snapshots import STATION_ARRAY_PATH, scan_archived, scan_landed
from kerbside.sources.topics import Topic
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.dashboard import REFRESH_INTERVAL, start_dashboard
from kerbside.streaming.delivery import start_console_sink
from kerbside.streaming.ingest import (
    ingest_feeds,
    start_line_ingest,
    start_quarantine_replay,
)
from kerbside.streaming.publishing import start_snapshot_split
from kerbside.streaming.runner import await_all

FEEDS = {feed.name: feed for feed in (*FEED_TOPICS, STATIONS_SOURCE_TIME)}
LAYERS = {layer.name: layer for layer in ALL_LAYERS}

Command = Callable[[SparkSession, argparse.Namespace], None]


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made plan over a folder of tables."""
    plan = PLANS[args.plan]
    given = dict(
        as_of=args.as_of, cutoff=args.cutoff, root=args.warehouse, every=args.every
    )
    options = {name: value for name, value in given.items() if value is not None}
    if unknown := set(options) - set(inspect.signature(plan).parameters):
        raise SystemExit(f"{args.plan} does not take {', '.join(sorted(unknown))}")
    _write_or_show(plan(spark, args.tables, **options), args.output)


def split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split snapshots into one message per array element and publish them to a topic."""
    snapshots = _read_snapshots(spark, args, streaming=True)
    warehouse = Warehouse(spark, args.warehouse)
    job = start_snapshot_split(
        snapshots, warehouse, args.topic, args.array_path, args.every
    )
    job.query.awaitTermination()


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream one or more feeds from their topics, or folders of JSON lines, into their tables."""
    if args.table and len(args.feeds) > 1:
        raise SystemExit("--table needs a single feed")
    if args.json_lines and args.since:
        raise SystemExit("bare lines have no time for --since to go by")
    sources = {
        replace(feed, table=args.table or feed.table): path for feed, path in args.feeds
    }
    options = Warehouse(spark, args.warehouse), args.every, args.log_records
    if args.json_lines:
        jobs = {
            feed.name: start_line_ingest(feed, sources[feed], *options)
            for feed in sources
        }
        await_all(spark, jobs)
    else:
        topics = {
            feed: Topic(spark, path).subscribe(args.since)
            for feed, path in sources.items()
        }
        ingest_feeds(topics, *options)


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair a feed's quarantined messages, store those that are valid now and show the rest."""
    job = start_quarantine_replay(
        FEEDS[args.feed], Warehouse(spark, args.warehouse), args.every
    )
    _write_or_show(job.result(), args.output)


def tap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a feed's decoded records as they arrive, without storing them."""
    feed, path = args.feed
    records = get_valid_rows(feed.decode(Topic(spark, path).subscribe(args.since)))
    start_console_sink(records, new_workspace(spark), args.every).awaitTermination()


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate the dashboard at one instant and deliver each panel on its own."""
    board = _build_dashboard(LEGACY_BOARD if args.first_edition else CITY_BOARD, args)
    catalog = Catalog(spark, args.tables)
    patterns = dict(args.pattern)
    names = {"stations": board.station_table} | {
        own.name: own.table for own in board.map_layers
    }
    tables = {
        table: catalog.family(patterns[layer]) if layer in patterns else catalog[table]
        for layer, table in names.items()
    }
    viewport = args.viewport and Viewport(*args.viewport)
    for name, rows in board.evaluate(tables, args.as_of, args.where, viewport).items():
        print(name)
        _write_or_show(rows, args.output and f"{args.output}/{name}")


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the dashboard's panels current in the warehouse, without rereading the history."""
    tables = Catalog(spark, args.tables)
    warehouse = Warehouse(spark, args.warehouse)
    every = None if args.once else args.every
    board = _build_dashboard(CITY_BOARD, args)
    job = start_dashboard(tables, warehouse, dict(args.pattern), every, board)
    _write_or_show(job.result(), args.output)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild dates of the station table from archived snapshots."""
    snapshots = _read_snapshots(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.backfill(
        snapshots, warehouse, args.first, args.last, array_path=args.array_path
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack a table into few files and move what the map no longer reaches to TABLE's archive."""
    warehouse = Warehouse(spark, args.warehouse)
    keep_from = args.keep_from or MAP_SPAN.start(datetime.now(timezone.utc))
    table = warehouse.table(args.table)
    archive = warehouse.archive(args.table)
    maintenance.compact(table, archive, keep_from, args.min_age)


def instant(text: str) -> datetime:
    """An ISO 8601 time, in UTC unless it has an offset, or `now`."""
    return (
        datetime.now(timezone.utc)
        if text == "now"
        else as_utc(datetime.fromisoformat(text))
    )


def seconds(text: str) -> timedelta:
    """A number of seconds."""
    return timedelta(seconds=float(text))


def span(text: str) -> Span:
    """A range length such as `7 minutes` or `7 months`."""
    amount, unit = text.split()
    return Span(**{unit: int(amount)})


def panel_span(text: str) -> tuple[str, Span]:
    """A panel's own range, such as `map=1 months`."""
    panel, length = text.split("=")
    return panel, span(length)


def layer_pattern(text: str) -> tuple[str, str]:
    """The tables that a layer reads as one, such as `stations=station_status*`."""
    layer, pattern = text.split("=", 1)
    if layer not in LAYERS:
        raise argparse.ArgumentTypeError(f"the layers are {', '.join(LAYERS)}")
    return layer, pattern


def subscription(text: str) -> tuple[Feed, str]:
    """A feed and the folder of its topic, such as `traffic=/data/topics/traffic`."""
    name, path = text.split("=", 1)
    if name not in FEEDS:
        raise argparse.ArgumentTypeError(f"the feeds are {', '.join(FEEDS)}")
    return FEEDS[name], path


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    listing = commands.add_parser(
        "plans", help="List the ready-made plans, or describe one."
    )
    listing.add_argument("plan", nargs="?", choices=PLANS, metavar="PLAN")
    listing.set_defaults(command=None)

    def add(command: Command) -> Callable:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.set_defaults(command=command)
        return options.add_argument

    def add_snapshot_source(option: Callable) -> None:
        option("snapshots", help="a Parquet table of snapshots")
        option(
            "--landed",
            action="store_true",
            help="read a folder with one response per file",
        )
        option(
            "--array-path",
            default=STATION_ARRAY_PATH,
            help="where a response holds its entities",
        )
        option("--warehouse", required=True)

    def add_board(option: Callable) -> None:
        repeated = {"action": "append", "default": []}
        option("tables", help="the folder that holds the tables")
        option("--pattern", type=layer_pattern, help=layer_pattern.__doc__, **repeated)
        option("--span", type=span, help=span.__doc__)
        option("--panel-span", type=panel_span, help=panel_span.__doc__, **repeated)
        option("--layers", nargs="*", choices=LAYERS, help="the map layers to show")

    pace = {
        "type": seconds,
        "help": "keep running at this pace instead of stopping when drained",
    }
    output = {
        "help": "a new folder for the result as Parquet; without it, a preview is printed"
    }

    option = add(run)
    option("plan", choices=PLANS, metavar="PLAN")
    option("tables", help="the folder that holds the tables")
    option(
        "--as-of", type=instant, help="the instant that a report describes, or `now`"
    )
    option("--cutoff", type=instant, help="the end of a model's training data")
    option("--warehouse", help="where the plan stores its tables and resumes from")
    option("--every", **pace)
    option("--output", **output)

    option = add(split)
    add_snapshot_source(option)
    option("--topic", default="stations")
    option("--every", **pace)

    option = add(ingest)
    option("feeds", nargs="+", type=subscription, metavar="FEED=TOPIC")
    option("--warehouse", required=True)
    option(
        "--json-lines",
        action="store_true",
        help="read folders of bare JSON, one per line",
    )
    option("--table", help="another table than the feed's own")
    option("--since", type=instant, help="skip messages that were received earlier")
    option("--log-records", action=argparse.BooleanOptionalAction, default=True)
    option("--every", **pace)

    option = add(replay)
    option("feed", choices=FEEDS)
    option("--warehouse", required=True)
    option("--every", **pace)
    option("--output", **output)

    option = add(tap)
    option("feed", type=subscription, metavar="FEED=TOPIC")
    option("--since", type=instant, help="skip messages that were received earlier")
    option("--every", **pace)

    option = add(refresh)
    add_board(option)
    option("--warehouse", required=True)
    option(
        "--every",
        type=seconds,
        default=REFRESH_INTERVAL,
        help="the pace, by default 180 seconds",
    )
    option("--once", action="store_true", help="work off what is waiting and stop")
    option("--output", **output)

    option = add(dashboard)
    add_board(option)
    option("--as-of", type=instant, help="by default, now")
    option(
        "--first-edition",
        action="store_true",
        help="one range, and all rows on the map",
    )
    option("--where", help="a SQL condition for every panel")
    option(
        "--viewport", nargs=4, type=float, metavar=("WEST", "SOUTH", "EAST", "NORTH")
    )
    option("--output", **output)

    option = add(backfill)
    add_snapshot_source(option)
    option("--first", type=date.fromisoformat, help="the first UTC date to rebuild")
    option("--last", type=date.fromisoformat, help="the last UTC date to rebuild")

    option = add(compact)
    option("table", metavar="TABLE")
    option("--warehouse", required=True)
    option("--keep-from", type=instant, help="by default, seven months ago")
    option(
        "--min-age",
        type=seconds,
        help="also leave younger appends, for outside readers",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session or a new one."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        print(inspect.getdoc(PLANS[args.plan]) if args.plan else _format_plan_list())
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def _format_plan_list() -> str:
    purposes = {
        name: inspect.getdoc(plan).splitlines()[0] for name, plan in PLANS.items()
    }
    return "\n".join(f"{name:32}{purpose}" for name, purpose in purposes.items())


def _build_dashboard(board: Dashboard, args: argparse.Namespace) -> Dashboard:
    own_layers = {layer.name: layer for layer in board.map_layers}
    shown = own_layers if args.layers is None else args.layers
    return replace(
        board,
        span=args.span or board.span,
        panel_spans={**board.panel_spans, **dict(args.panel_span)},
        map_layers=tuple((LAYERS | own_layers)[name] for name in shown),
    )


def _read_snapshots(
    spark: SparkSession, args: argparse.Namespace, streaming: bool = False
) -> DataFrame:
    return (scan_landed if args.landed else scan_archived)(
        spark, args.snapshots, streaming
    )


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)
