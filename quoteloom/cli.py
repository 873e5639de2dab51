"""Command-line entry point: run with `python -m quoteloom COMMAND` or through `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from quoteloom import commands
from quoteloom.catalog import QUERIES
from quoteloom.sources.tables import DEFAULT_AS_OF
from quoteloom.streaming.landing import LANDING_INTERVAL
from quoteloom.streaming.runner import TRIGGER_AVAILABLE_NOW, TRIGGER_NO_DELAY
from quoteloom.streaming.views import LIVE_VIEWS, VIEW_INTERVAL

Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quoteloom").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> Parser:
    parser = Parser("quoteloom", description="Market-data jobs on Apache Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *arg_adders: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for add_args in arg_adders:
            add_args(subparser)
        return subparser

    publish_parser = add_command(
        "publish", commands.publish, _add_deployment_args, _add_rows_arg
    )
    publish_parser.add_argument(
        "--daily-quotes", help="Parquet table of fetched daily quotes"
    )
    publish_parser.add_argument(
        "--intraday-quotes", help="Parquet table of fetched trades"
    )
    publish_parser.add_argument(
        "--watchlists", help="Parquet table of the only symbols to publish"
    )

    run_parser = add_command(
        "run",
        commands.run_application,
        _add_deployment_args,
        _add_rows_arg,
        _add_as_of_arg,
        _add_hold_until_open_arg,
        _add_files_per_batch_arg,
    )
    run_parser.add_argument(
        "--drain", action="store_true", help="stop once the topics are read"
    )

    _pace(add_command("land", commands.land, _add_deployment_args), LANDING_INTERVAL)

    import_parser = add_command("import", commands.import_bars, _add_deployment_args)
    import_parser.add_argument("folder", help="bar records with their kafka_ts")
    import_parser.add_argument("--format", choices=("json", "parquet"), default="json")

    ticks_parser = add_command(
        "index-ticks",
        commands.index_ticks,
        _add_deployment_args,
        _pace,
        _add_hold_until_open_arg,
    )
    ticks_parser.add_argument(
        "--distinct", action="store_true", help="one document per tick, not copy"
    )

    weekly_parser = add_command(
        "weekly",
        commands.run_weekly,
        _add_deployment_args,
        _add_rows_arg,
        _add_as_of_arg,
    )
    weekly_parser.add_argument(
        "--sample", metavar="TICKER", help="also show this ticker's ranked bars"
    )

    view_parser = add_command("view", commands.keep_view, _add_deployment_args)
    view_parser.add_argument("view", choices=LIVE_VIEWS)
    _pace(view_parser, VIEW_INTERVAL)

    add_command("reindex", commands.reindex, _add_deployment_args, _add_dates_arg)
    add_command("recover", commands.recover, _add_deployment_args, _add_rows_arg)
    add_command(
        "repair-ticks", commands.repair_ticks, _add_deployment_args, _add_rows_arg
    )
    add_command("export", commands.export, _add_deployment_args)
    add_command("snapshot", commands.rebuild_snapshots, _add_deployment_args)
    add_command("validate", commands.validate, _add_deployment_args, _add_rows_arg)
    add_command("backfill", commands.backfill, _add_deployment_args, _add_dates_arg)
    add_command("merge", commands.merge, _add_deployment_args)

    serve_parser = add_command(
        "serve", commands.refresh_serving, _add_deployment_args, _add_dates_arg
    )
    serve_parser.add_argument(
        "--intraday-quotes", required=True, help="Parquet table of fetched trades"
    )

    compact_parser = add_command(
        "compact", commands.compact, _add_deployment_args, _add_rows_arg
    )
    compact_parser.add_argument("folder", help="a landing folder of JSON-lines files")

    add_command("list", commands.list_queries)

    query_parser = add_command("query", commands.run_query, _add_rows_arg)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "data_dir", help="a folder with one Parquet table per stage"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    query_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULT_AS_OF,
        help="default: %(default)s",
    )
    return parser


def _add_deployment_args(parser: Parser) -> None:
    parser.add_argument(
        "--home", required=True, help="shared folder for outputs and progress"
    )
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="default: topics are folders in home"
    )
    parser.add_argument(
        "--kafka-option", action="append", default=[], metavar="NAME=VALUE"
    )
    parser.add_argument("--index-url", help="search cluster; default: a folder in home")
    parser.add_argument("--store-format", choices=("json", "parquet"), default="json")


def _add_files_per_batch_arg(parser: Parser) -> None:
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="files of a folder topic to take at once (default: all)",
    )


def _pace(parser: Parser, interval: str = TRIGGER_NO_DELAY) -> None:
    _add_files_per_batch_arg(parser)
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval", default=interval, help="between batches (default: %(default)s)"
    )
    trigger_group.add_argument(
        "--drain",
        dest="interval",
        action="store_const",
        const=TRIGGER_AVAILABLE_NOW,
        help="stop after what the topic holds now",
    )


def _add_rows_arg(parser: Parser) -> None:
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show (default: %(default)s)"
    )


def _add_as_of_arg(parser: Parser) -> None:
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="yyyy-MM-dd (default: today)"
    )


def _add_dates_arg(parser: Parser) -> None:
    parser.add_argument(
        "--dates",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="replace only these dates (default: all)",
    )


def _add_hold_until_open_arg(parser: Parser) -> None:
    parser.add_argument(
        "--hold-until-open", action="store_true", help="wait for trading hours"
    )
