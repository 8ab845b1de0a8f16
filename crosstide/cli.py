"""The command line: one subcommand per scheduled job, and one that runs any ready-made query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from crosstide.analytics.dashboard import with_display_names
from crosstide.functions.bins import DEFAULT_BINS, Bins
from crosstide.model import (
    CATEGORIES,
    DEFAULT_FETCH_DAYS,
    DEFAULT_SPANS,
    LOOKBACK_DAYS,
    Category,
    build_categories,
)
from crosstide.plans.daily_signals import publish_signals
from crosstide.plans.exchange_emas import publish_candles
from crosstide.plans.incremental import IncrementalSignalStore
from crosstide.plans.refresh import refresh
from crosstide.plans.visuals import ViewerFilters, refresh_visuals
from crosstide.queries.catalog import all_queries
from crosstide.session import build_session
from crosstide.sinks.datasets import Dataset, Outcome, PublishError, publish
from crosstide.sources.tables import read_landed_table, read_table_stream
from crosstide.streaming.alerts import AlertStream
from crosstide.streaming.candles import CandleStream
from crosstide.streaming.cards import CardStream
from crosstide.streaming.daily import EmaStream, SignalStream
from crosstide.streaming.pages import PageStream
from crosstide.streaming.silences import SilenceStream
from crosstide.streaming.triggers import await_queries

# The live jobs that watch a landing folder, each with the table whose files land there.
LIVE_JOBS = {
    "candles": (CandleStream, "ticks"),
    "silences": (SilenceStream, "ticks"),
    "emas": (EmaStream, "daily_quotes"),
    "signals": (SignalStream, "daily_quotes"),
    "pages": (PageStream, "candle_pages"),
    "cards": (CardStream, "exchange_candles"),
}
# The options of the query command that are handed to the query under their own names.
_QUERY_ARGUMENTS = ("as_of", "chart_from", "chart_until", "years", "category")


def _category(name: str) -> Category:
    by_name = {category.name: category for category in CATEGORIES}
    if name not in by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(by_name)}")
    return by_name[name]


def _key_and_value(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


_OPTIONS = {
    "--quotes": {"help": "the Parquet path of the daily feed"},
    "--pages": {"help": "the Parquet path of the landed pages"},
    "--tables": {"help": "the folder that holds the landed tables as <name>.parquet"},
    "--landing": {"help": "the folder in which Parquet files land"},
    "--folder": {"help": "where the job keeps its tables and its state"},
    "--target": {
        "type": Dataset,
        "metavar": "PATH",
        "help": "write tables under this path",
    },
    "--namespace": {
        "type": Dataset.namespace,
        "dest": "target",
        "metavar": "NAME",
        "help": "write catalog tables",
    },
    "--dataset": {
        "metavar": "PLACE",
        "help": "the path or namespace of the published tables, kept like the target",
    },
    "--format": {
        "default": "parquet",
        "help": "a file format or Spark connector (default: %(default)s)",
    },
    "--options": {
        "type": _key_and_value,
        "nargs": "+",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "its options",
    },
    "--spans": {
        "type": int,
        "nargs": 3,
        "default": DEFAULT_SPANS,
        "help": "the averages (default: 20 50 200)",
    },
    "--bins": {
        "type": int,
        "nargs": "+",
        "default": DEFAULT_BINS.starts,
        "help": "each histogram bin's first day",
    },
    "--chart-from": {"type": date.fromisoformat, "help": "the chart's first day"},
    "--chart-until": {
        "type": date.fromisoformat,
        "help": "the first day that the chart leaves out",
    },
    "--years": {"type": int, "nargs": "+", "help": "the years of the yearly tables"},
    "--category": {
        "type": _category,
        "help": "which interval table: bullish, bearish, golden or death",
    },
    "--categories": {
        "type": _category,
        "nargs": "+",
        "default": CATEGORIES,
        "help": "the interval tables to fill",
    },
    "--as-of": {"type": date.fromisoformat, "help": "the first day that is left out"},
    "--start": {
        "type": date.fromisoformat,
        "help": "where the first run begins (default: all history)",
    },
    "--days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "the days of history (default: %(default)s)",
    },
    "--exchanges": {"nargs": "+", "help": "only these exchanges (default: all)"},
    "--symbols": {"nargs": "+", "help": "only these symbols (default: all)"},
    "--pairs": {
        "nargs": "+",
        "help": "only these pairs of the exchanges (default: all)",
    },
    "--timeframes": {"nargs": "+", "help": "only these timeframes (default: all)"},
    "--every": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--max-bytes-per-batch": {
        "type": int,
        "help": "take a backlog in batches of about this size",
    },
    "--captions": {
        "action": "store_true",
        "help": "name the columns as the dashboard shows them",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and print what became of each table. The exit status is 1 if any could not be written."""
    options = _parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("crosstide").setLevel(logging.INFO)
    try:
        outcomes = options.run(build_session(f"crosstide {options.command}"), options)
    except PublishError as error:
        outcomes = error.outcomes
    for outcome in outcomes:
        print(f"{outcome.table}: {outcome.status}, {outcome.row_count} rows")
    return int(any(outcome.status == "failed" for outcome in outcomes))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> list[Outcome]:
    quotes = read_landed_table(spark, options.quotes, "daily_quotes")
    pages = read_landed_table(spark, options.pages, "candle_pages")
    names = ("symbols", "exchanges", "pairs", "timeframes", "spans", "bins")
    return refresh(
        quotes,
        pages,
        options.target,
        options.as_of,
        options.days,
        **_get_provided_options(options, names),
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> list[Outcome]:
    source = replace(options.target, location=options.dataset)
    shown = ViewerFilters(
        options.chart_from, options.chart_until, options.years, options.categories
    )
    return refresh_visuals(
        spark, source, options.target, options.as_of, shown, options.spans
    )


def _signals(spark: SparkSession, options: argparse.Namespace) -> list[Outcome]:
    quotes = read_landed_table(spark, options.quotes, "daily_quotes")
    chosen = _get_provided_options(options, ("symbols", "spans", "bins"))
    return publish_signals(
        quotes, options.target, options.as_of, options.days, **chosen
    )


def _candles(spark: SparkSession, options: argparse.Namespace) -> list[Outcome]:
    pages = read_landed_table(spark, options.pages, "candle_pages")
    chosen = _get_provided_options(
        options, ("exchanges", "symbols", "timeframes", "spans")
    )
    return publish_candles(pages, options.target, options.as_of, options.days, **chosen)


def _update(spark: SparkSession, options: argparse.Namespace) -> list[Outcome]:
    quotes = read_landed_table(spark, options.quotes, "daily_quotes")
    IncrementalSignalStore(spark, options.folder, options.start).update(
        quotes, options.as_of
    )
    return []


def _watch(spark: SparkSession, options: argparse.Namespace) -> list[Outcome]:
    job, table = LIVE_JOBS[options.job]
    stream = read_table_stream(
        spark, options.landing, table, options.max_bytes_per_batch
    )
    await_queries(job(spark, options.folder).start(stream, options.every))
    return []


def _compact(spark: SparkSession, options: argparse.Namespace) -> list[Outcome]:
    job, _ = LIVE_JOBS[options.job]
    job(spark, options.folder).compact()
    return []


def _alerts(spark: SparkSession, options: argparse.Namespace) -> list[Outcome]:
    candles = CandleStream(spark, options.folder).follow_candles()
    await_queries(AlertStream(spark, options.folder).start(candles, options.every))
    return []


def _query(spark: SparkSession, options: argparse.Namespace) -> list[Outcome]:
    query = all_queries()[options.name]
    arguments = _get_provided_options(options, _QUERY_ARGUMENTS)
    for name in arguments.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no --{name.replace('_', '-')}")
    result = query(spark, options.tables, **arguments)
    if options.captions:
        result = with_display_names(result)
    if options.target:
        return publish({options.name: result}, options.target, skip_empty=False)
    result.show(truncate=False)
    return []


def _get_provided_options(
    options: argparse.Namespace, names: Sequence[str]
) -> dict[str, object]:
    """Those of the named options that have a value."""
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """The options, with the target and the bins put together. Unusable ones are refused before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "target", None):
        options.target = replace(
            options.target, format=options.format, options=dict(options.options)
        )
    try:
        if "bins" in options:
            options.bins = Bins(tuple(options.bins))
        if "spans" in options:
            build_categories(options.spans)
    except ValueError as error:
        parser.error(str(error))
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crosstide", description="Moving-average crossover analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, purpose: str, required: str, optional: str = ""
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=purpose, description=purpose
        )
        sub.set_defaults(run=run)
        for name in required.split():
            sub.add_argument(name, required=True, **_OPTIONS[name])
        for name in optional.split():
            sub.add_argument(name, **_OPTIONS[name])
        return sub

    of_signals = "--days --symbols --spans --bins"
    of_candles = "--days --symbols --spans --exchanges --timeframes"
    daily = command(
        _refresh,
        "rebuild all five published tables",
        "--quotes --pages --as-of",
        f"{of_candles} --pairs --bins",
    )
    dashboard = command(
        _dashboard,
        "fill the dashboard's visuals from the published tables",
        "--dataset --as-of",
        "--chart-from --chart-until --years --categories --spans",
    )
    signals = command(
        _signals, "publish the four crossover tables", "--quotes --as-of", of_signals
    )
    candles = command(
        _candles, "publish the candles with averages", "--pages --as-of", of_candles
    )
    candles.set_defaults(days=DEFAULT_FETCH_DAYS)
    command(
        _update,
        "extend the crossovers from saved state",
        "--quotes --folder --as-of",
        "--start",
    )
    watch = command(
        _watch,
        "run a live job on a landing folder",
        "--landing --folder",
        "--every --max-bytes-per-batch",
    )
    watch.add_argument("job", choices=LIVE_JOBS)
    compact = command(
        _compact, "merge what a stopped live job has appended to its tables", "--folder"
    )
    compact.add_argument(
        "job",
        choices=[
            name for name, (job, _) in LIVE_JOBS.items() if hasattr(job, "compact")
        ],
    )
    command(
        _alerts,
        "raise crossover alerts on the candles that 'watch candles' emits",
        "--folder",
        "--every",
    )
    filters = "--as-of --chart-from --chart-until --years --category"
    query = command(
        _query,
        "show or store the result of a ready-made query",
        "--tables",
        f"{filters} --captions",
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {each.__doc__.splitlines()[0]}"
        for name, each in all_queries().items()
    )

    for sub in (daily, dashboard, signals, candles, query):
        target = sub.add_mutually_exclusive_group(required=sub is not query)
        for name in ("--target", "--namespace"):
            target.add_argument(name, **_OPTIONS[name])
        for name in ("--format", "--options"):
            sub.add_argument(name, **_OPTIONS[name])
    return parser
