"""Daily full refresh of all five published tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from crosstide.functions.bins import DEFAULT_BINS, Bins
from crosstide.model import DEFAULT_SPANS, LOOKBACK_DAYS, build_categories
from crosstide.operators.intervals import count_name
from crosstide.operators.ranges import filter_fetched_as_of
from crosstide.operators.selection import FilterValues, union_all
from crosstide.plans.daily_signals import (
    SIGNAL_TABLES,
    publish_signals,
    get_signal_schemas,
)
from crosstide.plans.exchange_emas import (
    CANDLE_TABLE,
    get_candle_schema,
    publish_candles,
)
from crosstide.session import run_concurrently
from crosstide.sinks.datasets import Dataset, Outcome, raise_on_failure

PUBLISHED_TABLES = (CANDLE_TABLE, *SIGNAL_TABLES)


def refresh(
    quotes: DataFrame,
    pages: DataFrame,
    target: Dataset,
    as_of: date,
    days: int = LOOKBACK_DAYS,
    *,
    symbols: FilterValues = None,
    exchanges: FilterValues = None,
    pairs: FilterValues = None,
    timeframes: FilterValues = None,
    spans: Sequence[int] = DEFAULT_SPANS,
    bins: Bins = DEFAULT_BINS,
) -> list[Outcome]:
    """Rebuild the five tables from the data fetched by the end of ``as_of``. This is the entry point for schedulers.

    The refresh is idempotent: every table is overwritten, even with an empty result, and depends only on the inputs
    and arguments. Late and revised candles are picked up, no stale rows remain, and an interrupted run can be rerun.
    ``symbols`` filters the daily feed; ``exchanges``, ``pairs`` and ``timeframes`` filter the pages.

    Raises:
        PublishError: if any write failed, after all tables have been attempted.
    """
    quotes, pages = filter_fetched_as_of(quotes, as_of), filter_fetched_as_of(
        pages, as_of
    )
    candle_results, signal_results = run_concurrently(
        quotes.sparkSession,
        [
            lambda: publish_candles(
                pages,
                target,
                as_of,
                days,
                exchanges,
                pairs,
                timeframes,
                spans,
                skip_empty=False,
            ),
            lambda: publish_signals(
                quotes, target, as_of, days, symbols, spans, bins, skip_empty=False
            ),
        ],
    )
    raise_on_failure([*candle_results, *signal_results])
    return [
        result
        for result in (*candle_results, *signal_results)
        if result.table in PUBLISHED_TABLES
    ]


def read_published(
    spark: SparkSession, dataset: Dataset, spans: Sequence[int] = DEFAULT_SPANS
) -> dict[str, DataFrame]:
    """Read the five published tables into a dict keyed by name, using the schemas for the given ``spans``."""
    schemas = {CANDLE_TABLE: get_candle_schema(spans), **get_signal_schemas(spans)}
    return {name: dataset.read(spark, name, schema) for name, schema in schemas.items()}


def compute_totals_by_label(
    published_tables: dict[str, DataFrame], spans: Sequence[int] = DEFAULT_SPANS
) -> DataFrame:
    """Compute control totals (row count and sum of the main metric) per table and timeframe, category or bin."""
    total_count_sql = " + ".join(map(count_name, build_categories(spans)))
    metric_specs = {
        CANDLE_TABLE: ("timeframe", f"ema_{max(spans)}"),
        "crossover_summary": ("category", "price"),
        "crossover_intervals": ("category", "days_between"),
        "crossover_interval_summary": ("category", "median_days_between"),
        "crossover_interval_distribution": ("days_between_range", total_count_sql),
    }
    metrics = union_all(
        published_tables[name].selectExpr(
            f"'{name}' AS table_name",
            f"{label_col} AS label",
            f"double({metric_expr}) AS figure",
        )
        for name, (label_col, metric_expr) in metric_specs.items()
    )
    return metrics.groupBy("table_name", "label").agg(
        count("*").alias("row_count"), F.sum("figure").alias("total")
    )
