"""Dashboard refresh: build one table per visual from the published tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crosstide.analytics.dashboard import (
    latest_signal_cards,
    filter_by_years,
    yearly_crossovers,
)
from crosstide.model import CATEGORIES, DEFAULT_SPANS, Category
from crosstide.operators.crossovers import filter_by_category
from crosstide.operators.ranges import filter_date_range
from crosstide.operators.selection import filter_by_values, union_all
from crosstide.plans.refresh import read_published
from crosstide.sinks.datasets import Dataset, Outcome, publish, raise_on_failure


@dataclass(frozen=True)
class ViewerFilters:
    """A viewer's dashboard filters, all off by default. Each filter only hides rows, and only in its own visuals.

    The chart covers ``chart_from`` (inclusive) to ``chart_until`` (exclusive). ``years`` filters the yearly visuals,
    and ``categories`` selects which interval tables are populated.
    """

    chart_from: date | None = None
    chart_until: date | None = None
    years: Sequence[int] | None = None
    categories: Sequence[Category] = CATEGORIES


def build_visuals(
    published_tables: dict[str, DataFrame], as_of: date, filters: ViewerFilters
) -> dict[str, DataFrame]:
    """Build one DataFrame per visual, keyed by name, keeping all columns from the published tables."""
    events = published_tables["crossover_summary"]
    daily_candles = filter_by_values(
        published_tables["raw_ohlcv_emas"], timeframe=["1d"]
    )
    intervals = published_tables["crossover_intervals"].filter(
        col("category_num").isin([c.code for c in filters.categories])
    )
    return {
        "chart": filter_date_range(
            daily_candles, "date", filters.chart_from, filters.chart_until
        ),
        **{
            category.name: filter_by_category(intervals, category)
            for category in CATEGORIES
        },
        "statistics": published_tables["crossover_interval_summary"],
        "cards": latest_signal_cards(events, as_of).withColumnRenamed(
            "last_cross_date", "date"
        ),
        "by_year": filter_by_years(events, filters.years),
        "yearly_counts": yearly_crossovers(events, filters.years),
    }


def refresh_visuals(
    spark: SparkSession,
    source: Dataset,
    target: Dataset,
    as_of: date,
    filters: ViewerFilters = ViewerFilters(),
    spans: Sequence[int] = DEFAULT_SPANS,
) -> list[Outcome]:
    """Overwrite every visual's table, even with an empty result, reading only the tables published in ``source``.

    Raises:
        PublishError: if any write failed, after all tables have been attempted.
    """
    results = publish(
        build_visuals(read_published(spark, source, spans), as_of, filters),
        target,
        skip_empty=False,
    )
    raise_on_failure(results)
    return results


def compute_totals_by_symbol(visuals: dict[str, DataFrame]) -> DataFrame:
    """Compute control totals (row count, date range and sum of the main metric) per visual and symbol."""
    metric_specs = {
        "chart": ("date", visuals["chart"].columns[-1]),
        **{category.name: ("cross_date", "days_between") for category in CATEGORIES},
        "statistics": ("date(NULL)", "median_days_between"),
        "cards": ("date", "days_since_last_cross"),
        "by_year": ("date", "price"),
    }
    metrics = union_all(
        visuals[name].selectExpr(
            f"'{name}' AS visual",
            "symbol",
            f"{date_expr} AS date",
            f"double({metric_col}) AS figure",
        )
        for name, (date_expr, metric_col) in metric_specs.items()
    )
    return metrics.groupBy("visual", "symbol").agg(
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("figure").alias("figure_sum"),
    )
