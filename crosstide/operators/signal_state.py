"""Compute daily signals incrementally from compact per-symbol state instead of the full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, max_by, when
from pyspark.sql.types import StructType

from crosstide.functions.windows import date_window
from crosstide.model import CATEGORIES, DAILY
from crosstide.operators.crossovers import has_event, to_events, with_crossover_flags
from crosstide.operators.ema import next_state_columns, track_emas
from crosstide.operators.versions import get_latest_versions

STATE_SCHEMA = """
    symbol string, date date, ema_20 double, ema_50 double, ema_200 double, previous_ema_20 double,
    previous_ema_50 double, previous_ema_200 double, missing_run bigint, last_bullish date, last_bearish date,
    last_golden date, last_death date"""
EVENT_SCHEMA = "symbol string, date date, category_num int, price double, previous_date date, days_between int"
_FLAGS = [category.name for category in CATEGORIES]


def compute_incremental_signals(bars: DataFrame, state: DataFrame) -> DataFrame:
    """Return the new bars with EMAs and crossover flags, preceded by each symbol's state row.

    Every bar must be later than its symbol's state. Pass the result to :func:`extract_new_events` and
    :func:`extract_new_state`.
    """
    return with_crossover_flags(track_emas(bars, DAILY, state=state))


def filter_event_and_state_rows(signals: DataFrame) -> DataFrame:
    """Keep only the rows needed to derive events and state: each symbol's state row, event bars and latest bar."""
    projected = signals.select(
        *StructType.fromDDL(STATE_SCHEMA).names, "close", "complete", *_FLAGS
    )
    with_dedup_key = projected.withColumn(
        "_apart", when(has_event() | col("complete").isNull(), col("date"))
    )
    return get_latest_versions(with_dedup_key, ["symbol", "_apart"], ["date"]).drop(
        "_apart"
    )


def extract_new_events(signals: DataFrame) -> DataFrame:
    """Return the new crossovers, each with the previous date of its category from the new bars or the saved state."""
    preceding_window = date_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_date_cols = {
        f"before_{flag}": F.max(_category_event_date(flag)).over(preceding_window)
        for flag in _FLAGS
    }
    with_previous_dates = signals.withColumns(previous_date_cols)
    previous_date = coalesce(
        *(
            when(col("category_num") == category.code, col(f"before_{category.name}"))
            for category in CATEGORIES
        )
    )
    return to_events(with_previous_dates, DAILY, keep=list(previous_date_cols)).select(
        "symbol",
        "date",
        "category_num",
        "price",
        previous_date.alias("previous_date"),
        datediff("date", previous_date).alias("days_between"),
    )


def extract_new_state(signals: DataFrame) -> DataFrame:
    """Return the updated state of each symbol. Symbols without new bars keep their previous state."""
    return signals.groupBy("symbol").agg(
        F.max("date").alias("date"),
        *(
            max_by(expr, "date").alias(name)
            for name, expr in next_state_columns().items()
        ),
        *(F.max(_category_event_date(flag)).alias(f"last_{flag}") for flag in _FLAGS),
    )


def _category_event_date(category: str) -> Column:
    """Return the row's date if it is a ``category`` event, or the last such event date if it is a state row."""
    return F.expr(f"CASE WHEN {category} THEN date ELSE last_{category} END")
