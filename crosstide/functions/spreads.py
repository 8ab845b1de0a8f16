"""EMA spread and crossover expressions over the columns added by :func:`crosstide.operators.ema.track_emas`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from crosstide.model import Category, SpanPair


def ema(span: int) -> Column:
    """Return the EMA column for the given span."""
    return col(f"ema_{span}")


def previous_ema(span: int) -> Column:
    """Return the previous complete bar's EMA for the given span."""
    return col(f"previous_ema_{span}")


def spread(pair: SpanPair) -> Column:
    """Return the fast EMA minus the slow EMA."""
    return expr(f"ema_{pair.fast} - ema_{pair.slow}")


def previous_spread(pair: SpanPair) -> Column:
    """Return the previous complete bar's spread, or null on the first bar."""
    return expr(f"previous_ema_{pair.fast} - previous_ema_{pair.slow}")


def crosses_above(previous: Column, current: Column) -> Column:
    """Return true when a spread goes from negative to positive. False if either value is zero or null."""
    return ((previous < 0) & (current > 0)).eqNullSafe(True)


def crosses_below(previous: Column, current: Column) -> Column:
    """Return true when a spread goes from positive to negative. False if either value is zero or null."""
    return ((previous > 0) & (current < 0)).eqNullSafe(True)


def is_crossover(category: Category) -> Column:
    """Return true for bars with a crossover of the given category."""
    predicate = crosses_above if category.upward else crosses_below
    return predicate(previous_spread(category.pair), spread(category.pair))
