"""Numeric helpers for null and non-finite values, floor arithmetic and rounding."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import bround, call_function, expr, lit, pmod


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null.

    Spark orders NaN above every number, so it must be removed before any comparison.
    """
    return expr(
        f"CASE WHEN {_is_finite_sql(name)} THEN try_cast({quoted(name)} AS DOUBLE) END"
    )


def all_finite(names: Iterable[str]) -> Column:
    """Return true where none of the columns is null, NaN or infinite. The result is never null."""
    return expr(f"coalesce({' AND '.join(map(_is_finite_sql, names))}, false)")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def floor_to(value: Column, step: Column | int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``. Negative values round toward negative infinity."""
    return value - pmod(value, step)


def floor_div(value: Column, step: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full range of a long."""
    return call_function("div", floor_to(value, step), lit(step))


def round_stat(value: Column) -> Column:
    """Round a statistic for publishing: one decimal place, half to even."""
    return bround(value, 1)


def _is_finite_sql(name: str) -> str:
    return f"abs(try_cast({quoted(name)} AS DOUBLE)) < double('Infinity')"
