"""Lookups between crossover category codes and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at, when

from crosstide.model import CATEGORIES, OPPOSITE_CATEGORIES, Category


def category_label(
    code: Column | str, categories: Sequence[Category] = CATEGORIES
) -> Column:
    """Return the label for a category code, or null if the code is unknown."""
    codes, labels = _codes_and_labels(categories)
    return try_element_at(map_from_arrays(codes, labels), code)


def category_code(
    label: Column | str, categories: Sequence[Category] = CATEGORIES
) -> Column:
    """Return the code for a category label, or null if the label is unknown."""
    codes, labels = _codes_and_labels(categories)
    return try_element_at(map_from_arrays(labels, codes), label)


def is_upward(code: Column) -> Column:
    """Return true for category codes where the fast EMA crosses above the slow EMA."""
    return code.isin([category.code for category in CATEGORIES if category.upward])


def opposite_code(code: Column) -> Column:
    """Return the category code for the same EMA pair crossing in the opposite direction."""
    return coalesce(
        *(
            when(code.isin(up.code, down.code), up.code + down.code - code)
            for up, down in OPPOSITE_CATEGORIES
        )
    )


def _codes_and_labels(categories: Sequence[Category]) -> tuple[Column, Column]:
    return lit([category.code for category in categories]), lit(
        [category.label for category in categories]
    )
