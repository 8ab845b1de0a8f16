"""Price formatting and column name sanitization for warehouse tables."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collate,
    concat,
    concat_ws,
    format_number,
    lit,
    regexp_replace,
    substring,
    upper,
    when,
)

# Sanitization rules as (pattern, replacement) pairs that behave the same in Java and Python regex.
_NAME_RULES = (
    (r"[()]", ""),
    (r"[ /_-]+", "_"),
    (r"(?s)\A_|_(?!.)", ""),
)


def format_dollars(price: Column) -> Column:
    """Format a price as ``$1,234.12``, rounding its exact value to two decimal places, half to even."""
    # Java formats only enough digits to uniquely identify a double, which drops the cents from large prices.
    fraction = F.abs(price) % 1
    cents = format_number(fraction, 2)
    dollars = format_number(F.abs(price) - fraction + (cents == "1.00").cast("int"), 0)
    return concat(when(price < 0, "$-").otherwise("$"), dollars, substring(cents, 2, 3))


def whole_dollars(price: Column) -> Column:
    """Format a price as ``$43,210``, truncating toward zero."""
    return concat(lit("$"), format_number(price - price % 1, 0))


def format_event_line(day: Column, category: Column, price: Column) -> Column:
    """One line of the crossover report: ``2024-03-05 | DEATH CROSS (50/200) | Price: $1,234.12``."""
    return concat_ws(
        " | ",
        day.cast("string"),
        category,
        concat(lit("Price: "), format_dollars(price)),
    )


def sanitize_name_expr(name: Column) -> Column:
    """Apply the :func:`sanitize_name` rules to the values of a string column."""
    for pattern, replacement in _NAME_RULES:
        name = regexp_replace(name, pattern, replacement)
    # The UNICODE collation makes uppercasing independent of the machine's locale.
    return upper(collate(name, "UNICODE")).cast("string")


def sanitize_name(name: str) -> str:
    """Uppercase a name, remove parentheses and join its words with single underscores."""
    for pattern, replacement in _NAME_RULES:
        name = re.sub(pattern, replacement, name)
    return name.upper()


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column using :func:`sanitize_name`.

    Raises:
        ValueError: if a sanitized name is empty or duplicated.
    """
    names = [sanitize_name(name) for name in df.columns]
    name_counts = Counter(names)
    invalid_columns = [
        raw for raw, name in zip(df.columns, names) if not name or name_counts[name] > 1
    ]
    if invalid_columns:
        raise ValueError(
            f"these columns would get an empty or a shared name: {invalid_columns}"
        )
    return df.toDF(*names)
