"""Column expressions for processing document text."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
    translate,
)

# Matches runs of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches runs of digits, ASCII letters and non-ASCII characters.
ALNUM_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z only. Unlike full case folding, this is independent of locale and Unicode version."""
    return translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_lowercase_words(text: Column | str, pattern: str) -> Column:
    """Extract all matches of ``pattern`` from the text after lowercasing A-Z."""
    return regexp_extract_all(lower_ascii(text), lit(pattern), 0)


def word_count(text: Column | str, pattern: str) -> Column:
    """Count the words that :func:`extract_lowercase_words` returns. Lowercasing doesn't affect the count."""
    return regexp_count(null_to_empty(text), lit(pattern))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often the body and its lambdas reference it."""
    return transform(array(value), body)[0]
