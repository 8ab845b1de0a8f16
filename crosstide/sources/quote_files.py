"""Parse landed CSV files of daily candles whose headers differ in case, order and extra fields.

Spark's CSV reader applies one schema to all files. Instead, each file's header is resolved to field indexes once,
and its lines are then parsed by those indexes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    date_from_unix_date,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    unix_date,
    when,
)

from crosstide.functions.numbers import any_of, floor_div
from crosstide.functions.text import sanitize_name_expr
from crosstide.functions.times import DAY_MS
from crosstide.model import OHLCV
from crosstide.operators.selection import pushdown_barrier

_BOM_PATTERN = r"\A\uFEFF"
_LINE_END_PATTERN = r"\r?\n"
_ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_NULL_VALUE_PATTERN = r"(?i)\A(null|nan|)\z"
_FIRST_DAY, _LAST_DAY = ((day - date(1970, 1, 1)).days for day in (date.min, date.max))


def parse_quote_files(files: DataFrame) -> DataFrame:
    """Return one row per data line, with ``line_no``, ``date`` and the OHLCV values, or a rejection ``reason``.

    An unparseable file produces a single row, for line 1. A file must have a ``close`` field and either
    a ``date`` or an epoch-millisecond ``timestamp``.
    """
    line_no = col("line_no")
    fields = col("_fields")
    layout = col("_layout")
    lines_df = (
        _with_header_indexes(files)
        .select("*", posexplode(_split_lines(col("body"))).alias("_index", "line"))
        .withColumns({"line_no": col("_index") + 1, "_fields": split("line", ",")})
        .filter(when(col("reason").isNull(), line_no > 1).otherwise(line_no == 1))
        .withColumns(
            {
                f"_{name}": trim(get(fields, layout[name]))
                for name in ("date", "timestamp", *OHLCV)
            }
        )
    )
    parsed_date = when(layout["date"] >= 0, _parse_iso_date(col("_date"))).otherwise(
        _parse_epoch_date(col("_timestamp"))
    )
    typed_df = lines_df.withColumns(
        {
            "date": parsed_date,
            **{name: _parse_number(col(f"_{name}")) for name in OHLCV},
        }
    )
    has_invalid_number = any_of(
        col(name).isNull() & ~col(f"_{name}").rlike(_NULL_VALUE_PATTERN)
        for name in OHLCV
    )
    line_error = (
        when(trim("line") == "", "blank_line")
        .when(size(fields) != layout["width"], "wrong_field_count")
        .when(col("date").isNull(), "bad_date")
        .when(has_invalid_number, "bad_number")
    )
    reason = pushdown_barrier(coalesce("reason", line_error))
    return typed_df.select(
        "file_id",
        "line_no",
        "symbol",
        "date",
        *OHLCV,
        "landed_at",
        "line",
        reason.alias("reason"),
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the candles from valid lines. Duplicate dates are kept."""
    return parsed_df.filter(col("reason").isNull()).drop("line", "reason")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the files and lines to quarantine, with their raw text and rejection reason. Blank lines are dropped."""
    return parsed_df.filter(col("reason") != "blank_line").select(
        "file_id", "line_no", "symbol", "line", "reason"
    )


def normalize_header_names(files: DataFrame) -> DataFrame:
    """Map each header field to a sanitized warehouse name, flagged ``usable`` if non-empty and unique in its file."""
    headers_df = files.select(
        "file_id", _split_lines(col("body"), limit=2)[0].alias("_header")
    ).filter(col("_header") != "")
    fields_df = headers_df.select(
        "file_id", posexplode(split("_header", ",")).alias("_index", "raw_name")
    ).select(
        "file_id",
        (col("_index") + 1).alias("position"),
        "raw_name",
        sanitize_name_expr(col("raw_name")).alias("clean_name"),
    )
    name_count = count("*").over(Window.partitionBy("file_id", "clean_name"))
    return fields_df.withColumn("usable", (col("clean_name") != "") & (name_count == 1))


def _with_header_indexes(files: DataFrame) -> DataFrame:
    """Add each known field's index in the header (-1 if absent), and a ``reason`` if the file is unparseable."""
    header_names = split(_split_lines(col("body"), limit=2)[0], ",")
    indexes = [
        _index_of(col("_names"), name).alias(name)
        for name in ("date", "timestamp", *OHLCV)
    ]
    layout = col("_layout")
    reason = (
        when(col("body").isNull() | (col("body") == ""), "empty_file")
        .when(layout["close"] < 0, "no_close_field")
        .when((layout["date"] < 0) & (layout["timestamp"] < 0), "no_time_field")
    )
    return (
        files.withColumn("_names", header_names)
        .withColumn("_layout", struct(*indexes, size("_names").alias("width")))
        .withColumn("reason", reason)
    )


def _index_of(header_names: Column, field_name: str) -> Column:
    matches = transform(
        header_names, lambda name: name.rlike(rf"(?i)\A *{field_name} *\z")
    )
    return (array_position(matches, True) - 1).cast("int")


def _split_lines(body: Column, limit: int = -1) -> Column:
    return split(
        regexp_replace(coalesce(body, lit("")), _BOM_PATTERN, ""),
        _LINE_END_PATTERN,
        limit,
    )


def _parse_iso_date(text: Column) -> Column:
    parsed_date = when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    return when(unix_date(parsed_date) >= _FIRST_DAY, parsed_date)


def _parse_epoch_date(text: Column) -> Column:
    epoch_days = floor_div(
        when(
            text.rlike(_INTEGER_PATTERN), text.try_cast("decimal(18, 0)").cast("long")
        ),
        DAY_MS,
    )
    return date_from_unix_date(
        when(epoch_days.between(_FIRST_DAY, _LAST_DAY), epoch_days).cast("int")
    )


def _parse_number(text: Column) -> Column:
    value = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(value) < float("inf"), value)
