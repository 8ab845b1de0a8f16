"""Helpers for reading corpus tables and passing whole rows through operators without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    md5,
    octet_length,
    struct,
    to_json,
    unhex,
    xxhash64,
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def row_key(rows: DataFrame) -> Column:
    """Return a 16-byte content hash that identifies rows without relying on unique ids. Only identical rows share it."""
    non_text_cols = [
        col(_quote_identifier(name)) for name in rows.columns if name != "text"
    ]
    content = struct(
        *non_text_cols, struct(xxhash64("text"), octet_length("text")).alias("text")
    )
    return unhex(md5(to_json(content)))


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into a struct named ``row``, so ``extra_cols`` can be added without colliding with its fields."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unpack_rows(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns packed by :func:`pack_rows` and append ``result_cols``, replacing any of the same name."""
    fields = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in fields), *result_cols
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
