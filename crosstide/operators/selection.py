"""Helpers for filtering DataFrames by value and combining them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructType

FilterValues = Sequence[str] | DataFrame | None


def filter_by_values(df: DataFrame, **filters: FilterValues) -> DataFrame:
    """Keep rows where every column named in ``filters`` has an allowed value.

    Each filter is a list, a DataFrame with a column of the same name, or None to allow all. Strings must match exactly.
    """
    for col_name, values in filters.items():
        if isinstance(values, DataFrame):
            df = df.join(values.select(col_name), col_name, "left_semi").select(
                df.columns
            )
        elif values is not None:
            df = df.filter(
                col(col_name).isin(
                    [values] if isinstance(values, str) else list(values)
                )
            )
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, such as page batches or per-category intervals. Duplicates are kept."""
    return reduce(DataFrame.unionByName, dfs)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins and unions with it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(struct_type.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    Otherwise Spark inlines the whole expression into the pushed-down filter, repeating work such as payload parsing.
    """
    return explode(array(expr))
