"""Deduplicate versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crosstide.functions.numbers import quoted


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``. Nulls are not filled in from older versions.

    Rows that tie on both ``keys`` and ``version_cols`` must be exact duplicates. This is an aggregation, so a key
    with many versions is reduced to one row per task before the shuffle.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    version_sql = ", ".join(map(quoted, version_cols))
    # Reverse the keys in case Spark has to sort: the last key is the time, which decides most comparisons on its own.
    grouped = df.groupBy(*map(quoted, reversed(keys)))
    if len(version_cols) == 1:
        # Per-column max_by keeps the buffers fixed-width, so Spark can use hash instead of sort aggregation.
        latest = grouped.agg(
            *(expr(f"max_by({name}, {version_sql}) AS {name}") for name in value_cols)
        )
    else:
        latest_struct = expr(
            f"max_by(struct({', '.join(value_cols)}), struct({version_sql})) AS _newest"
        )
        latest = grouped.agg(latest_struct).selectExpr("*", "_newest.*")
    return latest.selectExpr(*map(quoted, df.columns))
