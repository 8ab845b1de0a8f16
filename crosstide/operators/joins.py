"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, min_by, sequence


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that was aggregated by the join keys.

    The lookup table grows with the data, so Spark decides from its size whether to broadcast it. If it doesn't, AQE
    splits skewed partitions across tasks, but only when both sides come directly from a shuffle. The rebalance hint
    forces that shuffle; without it, the join would reuse the aggregate's partitioning.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def build_nearest_date_lookup(
    events: DataFrame, keys: Sequence[str], max_days: int, output_col: str
) -> DataFrame:
    """Map every ``date`` within ``max_days`` of an event to the nearest event's date, as ``output_col``.

    Ties go to the earlier event. This turns a nearest-event search into an equi-join on the keys and date. The result
    has at most one row per key and day.
    """
    exploded_df = events.select(
        *keys,
        col("date").alias(output_col),
        explode(sequence(lit(-max_days), lit(max_days))).alias("_offset"),
    )
    offset = col("_offset")
    rank = 2 * F.abs(offset) + (offset < 0).cast("int")
    return exploded_df.groupBy(*keys, date_add(output_col, offset).alias("date")).agg(
        min_by(output_col, rank).alias(output_col)
    )
