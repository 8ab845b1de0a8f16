"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, floor, lit, log

# Buckets per unit of log(value), for the coarse pass and the fine pass.
_RESOLUTIONS = (2.0**10, 2.0**31)


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str = "median"
) -> DataFrame:
    """Compute the exact median of a positive ``value_col`` for each of a small, fixed set of keys.

    Spark's built-in median collects all distinct values of a group in one task. Instead, this counts the values in
    log-scale buckets, keeps the buckets containing the two middle ranks, then repeats with finer buckets and finally
    with the values themselves. The two middle values are averaged.

    A double's limited precision caps each pass at a few million buckets, regardless of the row count. ``df`` is
    scanned three times, so checkpoint it if it is expensive to compute. At most two rows per key are broadcast.
    """
    candidates_df = df.withColumns({"_below": lit(0), "_total": lit(None).cast("long")})
    for resolution in _RESOLUTIONS:
        bucket = floor(log(value_col) * resolution)
        median_buckets_df = _find_median_buckets(candidates_df, keys, bucket)
        candidates_df = df.withColumn("_cell", bucket).join(
            broadcast(median_buckets_df), [*keys, "_cell"]
        )
    return (
        _find_median_buckets(candidates_df, keys, col(value_col))
        .groupBy(*keys)
        .agg(avg("_cell").alias(output_col))
    )


def _find_median_buckets(
    candidates_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Return the one or two buckets of each group that contain its middle ranks.

    ``_total`` is the row count of the whole group, and ``_below`` is the number of its rows in lower buckets.
    Candidate rows inherit both from their bucket in the previous, coarser pass.
    """
    counts_df = candidates_df.groupBy(*keys, bucket.alias("_cell")).agg(
        count("*").alias("_rows"),
        F.min("_below").alias("_below"),
        F.min("_total").alias("_total"),
    )
    bucket_size = col("_rows")
    rows_below = col("_below")
    total = col("_total")
    window = Window.partitionBy(*keys)
    ranked_df = counts_df.withColumns(
        {
            "_below": F.min(rows_below).over(window)
            + F.sum(bucket_size).over(window.orderBy("_cell"))
            - bucket_size,
            "_total": coalesce(total, F.sum(bucket_size).over(window)),
        }
    )
    return ranked_df.filter(
        (2 * rows_below <= total) & (2 * (rows_below + bucket_size) >= total)
    ).drop("_rows")
