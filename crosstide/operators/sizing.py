"""Estimate series sizes cheaply to detect skew and choose an execution strategy. The choice never affects results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, xxhash64

from crosstide.model import SeriesSpec
from crosstide.session import get_shuffle_partitions

# Below this size, processing a series in a single task is faster than splitting it.
MIN_LONG_ROWS = 100_000
_ROWS_PER_SAMPLE = 512


def build_long_series_predicate(
    df: DataFrame, series: SeriesSpec, row_counts: DataFrame | None = None
) -> Column | None:
    """Return a predicate matching the rows of series too long for a single task, or None if there are none.

    A long series has more rows than the average partition, so there are fewer of them than partitions. ``row_counts``
    holds the series keys and a ``count`` that sums to each series' approximate size; if omitted, ``df`` is sampled.
    """
    if series.calendar_bound:
        return None
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*series.keys)
    counts = (_sample_rows(df, series) if row_counts is None else row_counts).select(
        key_hash.alias("key_hash"), "count"
    )
    totals = counts.rollup("key_hash").agg(F.sum("count").alias("total"))
    top_totals = dict(totals.orderBy(desc("total")).take(num_partitions + 1))
    threshold = max(MIN_LONG_ROWS, (top_totals.pop(None, None) or 0) / num_partitions)
    skewed_hashes = [
        hash_value
        for hash_value, total in top_totals.items()
        if (total or 0) > threshold
    ]
    return key_hash.isin(skewed_hashes) if skewed_hashes else None


def _sample_rows(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Sample about one in ``_ROWS_PER_SAMPLE`` rows by a hash of their time, with the sampling weight in ``count``.

    Spark pushes the filter below upstream aggregates and joins, so this costs one scan and almost no shuffle.
    """
    sampled = df.filter(xxhash64(*series.order) < -(2**63) + 2**64 // _ROWS_PER_SAMPLE)
    return sampled.select(*series.keys, lit(_ROWS_PER_SAMPLE).alias("count"))
