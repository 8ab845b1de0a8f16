"""Replay a historical table through a streaming job to backfill the job's tables and state."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size, unix_micros

from crosstide.session import get_shuffle_partitions
from crosstide.sinks import files
from crosstide.sources.tables import read_table_stream

ARRIVAL_COLUMNS = {
    "daily_quotes": "fetched_at",
    "exchange_candles": "fetched_at",
    "candle_pages": "fetched_at",
    "ticks": "received_at",
}
_ROWS_PER_TASK = 500_000
_FILES_PER_TASK = 8


def replay(
    history_df: DataFrame, table_name: str, base_dir: str, deliveries: int | None = None
) -> Iterator[DataFrame]:
    """Split a historical table into deliveries and land them in arrival order under the new directory ``base_dir``.

    Yields a stream over the landing directory after each delivery; run the job on it before advancing the iterator.
    By default there are at least two deliveries, and enough to limit each batch to 500,000 rows per task.
    """
    spark = history_df.sparkSession
    arrival_us = unix_micros(ARRIVAL_COLUMNS[table_name])
    if deliveries is None:
        deliveries = max(
            2,
            math.ceil(
                history_df.count() / (_ROWS_PER_TASK * get_shuffle_partitions(spark))
            ),
        )
    quantiles = [delivery / deliveries for delivery in range(1, deliveries + 1)]
    upper_bounds = history_df.agg(
        percentile_approx(arrival_us, quantiles, max(100, 10 * deliveries))
    ).first()[0] or [0]
    delivery_index = size(
        F.filter(lit(sorted(set(upper_bounds))), lambda bound: bound < arrival_us)
    )

    staging_dir = f"{base_dir}/waiting"
    landing_dir = f"{base_dir}/landing"
    deliveries_df = history_df.withColumn("delivery", delivery_index)
    if deliveries > _FILES_PER_TASK:
        # Rebalance so that tasks don't each write a small file for every delivery.
        deliveries_df = deliveries_df.hint("rebalance", "delivery")
    deliveries_df.write.partitionBy("delivery").parquet(staging_dir)
    files.make_directory(spark, landing_dir)
    for delivery in files.list_partition_values(spark, staging_dir, "delivery"):
        files.move(
            spark,
            f"{staging_dir}/delivery={delivery}",
            f"{landing_dir}/delivery-{delivery}",
        )
        yield read_table_stream(spark, landing_dir, table_name)
