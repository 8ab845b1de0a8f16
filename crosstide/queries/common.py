"""Shared helpers for the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from crosstide.model import DAILY
from crosstide.operators.crossovers import flag_crossovers
from crosstide.operators.intervals import to_intervals
from crosstide.plans.daily_signals import daily_events, get_recent_bars
from crosstide.scratch import new_scratch_path
from crosstide.sinks.datasets import Dataset
from crosstide.sources.tables import read_table

# Default reporting date for queries. Jobs never read the system clock.
AS_OF = date(2025, 7, 1)


def load_feed_bars(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Load the latest version of each daily feed bar in the ten years before ``as_of``."""
    return get_recent_bars(read_table(spark, folder, "daily_quotes"), as_of)


def load_feed_flags(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Load the complete daily feed bars with their EMAs, spreads and crossover flags."""
    return flag_crossovers(load_feed_bars(spark, folder, as_of), DAILY)


def load_feed_events(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Load the crossover events of the daily feed."""
    return daily_events(read_table(spark, folder, "daily_quotes"), as_of)


def load_feed_intervals(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    """Load the intervals between the daily feed's crossover events."""
    return to_intervals(load_feed_events(spark, folder, as_of), DAILY)


def create_scratch_dataset(spark: SparkSession) -> Dataset:
    """Create a dataset in the shared scratch directory for a query whose job writes tables."""
    return Dataset(new_scratch_path(spark, "tables"))


def create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame of job status rows from literals, so displaying it needs no Spark task."""
    rows_array = array(*(struct(*map(lit, row)) for row in rows)).cast(
        ArrayType(StructType.fromDDL(schema))
    )
    return spark.range(1, numPartitions=1).select(inline(rows_array))
