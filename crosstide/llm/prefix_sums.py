"""Global ranks, prefix sums and lag/lead values, computed without moving the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from crosstide.scratch import materialize

# Number of low bits in which monotonically_increasing_id stores the row number within a partition.
_ROW_ID_BITS = 33
_NEIGHBOR_BLOCK_ROWS = 128


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``rank``, the consecutive zero-based position by ``order_by``, and ``part``, the range partition id.

    Ties are broken by input partition, so frequent values do not add skew. The sorted rows are materialized to the
    shared scratch directory, which keeps ranks stable across downstream steps and retries.
    """
    ordered = df.withColumn("part", spark_partition_id()).orderBy(*order_by, "part")
    local_rank = monotonically_increasing_id() % (1 << _ROW_ID_BITS)
    locally_ranked = materialize(
        ordered.withColumns({"part": spark_partition_id(), "rank": local_rank})
    )
    ranked = _with_partition_carry(locally_ranked, lit(1), ())
    return ranked.withColumn("rank", col("rank") + col("_carry")).drop("_carry")


def with_exclusive_prefix_sum(
    ordered: DataFrame, value_col: str, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over all preceding rows by ``part`` and ``rank``.

    It is computed as the total of earlier partitions plus a running sum within the current one. The sum resets for
    each group of ``group_cols``, which must be the leading sort columns.
    """
    running_window = (
        Window.partitionBy("part", *group_cols)
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_carry") + F.sum(value_col).over(running_window) - col(value_col)
    return (
        _with_partition_carry(ordered, col(value_col), group_cols)
        .withColumn(output_col, prefix_sum)
        .drop("_carry")
    )


def with_neighbors(ranked: DataFrame, value: Column) -> DataFrame:
    """Add ``value`` as ``own``, and its lag and lead by ``rank`` as ``previous`` and ``next`` (null at the ends).

    Rows are partitioned into small blocks of ranks, and boundary rows are replicated to the adjacent block.
    """
    block_ids = array_distinct(
        array(*(_rank_block_id(col("rank") + offset) for offset in (-1, 0, 1)))
    )
    blocks = ranked.withColumn("_block", explode(block_ids)).repartition("_block")
    with_value = blocks.sortWithinPartitions("_block", "rank").withColumn("own", value)
    block_window = Window.partitionBy("_block").orderBy("rank")
    with_lag_lead = with_value.withColumns(
        {
            "previous": lag("own").over(block_window),
            "next": lead("own").over(block_window),
        }
    )
    return with_lag_lead.filter(col("_block") == _rank_block_id(col("rank"))).drop(
        "_block"
    )


def _rank_block_id(rank: Column) -> Column:
    return floor(rank / _NEIGHBOR_BLOCK_ROWS)


def _with_partition_carry(
    ordered: DataFrame, value: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``_carry``, the sum of ``value`` for the row's group across all earlier partitions.

    Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    """
    join_key = struct("part", *group_cols)
    totals = ordered.groupBy("part", *group_cols).agg(F.sum(value).alias("_total"))
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = totals.select(
        join_key.alias("_cell"), F.sum("_total").over(preceding_window).alias("_carry")
    ).dropna()
    return (
        ordered.join(broadcast(carries), join_key == col("_cell"), "left")
        .drop("_cell")
        .fillna({"_carry": 0})
    )
