"""Split a corpus into contiguous shards balanced by size in bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, octet_length

from crosstide.llm.prefix_sums import with_global_rank, with_exclusive_prefix_sum
from crosstide.llm.rows import pack_rows, row_key, unpack_rows
from crosstide.llm.text import null_to_empty


def stored_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for the trailing separator."""
    return octet_length(null_to_empty(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and consecutive zero-based ``slot`` within that shard.

    The cumulative size of the sorted rows is split into equal ranges, and each row is assigned to the range containing
    its midpoint. Each shard is therefore contiguous in the sort order, and its size differs from the mean by at most
    the largest row size. Offsets are prefix sums built from per-partition totals. Full rows are shuffled once; the
    prefix sums read only their sizes.

    ``size`` defaults to :func:`stored_size`; null values and values below 1 count as 1. ``order_by`` defaults to
    ascending ``doc_id``, nulls first, with ties broken by content. Pass a hash to randomize the order, or a text digest
    to make duplicate texts adjacent. Identical rows get consecutive positions. Some shards are empty if there are too
    few rows, empty input gives empty output, and the three output columns replace input columns of the same name.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = {
        f"order_{i}": key
        for i, key in enumerate(order_by or (col("doc_id"), row_key(docs)))
    }
    size = greatest(stored_size() if size is None else size, lit(1)).cast("long")
    ordered = with_global_rank(pack_rows(docs, size=size, **sort_keys), list(sort_keys))

    shard_ranges = broadcast(
        _compute_shard_ranges(ordered.select("part", "rank", "size"), num_shards)
    )
    sharded = ordered.join(shard_ranges, "part").filter(
        col("rank").between(col("first"), col("last"))
    )
    return unpack_rows(
        sharded.withColumn("slot", col("rank") - col("shard_start")),
        "size",
        "shard",
        "slot",
    )


def _compute_shard_ranges(sizes: DataFrame, num_shards: int) -> DataFrame:
    """Return the rank range of each shard within each partition.

    Shards and partitions are both contiguous, so there are fewer ranges than partitions plus shards.
    """
    total_size = sizes.agg(F.sum("size")).first()[0] or 1
    # Double the offsets to keep row midpoints integral, and use decimal because the product can overflow 64 bits.
    shard = expr(
        f"cast(2 * before + size as decimal(20, 0)) * {num_shards} div {2 * total_size}"
    ).cast("int")
    shard_ranges = (
        with_exclusive_prefix_sum(sizes, "size", "before")
        .groupBy("part", shard.alias("shard"))
        .agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    )
    return shard_ranges.withColumn(
        "shard_start", F.min("first").over(Window.partitionBy("shard"))
    )
