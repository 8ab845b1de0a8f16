"""Rank suffixes by distributed prefix doubling, discarding suffixes once they are known to be unique.

See Manber and Myers, *Suffix Arrays*, 1993, and Dementiev et al., *Better External Memory Suffix Array Construction*,
2008. Symbols are multi-byte phrases, so a few doubling rounds cover hundreds of bytes of each suffix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from crosstide.operators.selection import union_all
from crosstide.scratch import checkpoint, materialize

_SUFFIX_COLUMNS = ("chunk", "index", "reach")


def find_tied_suffixes(symbols: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Return ``chunk``, ``index``, ``reach`` and ``rank`` for suffixes whose first ``reach`` symbols may not be unique.

    ``symbols`` has a ``phrase`` at each ``index`` of a ``chunk``, and ``reach``, the number of symbols to compare for
    that suffix, which may decrease by at most one between consecutive indices. Suffixes with the same reach are equal
    if and only if their ranks are, and ranks give their sort order. Omitted suffixes are unique. The ranks from each
    round are materialized under ``scratch_dir``.
    """
    ranks = _rerank(symbols, ["phrase"], scratch_dir)
    depth = 1
    resolved = []
    while True:
        resolved.append(ranks.filter(col("reach") <= depth))
        unresolved = ranks.filter(col("reach") > depth)
        if unresolved.isEmpty():
            return union_all(resolved)
        # Shorten a suffix's final step so that its two halves overlap instead of extending beyond its reach.
        step = least(lit(depth), col("reach") - depth)
        heads = unresolved.withColumns(
            {"step": step, "ahead": col("index") + step}
        ).withColumnRenamed("rank", "head")
        tails = ranks.select(
            "chunk", col("index").alias("ahead"), col("rank").alias("tail")
        )
        ranks = _rerank(
            heads.join(tails, ["chunk", "ahead"]), ["head", "tail", "step"], scratch_dir
        )
        depth = 2 * depth


def _rerank(
    suffixes: DataFrame, keys: Sequence[str], scratch_dir: str | None
) -> DataFrame:
    """Sort by ``keys``, rank each run of equal keys by the position of its first row, and drop single-row runs.

    A hot key can span several partitions, so each partition's first and last rows are always kept, along with their
    keys. These boundary rows are broadcast to give a run the same rank in every partition.
    """
    ordered = (
        suffixes.select(*_SUFFIX_COLUMNS, *keys)
        .repartitionByRange(*keys, "chunk")
        .sortWithinPartitions(*keys)
    )
    indexed = ordered.select(
        *_SUFFIX_COLUMNS,
        monotonically_increasing_id().alias("rank"),
        struct(*keys).alias("key"),
    )
    runs = materialize(
        indexed.mapInArrow(_rank_runs, indexed.schema.toNullable()), scratch_dir
    )
    global_rank = F.min("rank").over(Window.partitionBy("key"))
    boundary_ranks = checkpoint(
        runs.filter(isnotnull("key"))
        .repartition(1)
        .select("rank", global_rank.alias("whole"))
        .distinct()
    )
    return runs.join(broadcast(boundary_ranks), "rank", "left").select(
        *_SUFFIX_COLUMNS, coalesce("whole", "rank").alias("rank")
    )


def _rank_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank the runs of one sorted partition for :func:`_rerank`.

    The last row of each batch is buffered so that it can be compared with the first row of the next.
    """
    pending = []
    pending_is_tied = False
    at_start = True
    for batch in batches:
        rows = pa.concat_batches(
            [*pending, pa.record_batch(batch.columns, batch.column_names)]
        )
        equals_next = np.logical_and.reduce(
            [
                pc.equal(key[1:], key[:-1]).to_numpy(False)
                for key in rows["key"].flatten()
            ]
        )
        rank = np.maximum.accumulate(
            np.where(np.r_[False, equals_next], 0, rows["rank"].to_numpy())
        )
        rows = rows.set_column(len(_SUFFIX_COLUMNS), "rank", pa.array(rank))
        equals_previous = np.r_[pending_is_tied, equals_next]
        keep_mask = equals_previous[:-1] | equals_next
        if at_start and len(keep_mask):
            yield rows[:1]
            keep_mask[0] = at_start = False
        tied = rows[:-1].drop_columns("key").filter(keep_mask)
        yield tied.append_column("key", pa.nulls(len(tied), rows["key"].type))
        pending = [rows[-1:]]
        pending_is_tied = equals_previous[-1]
    yield from pending
