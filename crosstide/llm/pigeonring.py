"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

The bits are split into a ring of segments. If two fingerprints differ in at most ``d`` bits, there is a starting
segment from which every chain of ``n`` consecutive segments differs by at most its budget, ``n * d / segments``. See
Qin and Xiao, *Pigeonring: A Principle for Faster Thresholded Similarity Search*, 2018.

These budgets force most segments of a short chain to match exactly, in one of a few patterns, which serve as blocking
keys. Candidate pairs that share a key are filtered on progressively longer chains, and only those that stay within
every budget get the full Hamming distance check.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from crosstide.operators.joins import join_lookup
from crosstide.scratch import checkpoint

_FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class PigeonringConfig:
    """Settings for linking fingerprints within Hamming distance ``max_distance``. Other fields only affect performance.

    A longer ``keyed_chain`` gives more keys per fingerprint and smaller buckets. The default gives 24 keys of 32 bits,
    which suits tens of billions of fingerprints. Buckets larger than ``block_rows`` are split across tasks.
    """

    max_distance: int = 3
    segments: int = 8
    keyed_chain: int = 5
    block_rows: int = 512

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < self.segments <= _FINGERPRINT_BITS
            and 1 <= self.keyed_chain <= self.segments
        ):
            raise ValueError(
                "a ring needs more segments than the distance, and at least as many as the keyed chain"
            )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def mask(
        self,
        start: int,
        offsets: Iterable[int],
        bits: Sequence[int] = range(_FINGERPRINT_BITS),
    ) -> int:
        """Return the bitmask of the segments at ``offsets`` from ``start``, in a ring made of ``bits``."""
        selected_segments = {(start + offset) % self.segments for offset in offsets}
        return sum(
            1 << bit
            for i, bit in enumerate(bits)
            if i * self.segments // len(bits) in selected_segments
        )

    def keys(
        self, bits: Sequence[int] = range(_FINGERPRINT_BITS)
    ) -> list[tuple[int, int]]:
        """Return a ``(start, mask)`` blocking key for each start and each pattern of equal segments the budgets allow."""
        offsets = range(self.keyed_chain)
        patterns = [
            set(offsets) - set(differing)
            for differing in combinations(offsets, self.budget(self.keyed_chain))
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(differing, start=1)
            )
        ]
        return [
            (start, self.mask(start, pattern, bits))
            for start in range(self.segments)
            for pattern in patterns
        ]

    def finer_masks(self, mask: int) -> list[int]:
        """Refine ``mask`` by applying the pigeonring principle to the remaining bits.

        Linked fingerprints that agree on ``mask`` also agree on at least one of the returned masks.
        """
        return sorted(
            {
                mask | extra_mask
                for _, extra_mask in self.keys(
                    [bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1]
                )
            }
        )


def link_fingerprints(
    fingerprints: DataFrame, config: PigeonringConfig = PigeonringConfig()
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` that preserve the connected components of distinct fingerprints.

    Pairs are compared within tasks, which emit only a spanning forest, so the output size stays linear in the input.
    """

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last tile of a batch may continue in the next batch, so its rows are carried over.
        rows = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack([rows, [column.to_numpy() for column in batch.columns]])
            yield pa.record_batch(
                _find_local_components(*rows, config), ["node", "root"]
            )
            rows = rows[:, rows[0] == rows[0, -1:]]

    tiles = (
        _assign_tiles(fingerprints, config)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(link_partition, "node long, root long").distinct()


def _assign_tiles(fingerprints: DataFrame, config: PigeonringConfig) -> DataFrame:
    """Assign fingerprints to bounded-size tiles so that any two that share a blocking key also share a ``tile``.

    Most buckets form a single small tile. Larger buckets are hashed into blocks, with one tile per pair of blocks. If
    that would replicate rows more than finer keys would, the bucket is split on those keys first. By default they
    leave 16 bits unmasked, which bounds the comparisons per fingerprint regardless of bucket skew.
    """
    keys = config.keys()
    key_structs = [
        struct(
            lit(i).alias("key"),
            lit(start).alias("start"),
            lit(_to_signed_int64(mask)).cast("long").alias("mask"),
        )
        for i, (start, mask) in enumerate(keys)
    ]
    coarse_buckets = checkpoint(
        _filter_shared_buckets(
            fingerprints.select("fingerprint", inline(array(*key_structs)))
        )
    )

    finer_masks_json = json.dumps(
        [list(map(_to_signed_int64, config.finer_masks(mask))) for _, mask in keys]
    )
    finer_mask = explode(
        from_json(lit(finer_masks_json), "array<array<bigint>>")[col("key")]
    )
    is_oversized = col("count") > len(keys) * config.block_rows
    fine_buckets = _filter_shared_buckets(
        coarse_buckets.filter(is_oversized).select(
            "fingerprint", "key", "start", finer_mask.alias("mask")
        )
    )
    buckets = coarse_buckets.filter(~is_oversized).unionByName(fine_buckets)

    num_blocks = ceil(col("count") / config.block_rows)
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    block_pairs = buckets.withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
    tile = xxhash64("bucket", least(block_id, "other"), greatest(block_id, "other"))
    return block_pairs.filter((num_blocks == 1) | (col("other") != block_id)).select(
        tile.alias("tile"), "start", "fingerprint"
    )


def _filter_shared_buckets(keyed: DataFrame) -> DataFrame:
    """Bucket rows by key and masked fingerprint, adding ``bucket`` and its ``count``, and drop singleton buckets."""
    bucketed = keyed.withColumn(
        "bucket", xxhash64("key", "mask", col("fingerprint").bitwiseAND(col("mask")))
    )
    return join_lookup(
        bucketed,
        bucketed.groupBy("bucket").count().filter(col("count") > 1),
        ["bucket"],
        "inner",
    )


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)


def _find_local_components(
    tile: np.ndarray,
    start: np.ndarray,
    fingerprint: np.ndarray,
    config: PigeonringConfig,
) -> list[np.ndarray]:
    """Compare rows within each tile and map each non-root fingerprint to the minimum of its connected component.

    The rows of a tile must be contiguous.
    """
    lengths = range(config.keyed_chain, config.segments)
    chain_masks = {
        n: np.array(
            [config.mask(first, range(n)) for first in range(config.segments)],
            np.uint64,
        )
        for n in lengths
    }
    nodes, node_ids = np.unique(fingerprint, return_inverse=True)
    roots = np.arange(len(nodes))

    indices = np.flatnonzero(tile[:-1] == tile[1:])
    offset = 1
    while len(indices):
        candidates = indices
        diff_bits = (fingerprint[indices] ^ fingerprint[indices + offset]).view(
            np.uint64
        )
        for length, masks in chain_masks.items():
            within_budget = np.bitwise_count(
                diff_bits & masks[start[candidates]]
            ) <= config.budget(length)
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        candidates = candidates[np.bitwise_count(diff_bits) <= config.max_distance]
        roots = _union_pairs(roots, node_ids[candidates], node_ids[candidates + offset])
        offset += 1
        indices = indices[indices + offset < len(tile)]
        indices = indices[tile[indices] == tile[indices + offset]]

    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the pairs ``(a, b)`` into the union-find array ``roots`` and return each node's component minimum."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
