"""Select candidate suffixes to sort, sampling identical text windows consistently. Runs inside executor tasks.

A window is a substring of the threshold length starting at any byte. Its anchor is the position, among its first
``width``, of the 8-byte n-gram with the smallest hash: a minimizer, as in Schleimer, Wilkerson and Aiken, *Winnowing*,
2003. The anchor depends only on the window's own bytes, so identical windows have anchors at the same offset.
Consecutive windows usually share an anchor, and such a run is a block. The text between adjacent anchors is a phrase.

Input batches have a ``chunk`` ID and the chunk's bytes in ``text``. All output offsets are relative to the chunk.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crosstide.llm.batches import flatten_to_bytes, split_at_offsets

_GRAM_BYTES = 8
# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)

PROBE_SCHEMA = "chunk long, first int, count int, probe long"
PHRASE_SCHEMA = """
    chunk long, index int, reach int, phrase binary,
    blocks array<struct<first: int, count: int, lead: int, flanks: binary>>"""


class _AnchorBlocks(NamedTuple):
    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def probes(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return coarse blocks of ``count`` windows starting at ``first``, each with a hash of their shared half-window.

    Duplicate windows have the same ``probe`` hash, so a block with a unique probe contains no duplicate windows.
    Periodic text has an anchor in every period, producing a run of identical blocks. Only the first block in the run
    gets a probe. The full range is a guaranteed duplicate and is emitted as an extra row with a null probe.
    """
    data, offsets = flatten_to_bytes(batch["text"])
    width, text = window // 2, data.tobytes()
    is_start = coverage_mask(len(data), offsets[:-1], np.diff(offsets) - (window - 1))
    first, count, anchor = _group_by_anchor(_find_anchors(data, width), is_start)
    shared_len = window - width + 1
    probe = np.frombuffer(
        b"".join(
            [
                xxhash.xxh3_64_digest(text[pos : pos + shared_len])
                for pos in anchor.tolist()
            ]
        ),
        np.int64,
    )

    candidates = (
        np.flatnonzero(
            (np.diff(probe) == 0)
            & (np.diff(count) == 0)
            & (np.diff(first) == count[1:])
        )
        + 1
    )
    is_repeat = np.zeros(len(first) + 1, bool)
    for block, pos, period in zip(
        candidates, first[candidates].tolist(), count[candidates].tolist()
    ):
        is_repeat[block] = (
            text[pos : pos + period + window - 1]
            == text[pos - period : pos + window - 1]
        )
    run_starts = np.flatnonzero(~is_repeat[:-1] & is_repeat[1:])
    run_ends = np.flatnonzero(is_repeat[:-1] & ~is_repeat[1:])
    probed_blocks = np.flatnonzero(~is_repeat[:-1])

    first_block = np.r_[probed_blocks, run_starts]
    last_block = np.r_[probed_blocks, run_ends]
    row_idx = np.searchsorted(offsets, first[first_block], "right") - 1
    return pa.record_batch(
        {
            "chunk": batch["chunk"].take(row_idx),
            "first": np.int32(first[first_block] - offsets[row_idx]),
            "count": np.int32(
                first[last_block] + count[last_block] - first[first_block]
            ),
            "probe": pa.array(
                probe[first_block],
                mask=np.arange(len(first_block)) >= len(probed_blocks),
            ),
        }
    )


def phrases(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the phrases spanned by the candidate window ranges in ``suspects``, numbered by ``index``.

    All windows in a block contain its core: the ``reach`` complete phrases starting at its anchor, whose boundaries
    depend only on those windows. ``flanks`` holds the remaining bytes: the ``lead`` bytes before the core, followed by
    the bytes after it. Each block is attached to the phrase at its anchor. For a phrase with no blocks, ``reach``
    extends to the end of the cores that contain it.
    """
    data, offsets = flatten_to_bytes(batch["text"])
    width = window // 4
    candidates = batch["suspects"].flatten()
    row_idx = pc.list_parent_indices(batch["suspects"]).to_numpy()
    starts, counts = (candidates.field(name).to_numpy() for name in ("first", "count"))
    anchors = _find_anchors(data, width)
    blocks = _group_by_anchor(
        anchors, coverage_mask(len(data), offsets[row_idx] + starts, counts)
    )

    # The last anchor that can be computed without reading past the end of the block's earliest possible window.
    core_end = anchors[blocks.anchor - (width - 1) + window - (width - 1 + _GRAM_BYTES)]
    boundaries = anchors[np.diff(anchors, prepend=-1) > 0]
    anchor_idx = np.searchsorted(boundaries, blocks.anchor)
    core_end_idx = np.zeros(len(boundaries), np.int64)
    core_end_idx[anchor_idx] = np.searchsorted(boundaries, core_end)
    reach = np.maximum.accumulate(core_end_idx) - np.arange(len(boundaries))
    phrase_idx = np.flatnonzero(reach > 0)

    text = data.tobytes()
    block_ends = blocks.first + blocks.count + (window - 1)
    flank_bounds = zip(
        blocks.first.tolist(),
        blocks.anchor.tolist(),
        core_end.tolist(),
        block_ends.tolist(),
    )
    block_batch = pa.record_batch(
        {
            "first": np.int32(
                blocks.first
                - offsets[np.searchsorted(offsets, blocks.first, "right") - 1]
            ),
            "count": np.int32(blocks.count),
            "lead": np.int32(blocks.anchor - blocks.first),
            "flanks": pa.array(
                [text[a:b] + text[c:d] for a, b, c, d in flank_bounds], pa.binary()
            ),
        }
    )
    list_offsets = np.int32(
        np.append(np.searchsorted(anchor_idx, phrase_idx), len(anchor_idx))
    )
    row_idx = np.searchsorted(offsets, boundaries[phrase_idx], "right") - 1
    return pa.record_batch(
        {
            "chunk": batch["chunk"].take(row_idx),
            # Number from the chunk's first block, since earlier boundaries can depend on the batch's previous chunk.
            "index": np.int32(
                np.arange(len(phrase_idx)) - np.searchsorted(row_idx, row_idx)
            ),
            "reach": np.int32(reach[phrase_idx]),
            "phrase": split_at_offsets(data, boundaries[: phrase_idx[-1] + 2])
            .take(phrase_idx)
            .cast(pa.binary()),
            "blocks": pa.ListArray.from_arrays(
                list_offsets, block_batch.to_struct_array()
            ),
        }
    )


def coverage_mask(
    size: int, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, starts + lengths, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _find_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost minimizer among the ``width`` positions starting at each byte, in non-decreasing order."""
    padded = np.concatenate([data, np.zeros(width + _GRAM_BYTES - 2, np.uint8)])
    ngrams = np.ndarray(len(data) + width - 1, "<u8", padded, strides=1)
    min_keys = ngrams * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    return (min_keys & _POSITION_MASK).view(np.int64)


def _group_by_anchor(anchors: np.ndarray, is_start: np.ndarray) -> _AnchorBlocks:
    """Group the window starts marked in ``is_start`` into consecutive runs that share an anchor."""
    continues_run = np.zeros(len(is_start) + 1, bool)
    continues_run[1:-1] = is_start[:-1] & is_start[1:] & (anchors[:-1] == anchors[1:])
    first = np.flatnonzero(is_start & ~continues_run[:-1])
    last = np.flatnonzero(is_start & ~continues_run[1:])
    return _AnchorBlocks(first, last - first + 1, anchors[first])
