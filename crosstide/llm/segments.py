"""Find maximal-scoring segments in a sequence of log-odds scores and compute their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Segment(NamedTuple):
    """The range ``[start, end)``, with the cumulative score before it (``low``) and after it (``high``)."""

    start: int
    end: int
    low: int
    high: int


def find_maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Return all maximal-scoring segments of a sequence, in order, given its positive-scoring items.

    Implements Ruzzo and Tompa, *A Linear Time Algorithm for Finding All Maximal Scoring Subsequences*, 1999. Each
    segment links to the nearest preceding segment with a smaller ``low``, so searches never rescan a skipped segment.
    """
    segments: list[Segment] = []
    prev_lower: list[int] = []
    for segment in positive_segments:
        index = len(segments) - 1
        while True:
            while index >= 0 and segments[index].low >= segment.low:
                index = prev_lower[index]
            if index < 0 or segments[index].high >= segment.high:
                break
            segment = Segment(
                segments[index].start, segment.end, segments[index].low, segment.high
            )
            merge_start, index = index, prev_lower[index]
            del segments[merge_start:], prev_lower[merge_start:]
        segments.append(segment)
        prev_lower.append(index)
    return segments


def surprise(normalized_scores: Sequence[float]) -> float:
    """Return the negative log p-value of the segment scores under the null model, or 0 if there are no segments.

    A segment's normalized score is its raw score minus ``log(K * text_length)``, so ``exp(-normalized_score)`` such
    segments are expected by chance. The top score follows a Gumbel distribution. The top several are combined with
    the sum statistic of Karlin and Altschul, *Applications and Statistics for Multiple High-Scoring Segments in
    Molecular Sequences*, 1993, doubling the p-value for each additional segment as a multiple-testing correction.
    """
    if not normalized_scores:
        return 0.0
    total, *remaining_scores = sorted(normalized_scores, reverse=True)
    # Use the exponential approximation in the far tail, where the exact form would underflow.
    max_surprise = total if total > 30 else -math.log(-math.expm1(-math.exp(-total)))
    for count, score in enumerate(remaining_scores, start=2):
        if score <= 1:
            break
        total += score
        max_surprise = max(
            max_surprise,
            total
            - (count - 1) * math.log(2 * total)
            + math.lgamma(count + 1)
            + math.lgamma(count),
        )
    return max_surprise
