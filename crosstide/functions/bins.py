"""Histogram bins for day counts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, when


@dataclass(frozen=True)
class Bins:
    """Left-closed bins defined by their lower bounds in days. The last bin has no upper bound."""

    starts: tuple[int, ...]

    def __post_init__(self) -> None:
        if self.starts[:1] != (0,) or any(
            start >= end for start, end in pairwise(self.starts)
        ):
            raise ValueError(f"bins must start at 0 and ascend, got {self.starts}")

    @property
    def count(self) -> int:
        return len(self.starts)

    def index(self, days: Column) -> Column:
        """Return the zero-based bin index for a day count, or null if the count is null or negative."""
        bin_index = sum(
            ((days >= start).cast("int") for start in self.starts[1:]), lit(0)
        )
        return when(days >= 0, bin_index)

    def label(self, index: Column) -> Column:
        """Return the label for a bin index, such as ``50-99`` or ``1000+``."""
        bounded_labels = [f"{start}-{end - 1}" for start, end in pairwise(self.starts)]
        return get(lit([*bounded_labels, f"{self.starts[-1]}+"]), index)


DEFAULT_BINS = Bins(tuple(range(0, 1001, 50)))
