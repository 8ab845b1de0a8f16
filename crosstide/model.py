"""Domain model shared by all jobs: series specs, span pairs and crossover categories."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = (*PRICE_COLUMNS, "volume")
QUOTE_NUMERIC_COLUMNS = (*PRICE_COLUMNS, "adj_close", "volume")

# Lookback in days for the published tables, and the default lookback for a fetch. A year counts as 365 days.
LOOKBACK_DAYS = 3650
DEFAULT_FETCH_DAYS = 1095
DEFAULT_TIMEFRAME = "1d"


@dataclass(frozen=True)
class SeriesSpec:
    """Describes how a table's rows are partitioned and ordered into time series.

    Attributes:
        keys: the columns that identify a series.
        order: the sort columns within a series, time column first. Keys and order together must be unique.
        calendar_bound: true when a series has at most one row per hour, so its length is bounded regardless of
            table size. Only these series are processed in a single task without a size check.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    calendar_bound: bool = False

    @property
    def time(self) -> str:
        return self.order[0]

    @property
    def row_key(self) -> tuple[str, ...]:
        return (*self.keys, *self.order)


DAILY = SeriesSpec(("symbol",), ("date",), calendar_bound=True)
HOURLY = SeriesSpec(("symbol",), ("ts",), calendar_bound=True)
EXCHANGE = SeriesSpec(("exchange_id", "symbol", "timeframe"), ("ts",))
TRADES = SeriesSpec(("symbol",), ("ts", "seq"))


@dataclass(frozen=True, order=True)
class SpanPair:
    """The spans of a fast and a slow moving average whose crossovers generate signals."""

    fast: int
    slow: int

    def __post_init__(self) -> None:
        if not 1 <= self.fast < self.slow:
            raise ValueError(
                f"a pair needs 1 <= fast < slow, got {self.fast} and {self.slow}"
            )

    @property
    def label(self) -> str:
        return f"{self.fast}/{self.slow}"

    @property
    def suffix(self) -> str:
        return f"{self.fast}_{self.slow}"


@dataclass(frozen=True)
class Category:
    """A crossover type: a pair's fast moving average crossing above or below its slow one."""

    code: int
    name: str
    label: str
    pair: SpanPair
    upward: bool


def build_categories(spans: Iterable[int]) -> tuple[Category, ...]:
    """Build the four crossover categories for three ascending spans, with their published codes and labels."""
    fast, middle, slow = spans
    short = SpanPair(fast, middle)
    long = SpanPair(middle, slow)
    specs = [
        ("bullish", short, True),
        ("bearish", short, False),
        ("golden", long, True),
        ("death", long, False),
    ]
    return tuple(
        Category(code, name, f"{name.upper()} CROSS ({pair.label})", pair, upward)
        for code, (name, pair, upward) in enumerate(specs, start=1)
    )


DEFAULT_SPANS = (20, 50, 200)
CATEGORIES = build_categories(DEFAULT_SPANS)
BULLISH, BEARISH, GOLDEN, DEATH = CATEGORIES
SHORT_TERM, LONG_TERM = BULLISH.pair, GOLDEN.pair
OPPOSITE_CATEGORIES = ((BULLISH, BEARISH), (GOLDEN, DEATH))


def all_pairs(spans: Iterable[int]) -> tuple[SpanPair, ...]:
    """Return every (fast, slow) combination of the given spans."""
    return tuple(
        SpanPair(fast, slow) for fast, slow in combinations(sorted(set(spans)), 2)
    )


def distinct_spans(pairs: Iterable[SpanPair]) -> tuple[int, ...]:
    """Return the distinct spans used by the pairs, in ascending order."""
    return tuple(sorted({span for pair in pairs for span in (pair.fast, pair.slow)}))
