"""Exponential moving averages (EMAs) over any number of series of any length.

An EMA depends on its own previous value, which window functions cannot read. Instead, Spark sorts the bars and each
task streams its Arrow batches through the recurrence, holding one batch in memory at a time. Bars are partitioned in
one of two ways.

*Unsplit series.* A single shuffle sends each series to one task. This applies to all calendar-bound series, and to
any other series whose measured length does not greatly exceed a task's share of the rows.

*Split series.* The remaining long series are range-partitioned into evenly sized slices, regardless of time skew,
and checkpointed. All slices are scanned in parallel from an estimated initial state. Each slice's final state
becomes the next slice's estimate, and slices whose estimate changed are rescanned until none changes. The influence
of the initial state decays, so this usually converges in two passes. The result is bitwise identical to an unsplit
scan.

Set ``spark.crosstide.splitSeries`` to ``always`` or ``never`` to force one strategy and skip measuring the series.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from crosstide.functions.numbers import finite_or_null
from crosstide.model import DEFAULT_SPANS, SeriesSpec
from crosstide.operators.recurrence import (
    EmaState,
    BlockRun,
    advance_emas,
    create_initial_state,
)
from crosstide.operators.sizing import build_long_series_predicate
from crosstide.scratch import checkpoint

SPLIT_SERIES_CONF = "spark.crosstide.splitSeries"
_SERIES, _SLICE = "_series", "_slice"

_BoundaryState = tuple[tuple | None, EmaState | None]


def ema_column_names(spans: Sequence[int] = DEFAULT_SPANS) -> list[str]:
    """Return the EMA column name for each span."""
    return [f"ema_{span}" for span in spans]


def state_column_names(spans: Sequence[int] = DEFAULT_SPANS) -> list[str]:
    """Return the names of the columns that :func:`track_emas` adds, which also make up its saved state."""
    return [
        *ema_column_names(spans),
        *(f"previous_{name}" for name in ema_column_names(spans)),
        "missing_run",
    ]


def with_emas(
    bars: DataFrame,
    series: SeriesSpec,
    spans: Sequence[int] = DEFAULT_SPANS,
    price: str = "close",
    lengths: DataFrame | None = None,
) -> DataFrame:
    """Add ``ema_<span>`` for every span, in one pass.

    An EMA advances one step per bar, regardless of the time between bars. It is null before the series' first price
    and is seeded with that price; no warm-up bars are trimmed. A null, NaN or infinite price carries the EMA forward
    and reduces its weight against the next price. The price column is returned as a double, null where missing.

    Unless the series are calendar-bound, this call triggers a small job to measure their lengths, and checkpoints the
    bars if any series is long. If ``bars`` is expensive to compute, pass ``lengths``: the keys of each series with an
    approximate ``count`` of its bars.
    """
    return _scan_series(
        bars, series, _EmaScanner(series.keys, tuple(spans), price), lengths
    )


def track_emas(
    bars: DataFrame,
    series: SeriesSpec,
    spans: Sequence[int] = DEFAULT_SPANS,
    price: str = "close",
    state: DataFrame | None = None,
) -> DataFrame:
    """Add the EMAs and the state columns needed to detect crossovers or resume incrementally.

    ``previous_ema_<span>`` is the EMA on the series' previous complete bar, so crossover detection needs no second
    shuffle. ``missing_run`` counts the consecutive missing prices since the last valid price.

    Args:
        bars: must have a boolean ``complete`` column. Incomplete bars contribute to the EMAs but never count as the
            previous bar.
        state: the saved state to resume from, which must precede all of ``bars``: one row per series with its keys,
            its last position and :func:`next_state_columns`. These rows are included in the output, with ``complete``
            null and any extra columns preserved, so the last row of every series gives its new state.
    """
    if state is not None:
        bars = bars.unionByName(state, allowMissingColumns=True)
    return _scan_series(
        bars,
        series,
        _EmaScanner(
            series.keys, tuple(spans), price, tracked=True, resumed=state is not None
        ),
    )


def next_state_columns(spans: Sequence[int] = DEFAULT_SPANS) -> dict[str, Column]:
    """Return the state expressions, keyed by column name, needed to resume from a :func:`track_emas` output row."""
    previous_exprs = {
        f"previous_{name}": f"if(complete, {name}, previous_{name})"
        for name in ema_column_names(spans)
    }
    return {
        name: expr(previous_exprs.get(name, name)) for name in state_column_names(spans)
    }


def _scan_series(
    bars: DataFrame,
    series: SeriesSpec,
    scanner: _EmaScanner,
    lengths: DataFrame | None = None,
) -> DataFrame:
    split_mode = bars.sparkSession.conf.get(SPLIT_SERIES_CONF, "auto")
    if split_mode not in ("auto", "always", "never"):
        raise ValueError(
            f"{SPLIT_SERIES_CONF} must be auto, always or never, got {split_mode!r}"
        )
    bars = bars.withColumn(scanner.price, finite_or_null(scanner.price))
    if split_mode == "always":
        return _scan_split(bars, series, scanner)
    is_long = (
        build_long_series_predicate(bars, series, lengths)
        if split_mode == "auto"
        else None
    )
    if is_long is None:
        return _scan_unsplit(bars, series, scanner)
    bars = checkpoint(bars)
    return _scan_unsplit(bars.where(~is_long), series, scanner).unionByName(
        _scan_split(bars.where(is_long), series, scanner)
    )


def _scan_unsplit(
    bars: DataFrame, series: SeriesSpec, scanner: _EmaScanner
) -> DataFrame:
    # Repartition by a hash of the keys to force a shuffle. A shuffle on the keys themselves would be optimized away
    # after a join on those keys, and AQE could then split the join's partitions, spreading a series across tasks.
    shuffled_df = bars.withColumn(_SERIES, xxhash64(*series.keys)).repartition(_SERIES)
    return _run(
        shuffled_df.sortWithinPartitions(_SERIES, *series.row_key).drop(_SERIES),
        scanner,
        {},
    )


def _scan_split(bars: DataFrame, series: SeriesSpec, scanner: _EmaScanner) -> DataFrame:
    sorted_df = bars.repartitionByRange(*series.row_key).sortWithinPartitions(
        *series.row_key
    )
    sliced_df = checkpoint(sorted_df.withColumn(_SLICE, spark_partition_id()))
    return _run(sliced_df, scanner, _compute_boundary_states(sliced_df, scanner))


def _run(
    sorted_df: DataFrame, scanner: _EmaScanner, handovers: Mapping[int, _BoundaryState]
) -> DataFrame:
    passthrough_fields = [
        field
        for field in sorted_df.schema
        if field.name not in (*scanner.added, _SLICE)
    ]
    added_fields = [
        StructField(name, LongType() if name == "missing_run" else DoubleType())
        for name in scanner.added
    ]
    scan_partition = partial(
        scanner.run,
        kept=[field.name for field in passthrough_fields],
        handovers=handovers,
    )
    return sorted_df.mapInArrow(
        scan_partition, StructType([*passthrough_fields, *added_fields]).toNullable()
    )


def _compute_boundary_states(
    sliced_df: DataFrame, scanner: _EmaScanner
) -> dict[int, _BoundaryState]:
    """Map each slice to the key and EMA state of the last series in the preceding slice.

    Collects one row per slice to the driver. The first unconverged slice is always rescanned from its exact initial
    state, so at least one more slice converges on every pass.
    """
    boundary_states = {}
    summaries = {}
    input_df = sliced_df.select(_SLICE, *scanner.inputs)
    pending_df = input_df
    while True:
        rows = pending_df.mapInArrow(
            partial(scanner.tail, handovers=boundary_states), "slice int, tail binary"
        ).collect()
        summaries.update(
            (slice_id, pickle.loads(payload)) for slice_id, payload in rows
        )
        boundary_states = {}
        stale_slice_ids = []
        key = None
        state = None
        for slice_id, (last_key, block_run) in sorted(summaries.items()):
            boundary_states[slice_id] = (key, state)
            if last_key == key and not block_run.holds_for(state):
                stale_slice_ids.append(slice_id)
            key, state = last_key, (
                block_run.predict(state) if last_key == key else block_run.reached
            )
        if not stale_slice_ids:
            return boundary_states
        pending_df = input_df.where(col(_SLICE).isin(stale_slice_ids))


@dataclass(frozen=True)
class _EmaScanner:
    """Computes EMAs over one partition's Arrow batches, which must be sorted by series and time."""

    keys: tuple[str, ...]
    spans: tuple[int, ...]
    price: str
    tracked: bool = False
    resumed: bool = False

    def __post_init__(self) -> None:
        if (
            not self.spans
            or min(self.spans) < 1
            or len(set(self.spans)) < len(self.spans)
        ):
            raise ValueError(f"spans must be distinct and at least 1, got {self.spans}")

    @property
    def added(self) -> list[str]:
        return (
            state_column_names(self.spans)
            if self.tracked
            else ema_column_names(self.spans)
        )

    @property
    def inputs(self) -> list[str]:
        return [
            *self.keys,
            self.price,
            *(["complete"] if self.tracked else []),
            *(self.added if self.resumed else []),
        ]

    def run(
        self,
        batches: Iterator[pa.RecordBatch],
        kept: list[str],
        handovers: Mapping[int, _BoundaryState],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each batch's ``kept`` columns with the computed columns appended."""
        for batch, per_bar, _ in self._walk(batches, handovers):
            values = (
                [*per_bar.emas.T, *per_bar.previous.T, per_bar.missing_run]
                if self.tracked
                else per_bar.emas.T
            )
            added_arrays = [pa.array(value, from_pandas=True) for value in values]
            yield pa.record_batch(
                [*batch.select(kept).columns, *added_arrays], names=[*kept, *self.added]
            )

    def tail(
        self, batches: Iterator[pa.RecordBatch], handovers: Mapping[int, _BoundaryState]
    ) -> Iterator[pa.RecordBatch]:
        """Scan a slice from its boundary state and yield one summary row: its last series key and :class:`BlockRun`."""
        bar_count = 0
        for batch, _, end_state in self._walk(batches, handovers):
            bar_count += len(batch)
        if bar_count:
            slice_id = batch[_SLICE][:1]
            last_key = self._key(batch, -1)
            key, start_state = handovers.get(slice_id[0].as_py(), (None, None))
            block_run = BlockRun(
                bar_count,
                start_state if key == last_key else create_initial_state(1, self.spans),
                end_state,
            )
            yield pa.record_batch(
                {"slice": slice_id, "tail": [cloudpickle.dumps((last_key, block_run))]}
            )

    def _walk(
        self, batches: Iterator[pa.RecordBatch], handovers: Mapping[int, _BoundaryState]
    ) -> Iterator[tuple[pa.RecordBatch, EmaState, EmaState]]:
        """Yield each batch, its per-bar values, and its last series' final state, which carries into the next batch."""
        key = carried_state = None
        for batch in filter(len, batches):
            if key is None and handovers:
                key, carried_state = handovers[batch[_SLICE][0].as_py()]
            series_starts = self._starts(batch)
            initial_state = self._saved(batch, series_starts)
            if self._key(batch, 0) == key:
                for initial_array, carried_array in zip(initial_state, carried_state):
                    initial_array[0] = carried_array[0]
            per_bar, carried_state = advance_emas(
                *self._bars(batch), series_starts, initial_state, self.spans
            )
            key = self._key(batch, -1)
            yield batch, per_bar, carried_state

    def _key(self, batch: pa.RecordBatch, row_idx: int) -> tuple:
        return tuple(batch[name][row_idx].as_py() for name in self.keys)

    def _starts(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the index of the first row of each series. Key comparison is null-safe."""
        is_start = np.zeros(len(batch), dtype=bool)
        is_start[0] = True
        for name in self.keys:
            previous = batch[name][:-1]
            current = batch[name][1:]
            key_changed = pc.coalesce(
                pc.not_equal(previous, current),
                pc.xor(previous.is_null(), current.is_null()),
            )
            is_start[1:] |= _to_numpy(key_changed)
        return np.flatnonzero(is_start)

    def _bars(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        prices = _to_numpy(batch[self.price])
        has_price = ~np.isnan(prices)
        return prices, (
            has_price & _to_numpy(batch["complete"].fill_null(False))
            if self.tracked
            else has_price
        )

    def _saved(self, batch: pa.RecordBatch, series_starts: np.ndarray) -> EmaState:
        """Read the saved state from each series' first row. The state is empty if that row is a regular bar."""
        if not self.resumed:
            return create_initial_state(len(series_starts), self.spans)
        *ema_columns, missing_run = batch.select(self.added).take(series_starts).columns
        emas, previous = np.hsplit(
            np.column_stack([_to_numpy(column) for column in ema_columns]), 2
        )
        # The recurrence counts the state row itself as a missing price, so subtract one to compensate.
        return EmaState(emas, previous, _to_numpy(missing_run.fill_null(1)) - 1)


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
