"""Trade job: aggregate individual trades into hourly candles and detect their crossovers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crosstide.model import HOURLY
from crosstide.operators.candles import mark_complete
from crosstide.operators.crossovers import detect_crossovers
from crosstide.operators.resampling import deduplicate_trades, to_candles
from crosstide.sinks.datasets import Dataset


def publish_trade_signals(ticks: DataFrame, target: Dataset) -> DataFrame:
    """Overwrite ``hourly_candles``, then rebuild ``hourly_crossovers`` from the written table. Returns the latter."""
    candles = target.write(
        "hourly_candles", to_candles(deduplicate_trades(ticks), "1h")
    )
    return target.write(
        "hourly_crossovers",
        detect_crossovers(mark_complete(candles, ["close"]), HOURLY),
    )
