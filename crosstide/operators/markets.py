"""Reference data lookups for markets and instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

MARKET_KEY = ("exchange_id", "symbol")
UNKNOWN_ASSET_CLASS = "unknown"


def deduplicate_markets(markets: DataFrame) -> DataFrame:
    """Return one ``ticker`` and ``quote_asset`` per exchange and symbol, from the row with the lowest ``market_id``."""
    return markets.groupBy(*MARKET_KEY).agg(
        *(min_by(name, "market_id").alias(name) for name in ("ticker", "quote_asset"))
    )


def with_asset_class(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add each symbol's ``asset_class``, defaulting to ``unknown`` if ``instruments`` has none."""
    asset_classes_df = instruments.select("symbol", "asset_class")
    return df.join(asset_classes_df, "symbol", "left").fillna(
        {"asset_class": UNKNOWN_ASSET_CLASS}
    )
