"""Streaming ingestion of raw candle pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crosstide.model import EXCHANGE
from crosstide.operators.candles import candle_partition_date
from crosstide.scratch import cached
from crosstide.sinks.runs import RunTable
from crosstide.sinks.stored import StoredTable
from crosstide.sources.pages import bad_pages, get_latest_page_candles, parse_pages
from crosstide.sources.tables import SCHEMAS
from crosstide.streaming.triggers import start_query

_CANDLE_SCHEMA = """
    exchange_id string, symbol string, timeframe string, ts timestamp, open double, high double, low double,
    close double, volume double, page_id bigint, fetched_at timestamp"""


class PageStream:
    """Streaming job that upserts bars into ``candles`` under ``path`` and quarantines invalid pages in ``bad_pages``.

    A stored bar is only replaced by one from a later fetch or page, so pages may land in any order and reprocessing
    a micro-batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType.fromDDL(_CANDLE_SCHEMA)
        self._checkpoint = f"{path}/checkpoints/pages"
        self._candles = StoredTable(
            spark,
            f"{path}/candles",
            schema,
            EXCHANGE.row_key,
            candle_partition_date("ts"),
            newest_by=["fetched_at", "page_id"],
        )
        self._bad_pages = RunTable(
            spark, f"{path}/bad_pages", f"{SCHEMAS['candle_pages']}, reason string"
        )

    def start(self, pages: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        """Start the query on a stream of raw pages."""
        return [
            start_query(
                pages.writeStream.foreachBatch(self._process), self._checkpoint, every
            )
        ]

    def candles(self) -> DataFrame:
        """Return the current candles, each with the ID and fetch time of its source page."""
        return self._candles.read()

    def bad_pages(self) -> DataFrame:
        """Return the pages quarantined so far."""
        return self._bad_pages.read()

    def compact(self) -> None:
        """Compact the files that micro-batches appended to the candles table. Call only while the job is stopped."""
        self._candles.compact()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_pages(batch_df)) as parsed_pages:
            self._bad_pages.write(batch_id, bad_pages(parsed_pages))
            self._candles.upsert(get_latest_page_candles(parsed_pages))
