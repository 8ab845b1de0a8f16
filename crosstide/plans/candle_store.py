"""Load, upsert, compact and validate the stored exchange candles."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from crosstide.functions.numbers import any_of
from crosstide.functions.times import from_epoch_ms
from crosstide.model import EXCHANGE, OHLCV
from crosstide.operators.candles import (
    LOADED_CANDLE_KEY,
    candle_partition_date,
    compact_candles,
)
from crosstide.operators.fetches import filter_new_candles
from crosstide.operators.joins import join_lookup
from crosstide.operators.quality import with_failure_reason
from crosstide.operators.selection import filter_by_values
from crosstide.operators.versions import get_latest_versions
from crosstide.plans.exchange_emas import quarantine_bad_pages
from crosstide.scratch import cached, checkpoint
from crosstide.session import run_concurrently
from crosstide.sinks.datasets import Dataset, Outcome, publish, raise_on_failure
from crosstide.sinks.runs import RunTable
from crosstide.sinks.stored import StoredTable
from crosstide.sources.pages import get_latest_page_candles, page_candles, parse_pages
from crosstide.sources.tables import SCHEMAS

_CURSOR_SCHEMA = "exchange_id string, symbol string, timeframe string, ts_ms bigint"


def get_loaded_candle_store(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of exchange candles as loaded, with ``ts_ms`` as the time column."""
    schema = StructType.fromDDL(SCHEMAS["exchange_candles"])
    return StoredTable(
        spark,
        path,
        schema,
        LOADED_CANDLE_KEY,
        candle_partition_date(from_epoch_ms("ts_ms")),
        ["fetched_at"],
    )


def compact(loaded_candles: DataFrame, path: str) -> DataFrame:
    """Overwrite and return the canonical table at ``path``: the latest row per bar, each series sorted by time."""
    candles = compact_candles(loaded_candles)
    table = StoredTable(
        loaded_candles.sparkSession,
        path,
        candles.schema,
        EXCHANGE.row_key,
        candle_partition_date("ts"),
    )
    table.replace(candles)
    return table.read()


def load_new_candles(
    pages: DataFrame, store: StoredTable, reports: Dataset
) -> DataFrame:
    """Append and return the page candles that are later than the last stored candle of their series.

    Cursors are derived from the store itself, so the load is idempotent. Bad pages are quarantined in ``reports``.

    Raises:
        PublishError: if the bad pages can't be quarantined, in which case nothing is loaded.
    """
    with cached(parse_pages(pages)) as parsed:
        raise_on_failure([quarantine_bad_pages(parsed, reports)])
        new_candles = checkpoint(
            filter_new_candles(
                get_latest_page_candles(parsed).select(store.schema.names),
                _load_cursors(store),
            )
        )
    store.upsert(new_candles)
    return new_candles


def upsert_page_candles(
    pages: DataFrame, store: StoredTable, reports: Dataset
) -> DataFrame:
    """Upsert page candles into a store with one row per bar. Bad pages are quarantined in ``reports``.

    An incoming candle replaces the entire stored row, and only if it was fetched strictly later.

    Returns:
        The merged table with an ``action``: ``inserted``, ``updated`` if an OHLCV value changed, or ``unchanged``.

    Raises:
        PublishError: if the bad pages can't be quarantined, in which case nothing is merged.
    """
    with cached(parse_pages(pages)) as parsed:
        raise_on_failure([quarantine_bad_pages(parsed, reports)])
        series_keys = parsed.select(*EXCHANGE.keys).distinct()
        existing = store.read_around(
            page_candles(parsed),
            lambda df: join_lookup(df, series_keys, EXCHANGE.keys, "left_semi"),
        )
        changes = checkpoint(
            _find_upserts(
                get_latest_page_candles(parsed).select(store.schema.names), existing
            )
        )
    store.upsert(changes)
    actions = changes.select(*LOADED_CANDLE_KEY, "action")
    return (
        store.read()
        .join(actions, list(LOADED_CANDLE_KEY), "left")
        .fillna({"action": "unchanged"})
    )


def quarantine_candles(loaded_candles: DataFrame, target: Dataset) -> DataFrame:
    """Validate each bar's latest version into ``accepted_candles`` or ``quarantined_candles``. Returns the latter."""
    is_invalid = col("reason").isNotNull()
    with cached(
        with_failure_reason(get_latest_versions(loaded_candles, LOADED_CANDLE_KEY))
    ) as validated:
        _, quarantined = run_concurrently(
            loaded_candles.sparkSession,
            [
                lambda: target.write(
                    "accepted_candles", validated.filter(~is_invalid).drop("reason")
                ),
                lambda: target.write(
                    "quarantined_candles", validated.filter(is_invalid)
                ),
            ],
        )
    return quarantined


def exchange_table_name(exchange_id: str, timeframe: str) -> str:
    """Return the table name for an exchange and timeframe, percent-encoding characters that are unsafe in a path."""
    return quote(f"candles_{timeframe}_{exchange_id}", safe="")


def publish_per_exchange(
    loaded_candles: DataFrame, exchanges: DataFrame, target: Dataset, timeframe: str
) -> dict[str, Outcome]:
    """Overwrite each exchange's table with its deduplicated ``timeframe`` bars. Returns the write result per exchange.

    An exchange with no matching bars keeps its existing table, and a failed write doesn't affect the others.
    """
    # Safe to collect: the list of exchanges is small and doesn't grow with the data.
    exchange_ids = sorted(
        row.exchange_id for row in exchanges.select("exchange_id").collect()
    )
    filtered = filter_by_values(
        loaded_candles, exchange_id=exchange_ids, timeframe=[timeframe]
    )
    with cached(get_latest_versions(filtered, LOADED_CANDLE_KEY)) as bars:
        tables = {
            exchange_table_name(exchange_id, timeframe): filter_by_values(
                bars, exchange_id=[exchange_id]
            )
            for exchange_id in exchange_ids
        }
        results = {result.table: result for result in publish(tables, target)}
    return {
        exchange_id: results[exchange_table_name(exchange_id, timeframe)]
        for exchange_id in exchange_ids
    }


def _load_cursors(store: StoredTable) -> DataFrame:
    """Return the max stored ``ts_ms`` per series, saving it under the latest load number so no load is rescanned."""
    cursor_table = RunTable(store.spark, f"{store.path}/cursors", _CURSOR_SCHEMA)
    loads = store.loads()
    last_scanned = sorted({*cursor_table.runs()} & {*loads})[-1:]
    if last_scanned != loads[-1:]:
        timestamps = (
            store.history(*last_scanned)
            .select(*LOADED_CANDLE_KEY)
            .unionByName(cursor_table.read_runs(last_scanned))
        )
        cursor_table.write(
            loads[-1],
            timestamps.groupBy(*EXCHANGE.keys).agg(F.max("ts_ms").alias("ts_ms")),
        )
    return cursor_table.read_runs(loads[-1:])


def _find_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming candles that are new or were fetched later than the existing row, labelled with an ``action``."""
    stored_row = col("_stored")
    stored_df = existing.select(
        *LOADED_CANDLE_KEY, struct(*OHLCV, "fetched_at").alias("_stored")
    )
    has_changed = any_of(~col(name).eqNullSafe(stored_row[name]) for name in OHLCV)
    action = (
        when(stored_row.isNull(), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    return (
        incoming.join(stored_df, list(LOADED_CANDLE_KEY), "left")
        .filter(stored_row.isNull() | (col("fetched_at") > stored_row["fetched_at"]))
        .select(*incoming.columns, action.alias("action"))
    )
