"""Restate stored crossovers to reflect late and revised candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from crosstide.scratch import checkpoint
from crosstide.sinks.stored import StoredTable

EVENT_KEY = ("symbol", "date", "category_num")


def get_event_store(spark: SparkSession, path: str) -> StoredTable:
    """Return the stored table of daily crossovers."""
    schema = StructType.fromDDL(
        "symbol string, date date, category_num int, price double"
    )
    return StoredTable(spark, path, schema, EVENT_KEY)


def diff_events(old_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the crossovers that were ``added``, ``removed`` or ``repriced``, with their old and new prices."""
    old_price = col("old_price")
    new_price = col("new_price")
    joined = old_events.select(*EVENT_KEY, col("price").alias("old_price")).join(
        new_events.select(*EVENT_KEY, col("price").alias("new_price")),
        list(EVENT_KEY),
        "full",
    )
    change_type = (
        when(old_price.isNull(), "added")
        .when(new_price.isNull(), "removed")
        .otherwise("repriced")
    )
    return joined.filter(~old_price.eqNullSafe(new_price)).select(
        *EVENT_KEY, change_type.alias("change_type"), old_price, new_price
    )


def apply_changes(store: StoredTable, changes: DataFrame) -> None:
    """Apply the inserts, updates and deletes from :func:`diff_events` to the store. This is idempotent."""
    store.upsert(
        changes.withColumnRenamed("new_price", "price"),
        deleted=col("change_type") == "removed",
    )


def restate_events(store: StoredTable, events: DataFrame) -> DataFrame:
    """Sync the store with the current ``events`` and return the applied changes."""
    changes = checkpoint(diff_events(store.read(), events))
    apply_changes(store, changes)
    return changes
