"""Merge-on-read Parquet tables, where the cost of an upsert depends only on the size of the change.

Data files are immutable. Each change is a new numbered *load*, written to a staging directory and committed
atomically with a single rename. Reads deduplicate across loads to get the latest version of each key. Scheduled
compaction starts a new *base* that contains only those versions::

    base=0/load=0/   base=0/load=1/   base=0/load=2/   base=3/load=3/

Only the latest base is read, so earlier ones may be expired. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from crosstide.operators.versions import get_latest_versions
from crosstide.sinks import files

_BASE = "base"
_LOAD = "load"
_PERIOD = "period"
_DELETED = "_deleted"

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A merge-on-read table at ``path`` with files sorted by ``keys``. It reads as empty before the first write.

    Attributes:
        keys: the primary key columns, which must not be null.
        period: an optional date expression derived from the keys, used to partition each load.
        newest_by: the version columns. For each key the row with the greatest values is kept, with ties going to
            the latest load.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    period: Column | None = None
    newest_by: Sequence[str] = ()

    def read(self, key_filter: RowFilter = lambda df: df) -> DataFrame:
        """Read the current rows. ``key_filter`` runs before deduplication, so it should filter only by key."""
        df = key_filter(self._stored()).select(*self.schema.names, _LOAD, _DELETED)
        if len(self.loads()) > 1:
            df = get_latest_versions(df, self.keys, [*self.newest_by, _LOAD])
        return df.filter(~col(_DELETED)).select(self.schema.names)

    def read_around(
        self, df: DataFrame, key_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        """:meth:`read` only the period partitions that occur in ``df``. Periods are dates, so few are collected."""
        periods = [
            period
            for (period,) in df.select(self.period.cast("string")).distinct().collect()
        ]
        return self.read(
            lambda stored_df: key_filter(
                stored_df.filter(col(_PERIOD).cast("string").isin(periods))
            )
        )

    def history(self, after_load_id: int = -1) -> DataFrame:
        """Read the rows of all loads after ``after_load_id``, including superseded versions but not tombstones."""
        return (
            self._stored()
            .filter((col(_LOAD) > after_load_id) & ~col(_DELETED))
            .select(self.schema.names)
        )

    def loads(self) -> list[int]:
        """Return the load IDs of the current base in ascending order. IDs are never reused."""
        return files.list_partition_values(self.spark, self._base, _LOAD)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be read from it. No deduplication occurs until the next change."""
        load_id = max(self.loads(), default=-1) + 1
        with files.replacing(
            self.spark, f"{self.path}/{_BASE}={load_id}"
        ) as staging_path:
            self._write(df, lit(False), f"{staging_path}/{_LOAD}={load_id}")

    def upsert(self, changes: DataFrame, deleted: Column | None = None) -> None:
        """Upsert ``changes`` by key, deleting the keys where ``deleted`` is true. Keys must be unique."""
        load_id = max(self.loads(), default=-1) + 1
        with files.replacing(
            self.spark, f"{self._base}/{_LOAD}={load_id}"
        ) as staging_path:
            self._write(
                changes, lit(False) if deleted is None else deleted, staging_path
            )

    def compact(self) -> None:
        """Rewrite the current rows as a single load, so that reads need no shuffle."""
        if len(self.loads()) > 1:
            self.replace(self.read())

    @property
    def _base(self) -> str:
        return f"{self.path}/{_BASE}={max(files.list_partition_values(self.spark, self.path, _BASE), default=0)}"

    def _write(self, df: DataFrame, deleted: Column, path: str) -> None:
        """Write one sorted load. Range partitioning keeps file sizes even despite skew in periods or keys."""
        partition_cols = {} if self.period is None else {_PERIOD: self.period}
        df = df.select(*self.schema.names, deleted.alias(_DELETED)).withColumns(
            partition_cols
        )
        sort_cols = [*partition_cols, *self.keys]
        df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        ).write.parquet(path, "append", list(partition_cols))

    def _stored(self) -> DataFrame:
        metadata_schema = StructType.fromDDL(
            f"{_DELETED} boolean, {_LOAD} bigint, {_PERIOD} date"
        )
        return files.read_parquet_or_empty(
            self.spark, self._base, StructType([*self.schema, *metadata_schema])
        )
