"""Read and write the named tables of a dataset, and publish multiple tables in one run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from crosstide.scratch import checkpoint
from crosstide.session import run_concurrently
from crosstide.sinks import files
from crosstide.sources.archives import FORMAT_OPTIONS

log = logging.getLogger(__name__)

DEFAULT_NAMESPACE = "emas_signals"
_FILE_FORMATS = ("parquet", "orc", "csv", "json")
_SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}
_ALREADY_EXISTS_ERRORS = ("PATH_ALREADY_EXISTS", "TABLE_OR_VIEW_ALREADY_EXISTS")


class TableExistsError(Exception):
    """Raised when a write with ``if_exists="fail"`` targets an existing table. The table is left unchanged."""


class PublishError(Exception):
    """Raised when one or more tables fail to write. ``outcomes`` holds the result for every table in the run."""

    def __init__(self, outcomes: Sequence[Outcome]) -> None:
        super().__init__(
            "; ".join(
                f"{result.table}: {result.message}"
                for result in outcomes
                if result.status == "failed"
            )
        )
        self.outcomes = list(outcomes)


class Outcome(NamedTuple):
    """Result of a table write: ``written`` with the row count read back, ``skipped``, or ``failed`` with a message."""

    table: str
    status: str
    row_count: int = 0
    message: str | None = None


class _EmptyTableError(Exception):
    """Raised to abort an overwrite when the staged table is empty."""


@dataclass(frozen=True)
class Dataset:
    """A group of tables, stored as directories under the path ``location`` or in the catalog namespace of that name.

    ``format`` and ``options`` are passed to Spark's readers and writers. Any non-file format is treated as a
    connector, for which ``location.table`` is used as the path and substituted for ``{table}`` in option values.
    """

    location: str
    in_catalog: bool = False
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def namespace(cls, name: str = DEFAULT_NAMESPACE) -> Dataset:
        """Create a dataset backed by a catalog namespace, which must already exist."""
        return cls(name, in_catalog=True)

    def address(self, table: str) -> str:
        """Return the table's path or qualified name."""
        return (
            f"{self.location}/{table}"
            if self._in_folders
            else f"{self.location}.{table}"
        )

    def write(
        self, table: str, rows: DataFrame, if_exists: str = "replace"
    ) -> DataFrame:
        """Write a table, even if ``rows`` is empty, and return its resulting contents.

        Args:
            if_exists: ``replace`` overwrites the table, ``append`` appends to it, and ``fail`` raises
                :class:`TableExistsError`.
        """
        if if_exists not in _SAVE_MODES:
            raise ValueError(
                f"if_exists must be one of {', '.join(_SAVE_MODES)}, got {if_exists!r}"
            )
        if if_exists == "replace":
            self.replace(table, rows)
        else:
            self._save(rows, self.address(table), if_exists)
        return self.read(rows.sparkSession, table, rows.schema)

    def replace(self, table: str, rows: DataFrame, skip_empty: bool = False) -> bool:
        """Overwrite a table, unless ``skip_empty`` is set and ``rows`` is empty. Return whether it was overwritten.

        The new data is fully materialized first, so a failed job leaves the existing table readable. File-based
        tables are then swapped in by rename. Catalog and connector tables are copied from a checkpoint, which is
        only as atomic as their own overwrite.
        """
        spark = rows.sparkSession
        address = self.address(table)
        if not self._in_folders:
            rows = checkpoint(rows)
            if should_write := not (skip_empty and rows.isEmpty()):
                self._save(rows, address, "replace")
            return should_write
        try:
            with files.replacing(spark, address) as staging_path:
                self._save(rows, staging_path, "append")
                if (
                    skip_empty
                    and self._reader(spark, staging_path)
                    .load(staging_path, schema=rows.schema)
                    .isEmpty()
                ):
                    raise _EmptyTableError
        except _EmptyTableError:
            return False
        return True

    def add_new(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Append the rows whose key is not already in the table, and return its resulting contents."""
        spark = rows.sparkSession
        if not self._in_folders:
            # An empty append creates the table if it is missing. No other existence check works for all connectors.
            self._save(rows.limit(0), self.address(table), "append")
        elif not files.exists(spark, self.address(table)):
            return self.write(table, rows)
        existing_keys = self.read(spark, table, rows.schema).select(key)
        return self.write(
            table,
            rows.join(existing_keys, key, "left_anti").select(rows.columns),
            "append",
        )

    def read(
        self, spark: SparkSession, table: str, schema: StructType | str
    ) -> DataFrame:
        """Read a table. ``schema`` applies only to file-based tables; catalogs and connectors supply their own."""
        address = self.address(table)
        if self.in_catalog:
            return spark.table(address)
        return self._reader(spark, address).load(
            address, schema=schema if self._in_folders else None
        )

    @property
    def _in_folders(self) -> bool:
        return not self.in_catalog and self.format in _FILE_FORMATS

    def _save(self, rows: DataFrame, address: str, if_exists: str) -> None:
        writer = (
            rows.write.format(self.format)
            .options(**self._options(address))
            .mode(_SAVE_MODES[if_exists])
        )
        try:
            (writer.saveAsTable if self.in_catalog else writer.save)(address)
        except AnalysisException as error:
            if error.getCondition() in _ALREADY_EXISTS_ERRORS:
                raise TableExistsError(address) from error
            raise

    def _reader(self, spark: SparkSession, address: str) -> DataFrameReader:
        return spark.read.format(self.format).options(**self._options(address))

    def _options(self, address: str) -> dict[str, str]:
        overrides = {
            name: value.replace("{table}", address)
            for name, value in self.options.items()
        }
        return {**FORMAT_OPTIONS.get(self.format, {}), **overrides}


def publish(
    tables: Mapping[str, DataFrame], dataset: Dataset, skip_empty: bool = True
) -> list[Outcome]:
    """Overwrite multiple tables concurrently. A failed table keeps its existing data and doesn't block the others.

    With ``skip_empty``, a table whose new DataFrame is empty also keeps its existing data.
    """
    if not tables:
        return []
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        (
            partial(_publish_table, name, rows, dataset, skip_empty)
            for name, rows in tables.items()
        ),
    )


def raise_on_failure(results: Sequence[Outcome]) -> None:
    """Raise :class:`PublishError` if any table failed."""
    if any(result.status == "failed" for result in results):
        raise PublishError(results)


def try_write_tables(
    tables: Sequence[str], job: Callable[[], list[Outcome]]
) -> list[Outcome]:
    """Run a job that writes the named tables. On a Spark error, report all of them as failed instead of raising."""
    try:
        return job()
    except (PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        message = cause.strip().partition("\n")[0] or type(error).__name__
        log.error("could not write %s: %s", ", ".join(tables), message)
        return [Outcome(table, "failed", message=message) for table in tables]


def _publish_table(
    table: str, rows: DataFrame, dataset: Dataset, skip_empty: bool
) -> Outcome:
    def write() -> list[Outcome]:
        if not dataset.replace(table, rows, skip_empty):
            return [Outcome(table, "skipped")]
        return [
            Outcome(
                table,
                "written",
                dataset.read(rows.sparkSession, table, rows.schema).count(),
            )
        ]

    return try_write_tables([table], write)[0]
