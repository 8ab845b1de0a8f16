"""Tables partitioned by run ID, where a run is, for example, a scheduled daily job or a streaming micro-batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crosstide.operators.selection import create_empty_df
from crosstide.operators.versions import get_latest_versions
from crosstide.session import run_concurrently
from crosstide.sinks import files

_RUN_COLUMN = "run"


@dataclass(frozen=True)
class RunTable:
    """A Parquet table with one partition per run. Writes are atomic, and rewriting a run overwrites its partition."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, run_id: int, df: DataFrame) -> None:
        """Write ``df`` as the partition for the given run."""
        with files.replacing(self.spark, self._folder(run_id)) as staging_path:
            df.select(StructType.fromDDL(self.schema).names).write.parquet(
                staging_path, "append"
            )

    def runs(self) -> list[int]:
        """Return the stored run IDs in ascending order."""
        return files.list_partition_values(self.spark, self.path, _RUN_COLUMN)

    def read(self) -> DataFrame:
        """Read all runs."""
        return files.read_parquet_or_empty(self.spark, self.path, self.schema).drop(
            _RUN_COLUMN
        )

    def read_runs(self, run_ids: Sequence[int]) -> DataFrame:
        """Read the given runs, which must exist."""
        return self._with_run(run_ids).drop(_RUN_COLUMN)

    def read_previous(self, batch_id: int) -> DataFrame:
        """Read the previous micro-batch's output, or return an empty DataFrame for batch 0."""
        return self.read_runs([batch_id - 1] if batch_id else [])

    def _with_run(self, run_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, {_RUN_COLUMN} bigint"
        if not run_ids:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, run_ids))
        )

    def _folder(self, run_id: int) -> str:
        return f"{self.path}/{_RUN_COLUMN}={run_id}"


@dataclass(frozen=True)
class SymbolStateStore(RunTable):
    """Streaming state with one row per symbol. Each micro-batch reads and writes only the symbols it contains.

    Every ``snapshot_every`` batches a full snapshot is written instead, and earlier runs are no longer read.
    """

    snapshot_every: int = 32

    def before(self, batch_id: int, symbols: DataFrame | None = None) -> DataFrame:
        """Return the latest state before ``batch_id`` for the given symbols (default: all symbols)."""
        run_ids = range(
            max(batch_id - 1, 0) // self.snapshot_every * self.snapshot_every, batch_id
        )
        df = self._with_run(run_ids)
        if symbols is not None:
            df = df.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
        return (
            get_latest_versions(df, ["symbol"], [_RUN_COLUMN])
            if len(run_ids) > 1
            else df
        ).drop(_RUN_COLUMN)

    def write(self, run_id: int, df: DataFrame) -> None:
        """Write the updated state of the symbols in ``df``."""
        if run_id % self.snapshot_every == 0:
            df = df.unionByName(self.before(run_id).join(df, "symbol", "left_anti"))
        super().write(run_id, df)


def write_run(run_id: int, outputs: Mapping[RunTable, DataFrame]) -> None:
    """Write one run to multiple tables concurrently."""
    spark = next(iter(outputs)).spark
    run_concurrently(
        spark, (partial(table.write, run_id, df) for table, df in outputs.items())
    )
