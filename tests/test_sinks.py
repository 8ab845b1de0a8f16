"""Tests for datasets, stored tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, trunc
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from crosstide.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    get_scratch_root,
)
from crosstide.session import with_default
from crosstide.sinks import files
from crosstide.sinks.datasets import Dataset, TableExistsError, publish
from crosstide.sinks.runs import RunTable, SymbolStateStore
from crosstide.sinks.stored import StoredTable
from tests.builders import day, table, write_parquet
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.faults import drop_shuffle_and_cache_blocks, stopped_at

SCHEMA = "date date, version int"
EXISTING_ROWS = [(day(0), 5), (day(1), 5), (day(400), 5), (day(800), 5)]


@pytest.fixture(params=["parquet", "csv", "catalog"])
def dataset(request, spark, tmp_path):
    if request.param != "catalog":
        return Dataset(str(tmp_path), format=request.param)
    spark.sql(f"CREATE NAMESPACE {tmp_path.name}")
    return Dataset.namespace(tmp_path.name)


@pytest.fixture
def store(spark, tmp_path):
    schema = StructType.fromDDL(SCHEMA)
    year_partition = trunc("date", "year")
    stored_table = StoredTable(
        spark, str(tmp_path), schema, ["date"], year_partition, newest_by=["version"]
    )
    stored_table.replace(table(spark, EXISTING_ROWS, SCHEMA))
    return stored_table


def test_write_supports_fail_append_and_replace_modes(spark, dataset):
    assert dataset.write("t", spark.range(0), "fail").count() == 0
    assert dataset.write("t", spark.range(3), "append").count() == 3
    with pytest.raises(TableExistsError):
        dataset.write("t", spark.range(9), "fail")
    assert dataset.write("t", spark.range(3), "append").count() == 6
    assert dataset.write("t", spark.range(2)).count() == 2
    with pytest.raises(ValueError, match="if_exists"):
        dataset.write("t", spark.range(2), "merge")


def test_publish_skips_empty_tables_and_continues_after_failure(spark, dataset):
    dataset.write("empty", spark.range(4))
    tables = {
        "broken": spark.range(1).selectExpr("1 div id AS n"),
        "empty": spark.range(0),
        "good": spark.range(2),
    }
    broken, empty, good = publish(tables, dataset)
    assert (broken.status, empty.status, good.status, good.row_count) == (
        "failed",
        "skipped",
        "written",
        2,
    )
    assert "DIVIDE_BY_ZERO" in broken.message
    assert dataset.read(spark, "empty", "id long").count() == 4

    assert publish({"empty": spark.range(0)}, dataset, skip_empty=False) == [
        ("empty", "written", 0, None)
    ]


def test_failed_replace_preserves_existing_rows(spark, dataset):
    dataset.write("t", spark.range(100))
    (result,) = publish(
        {"t": spark.range(0, 8, 1, 4).selectExpr("1 div (7 - id) AS id")}, dataset
    )
    assert (
        result.status == "failed" and dataset.read(spark, "t", "id long").count() == 100
    )


def test_failed_swap_rolls_back_to_previous_table(spark, tmp_path):
    dataset = Dataset(str(tmp_path))
    dataset.write("t", spark.range(100))
    with stopped_at(files, "move", lambda _, source, target: "_staging" in source):
        dataset.write("t", spark.range(5))
    assert dataset.read(spark, "t", "id long").count() == 100 and not any(
        (tmp_path / "_staging").iterdir()
    )


def test_add_new_inserts_only_rows_with_new_keys(spark, dataset):
    assert [
        dataset.add_new("t", spark.range(*bounds), "id").count()
        for bounds in [(3,), (2, 5), (0,)]
    ] == [3, 5, 5]


def test_connector_receives_table_name_in_path_and_options(spark, tmp_path):
    class Recorder(DataSource, DataSourceWriter):
        def writer(self, schema, overwrite):
            self.overwrite = overwrite
            return self

        def write(self, rows):
            Path(self.options["log"]).write_text(
                f"{self.options['path']} {self.overwrite} {len(list(rows))}"
            )
            return WriterCommitMessage()

    spark.dataSource.register(Recorder)
    warehouse = Dataset(
        "signals", format="Recorder", options={"log": f"{tmp_path}/{{table}}"}
    )
    assert warehouse.replace("t", spark.range(3, numPartitions=1))
    assert (tmp_path / "signals.t").read_text() == "signals.t True 3"


def test_upsert_keeps_latest_versions_applies_deletes_and_survives_compaction(
    spark, store
):
    changes_df = table(
        spark, [(day(0), 4), (day(1), 5), (day(2), 1), (day(400), 6)], SCHEMA
    )
    store.upsert(changes_df, deleted=col("date") == day(1))
    expected = [(day(0), 5), (day(2), 1), (day(400), 6), (day(800), 5)]
    assert_same_rows(store.read(), expected)
    assert_same_rows(store.read_around(changes_df), expected[:3])
    store.compact()
    assert store.loads() == [2]
    assert_same_rows(store.history(), expected)


@pytest.mark.parametrize("unrelated", [10, 10_000])
def test_upsert_writes_only_changed_rows(spark, store, tmp_path, unrelated):
    store.replace(table(spark, [(day(n), 5) for n in range(unrelated)], SCHEMA))
    files_before = set(tmp_path.rglob("*.parquet"))
    store.upsert(table(spark, [(day(3), 6)], SCHEMA))
    files_after = set(tmp_path.rglob("*.parquet"))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 1
    )


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_upsert_is_atomic(spark, store, after):
    new_rows = [(day(2), 1), (day(401), 1), (day(1200), 1)]
    with stopped_at(files, "move", after=after):
        store.upsert(table(spark, new_rows, SCHEMA))
    assert_same_rows(store.read(), EXISTING_ROWS + new_rows * after)
    store.upsert(table(spark, new_rows, SCHEMA))
    assert_same_rows(store.read(), EXISTING_ROWS + new_rows)


def test_run_writes_are_idempotent_and_visible_only_after_commit(spark, tmp_path):
    run_table = RunTable(spark, str(tmp_path / "runs"), "id long")
    assert run_table.read().isEmpty()
    for _ in range(2):
        run_table.write(0, spark.range(2))
    with stopped_at(files, "move"):
        run_table.write(1, spark.range(5))
    assert collect_sorted_rows(run_table.read()) == [(0,), (1,)]


def test_reading_all_runs_makes_one_filesystem_call(spark, tmp_path):
    for run_id in range(40):
        write_parquet(
            tmp_path / f"run={run_id}" / "rows.parquet", [(run_id,)], "id long"
        )
    with mock.patch.object(files, "_resolve", wraps=files._resolve) as resolve_spy:
        assert RunTable(spark, str(tmp_path), "id long").read().count() == 40
    assert resolve_spy.call_count == 1


def test_state_store_writes_only_updated_symbols_between_snapshots(spark, tmp_path):
    schema = "symbol string, value int"
    state_store = SymbolStateStore(spark, str(tmp_path), schema, snapshot_every=3)
    for run_id, symbols in enumerate(["ABC", "A", "B", "A", "D"]):
        state_store.write(
            run_id, table(spark, [(symbol, run_id) for symbol in symbols], schema)
        )
    assert [
        state_store.read_runs([run_id]).count() for run_id in state_store.runs()
    ] == [3, 1, 1, 3, 1]
    assert collect_sorted_rows(
        state_store.before(3, table(spark, [("A", 0), ("A", 0)], schema))
    ) == [("A", 1)]
    assert collect_sorted_rows(state_store.before(5)) == [
        ("A", 3),
        ("B", 2),
        ("C", 0),
        ("D", 4),
    ]
    assert {Path(file).parent.name for file in state_store.before(5).inputFiles()} == {
        "run=3",
        "run=4",
    }


def test_materialize_survives_executor_loss_and_leaves_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    materialized_df = materialize(
        spark.range(100).repartition(3).selectExpr("rand() AS draw")
    )
    expected = collect_sorted_rows(materialized_df)
    drop_shuffle_and_cache_blocks(spark)
    assert (
        collect_sorted_rows(materialized_df) == expected
        and spark.conf.getAll == original_conf
    )


def test_with_default_does_not_override_explicit_conf(spark, settings):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with with_default(spark, key, "true"):
        assert spark.conf.get(key) == "true"
    settings({key: "false"})
    with with_default(spark, key, "true"):
        assert spark.conf.get(key) == "false"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (new_scratch_path(spark, "work") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_scratch_root_raises_on_cluster_without_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_root(fake_spark)
