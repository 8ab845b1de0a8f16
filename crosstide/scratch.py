"""Checkpointing, materializing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crosstide.session import with_default

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder, which goes when the process ends. On a
    cluster such a folder would differ from machine to machine, so there the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="crosstide-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage. Partitioning and ordering are preserved."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def materialize(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table under ``parent_dir`` (default: the scratch directory) and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has size statistics for join planning.
    Upstream shuffle files are not needed after the write, so Spark is asked to clean them up immediately.
    """
    spark = rows.sparkSession
    path = f"{parent_dir or get_scratch_root(spark)}/table-{uuid.uuid4().hex}"
    with with_default(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context for reuse across actions. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
