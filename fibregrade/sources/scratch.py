"""Intermediate results stored in the shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fibregrade.session import defaults
from fibregrade.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, AQE neither coalesces small partitions nor splits skewed ones in the final stage of
# a cached plan.
_ADAPTIVE_CACHING = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local mode has a default."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fibregrade-"))
    return context.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, purpose: str) -> files.TemporaryFolder:
    folder = files.TemporaryFolder(spark, shared_folder(spark), f"fibregrade-{purpose}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, removed when its `scratch_scope` or the application ends."""
    return _create_temp_folder(spark, purpose).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created within the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


class IterationCheckpointer:
    """Checkpoints each step of an iterative computation, retaining only the latest result."""

    def __init__(self) -> None:
        self._newest: files.TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = _create_temp_folder(spark, "stage")
        rows.write.parquet(f"{folder.path}/rows")
        if self._newest:
            self._newest.remove()
        self._newest = folder
        return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage, freezes the values of sampled or partition-dependent columns, and
    gives the optimiser accurate size statistics for planning downstream joins.
    """
    return IterationCheckpointer().store(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint eagerly. Slower than `materialize`, but keeps row order and allows any schema."""
    spark = rows.sparkSession
    folder = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint(eager=True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse and unpersist on exit. Lost blocks are recomputed."""
    with defaults(rows.sparkSession, _ADAPTIVE_CACHING):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
