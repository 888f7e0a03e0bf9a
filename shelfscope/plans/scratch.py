"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts the lineage, survives the loss of any executor, and gives the next step
column pruning and a true size, which is what decides whether a join may broadcast it.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from shelfscope.session import is_local_mode
from shelfscope.sources.files import OwnedFolder, unique_name

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="shelfscope-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{unique_name(label)}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, deleted when any enclosing scope exits."""
    return f"{_scope.get() or shared_folder(spark)}/{unique_name(label)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every table that :func:`materialize` wrote inside the block.

    Results that should outlive the block must be written elsewhere before it ends.
    """
    scratch_dir = OwnedFolder(spark, shared_folder(spark), "scratch")
    token = _scope.set(scratch_dir.path())
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return that table."""
    with _shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(
            path, partitionBy=list(partition_by) or None, compression=compression
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Compute ``rows`` once, write them to the shared directory and return the written table."""
    return write_table(
        rows, scratch_path(rows.sparkSession, label), partition_by, compression
    )


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build``, then delete its intermediate tables."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return write_table(build(), path)


def materialize_with_count(
    rows: DataFrame, label: str, where: str = "true"
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows matching ``where`` during the write."""
    return materialize_with_metric(rows, label, f"count_if({where})")


def materialize_with_metric(
    rows: DataFrame, label: str, agg_expr: str
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also compute a SQL aggregate of the rows during the write."""
    observation = Observation()
    table = materialize(
        rows.observe(observation, expr(agg_expr).alias("figure")), label
    )
    return table, observation.get["figure"]


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files when it ends, not at a later garbage collection.

    They are never read again, so a multi-step job only needs disk space for its largest step.
    """
    if spark.conf.get(_RELEASE_SHUFFLES, None) is not None:
        yield
        return
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(_RELEASE_SHUFFLES)
