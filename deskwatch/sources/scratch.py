"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskwatch.sources.files import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders_in_scope: ContextVar[list[TemporaryFolder]] = ContextVar("folders_in_scope")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty folder that all executors can access.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    folder = TemporaryFolder(
        Location(spark, _get_scratch_root(spark)), f"deskwatch-{label}"
    )
    _folders_in_scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that long jobs free space after each step."""
    folders = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.discard()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a write ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so that later joins broadcast the result only if it is small.
    """
    spark = rows.sparkSession
    table_dir = (folder or create_scratch_folder(spark, "table")) / "rows"
    with releasing_shuffles(spark):
        rows.write.parquet(table_dir.path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(table_dir.pattern)


def materialize_and_count(
    rows: DataFrame, sum_column: Column | None = None, folder: Location | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows``, computing the row count or the sum of ``sum_column`` in one pass."""
    observation = Observation()
    total = F.sum(F.lit(1) if sum_column is None else sum_column.cast("bigint")).alias(
        "total"
    )
    materialized_df = materialize(rows.observe(observation, total), folder)
    return materialized_df, observation.get["total"] or 0


class LoopState:
    """Materialized state of an iterative algorithm. Only the latest iteration is kept on disk."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(
        self, rows: DataFrame, sum_column: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like ``materialize_and_count``, but also deletes the previous iteration's data."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, "pass"
        )
        result = materialize_and_count(rows, sum_column, self._folder)
        if previous_folder:
            previous_folder.discard()
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
