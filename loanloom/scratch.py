"""Scratch storage for intermediate results that must survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from loanloom.files import Location
from loanloom.session import is_local_master, overridden

# Paths to delete on exit from each active ``temporary_steps`` block, innermost first.
_scoped_paths: ContextVar[tuple[list[str], ...]] = ContextVar("own_steps", default=())

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that all machines can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs in one process may go without the setting. It works in the application's
    own folder, which Spark removes when the session ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_master(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return SparkFiles.getRootDirectory()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory, namespaced by application ID."""
    return f"{get_scratch_root(spark)}/loanloom/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new folder and read it back. Its shuffle files are cleaned up immediately."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Materialize a DataFrame in the scratch directory and read it back.

    This truncates the lineage, freezes any results that depend on sampling, and gives the planner the
    actual data size instead of an estimate that compounds with every join in a loop.
    Set ``lasting`` for the result of the innermost ``temporary_steps`` block, so that it outlives the block.
    """
    path = new_scratch_path(df.sparkSession, "step")
    materialized_df = write_and_read_back(df, path)
    if scopes := _scoped_paths.get()[1 if lasting else 0 :]:
        scopes[0].append(path)
    return materialized_df


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that ``materialize`` created inside the block."""
    temp_paths: list[str] = []
    token = _scoped_paths.set((temp_paths, *_scoped_paths.get()))
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in temp_paths:
            Location(spark, path).remove()


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist the DataFrames for the duration of the block; lost partitions are recomputed."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()
