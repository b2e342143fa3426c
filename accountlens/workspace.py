"""Store intermediate results in a folder shared by all executors, so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from accountlens.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Set this to true if a ``file:`` folder is a network mount available on every cluster node.
MOUNTED_FOLDER_SETTING = "spark.accountlens.sharedFolderIsMounted"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCAL_MASTER_PATTERN = r"local(\[.*\])?"
_SINGLE_NODE_MASTER_PATTERN = r"local.*|spark://(localhost|127\.0\.0\.1):\d+"

_step_temp_tables: ContextVar[list[str] | None] = ContextVar(
    "tables_of_step", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder and re.fullmatch(_LOCAL_MASTER_PATTERN, context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="accountlens-"))
        return context.getCheckpointDir()
    if not folder or not _is_accessible_to_executors(spark, folder):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach. "
            f"If it is a network mount, set {MOUNTED_FOLDER_SETTING} to true."
        )
    return folder


def _is_accessible_to_executors(spark: SparkSession, folder: str) -> bool:
    return (
        re.fullmatch(_SINGLE_NODE_MASTER_PATTERN, spark.sparkContext.master) is not None
        or spark.conf.get(MOUNTED_FOLDER_SETTING, "false") == "true"
        or not filesystem.get_uri(spark, folder).startswith("file:")
    )


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return filesystem.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(
    frame: DataFrame, reader: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``frame`` to a temporary Parquet table and read it back, in the ``reader`` session if given.

    This truncates lineage, allows column pruning for each consumer, and gives the planner accurate size
    statistics, so the result is broadcast only if it really is small. The table is deleted when the enclosing
    :func:`passing_step` exits or, if there is none, when the application ends.
    """
    spark = reader or frame.sparkSession
    temp_path = generate_temp_path(spark, "stage")
    frame.write.parquet(temp_path, compression=compression)
    if (temp_paths := _step_temp_tables.get()) is not None:
        temp_paths.append(temp_path)
    else:
        fs, hadoop_path = filesystem.resolve(spark, temp_path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(temp_path)


@contextmanager
def passing_step(spark: SparkSession) -> Iterator[None]:
    """Delete the block's temporary tables on exit, so that they do not accumulate in a long-running job."""
    temp_paths: list[str] = []
    token = _step_temp_tables.set(temp_paths)
    try:
        yield
    finally:
        _step_temp_tables.reset(token)
        for temp_path in temp_paths:
            fs, hadoop_path = filesystem.resolve(spark, temp_path)
            fs.delete(hadoop_path, True)


def materialize_step(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with passing_step(spark):
        return outer_context.run(materialize, build())


def as_step(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap each call to ``job`` in :func:`materialize_step`. Its first argument and result must be DataFrames."""

    @wraps(job)
    def wrapper(frame: DataFrame, /, *args: object, **kwargs: object) -> DataFrame:
        return materialize_step(frame.sparkSession, lambda: job(frame, *args, **kwargs))

    return wrapper


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
