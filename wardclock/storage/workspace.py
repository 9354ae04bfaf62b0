"""Shared cluster storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardclock.storage import files

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Set as a local property to scope it to one thread and its child threads rather than the whole session.
_WORK_FOLDER_SETTING = "wardclock.workFolder"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that every machine of the cluster can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wardclock-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the innermost active ``work_folder``, or the shared directory if there is none."""
    parent = spark.sparkContext.getLocalProperty(_WORK_FOLDER_SETTING) or shared_folder(
        spark
    )
    return f"{parent}/{purpose}-{uuid.uuid4().hex}"


def stored(
    rows: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back, so they are computed once and survive executor loss."""
    path = new_folder(rows.sparkSession, purpose)
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory for all intermediate tables created in the ``with`` block, and delete it on exit.

    Write or collect results inside the block: DataFrames backed by those tables cannot be read after it exits.
    """
    context = spark.sparkContext
    work_dir = new_folder(spark, "work")
    previous_work_dir = context.getLocalProperty(_WORK_FOLDER_SETTING)
    context.setLocalProperty(_WORK_FOLDER_SETTING, work_dir)
    try:
        yield work_dir
    finally:
        context.setLocalProperty(_WORK_FOLDER_SETTING, previous_work_dir)
        file_system, qualified_path = files.resolve_path(spark, work_dir)
        file_system.delete(qualified_path, True)
