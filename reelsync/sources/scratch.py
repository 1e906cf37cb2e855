"""Intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``."""

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelsync.sources import storage

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelsync-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/reelsync"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result."""
    return f"{_temporary_folder.get() or _get_shared_scratch_root(spark)}/{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new scratch path."""
    return os.fspath(out_dir) if out_dir else new_scratch_path(spark)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch path and read it back, using ``spark`` or its own session.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for choosing broadcast joins.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch data to a temporary folder that is deleted when the block exits.

    DataFrames created in the block may depend on this data, so they must not be used afterwards.
    """
    folder = new_scratch_path(spark)
    fs, hadoop_path = storage.get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        fs.delete(hadoop_path, True)
