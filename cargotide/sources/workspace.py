"""Scratch space on the cluster's shared storage, so that intermediate results survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cargotide.sources.folders import Folder

# A scratch table is read only by the job that wrote it, so it needs no _SUCCESS marker.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_scope_dir: ContextVar[str | None] = ContextVar("scope_dir", default=None)


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, under the folder named by ``spark.checkpoint.dir``."""
    parent = (
        _scope_dir.get() or f"{_shared_root(spark)}/{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a dedicated directory, and delete that directory on exit."""
    scope_path = scratch_dir(spark, "scope")
    parent, _, name = scope_path.rpartition("/")
    token = _scope_dir.set(scope_path)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        Folder(spark, parent).remove(name)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to a scratch table and return that table.

    This truncates the lineage like a checkpoint, and also gives Spark column pruning and size statistics.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "step")
    df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitions(df: DataFrame, partition_col: str) -> list[DataFrame]:
    """Like :func:`materialize`, but return one DataFrame per integer value of ``partition_col``, in ascending order."""
    spark = df.sparkSession
    path = scratch_dir(spark, "step")
    df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
        path, partitionBy=partition_col
    )
    partition_names = sorted(
        Folder(spark, path).names(), key=lambda name: int(name.partition("=")[2])
    )
    return [
        spark.read.schema(df.drop(partition_col).schema).parquet(f"{path}/{name}")
        for name in partition_names
    ]


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the data size in bytes.

    Compression and dictionary encoding are disabled, so the file size reflects the raw size of the values.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "step")
    df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).option(
        "parquet.enable.dictionary", False
    ).parquet(path, compression="none")
    return spark.read.schema(df.schema).parquet(path), Folder(spark, path).size()


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_temp_root().name


@functools.cache
def _local_temp_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="cargotide-", ignore_cleanup_errors=True)
