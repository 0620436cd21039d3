"""Partition sizing, so that a larger backlog increases the number of tasks rather than their size.

A file stream plans each micro-batch with the config of the session that defined it, not the copy its query takes at
startup. These overrides therefore apply to the whole session while the context is active. They do not affect results.
"""

import math
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

from cargotide.operators.joins import get_shuffle_partitions

# During aggregation or sorting, report rows take up about 20 times their Parquet size.
MAX_SPLIT_BYTES = 16 << 20
ROWS_PER_PARTITION = 1 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap each task's file input at about ``MAX_SPLIT_BYTES``, or one row group if that is larger."""
    return _cap_size_conf(spark, "spark.sql.files.maxPartitionBytes", MAX_SPLIT_BYTES)


@contextmanager
def enough_partitions(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily ensure at least ``rows / ROWS_PER_PARTITION`` shuffle partitions.

    AQE coalesces small partitions only up to ``MAX_SPLIT_BYTES``.
    """
    min_partitions = math.ceil(rows / ROWS_PER_PARTITION)
    with (
        (
            _override_conf(spark, _SHUFFLE_PARTITIONS_KEY, min_partitions)
            if min_partitions > get_shuffle_partitions(spark)
            else nullcontext()
        ),
        _cap_size_conf(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", MAX_SPLIT_BYTES
        ),
    ):
        yield


def _cap_size_conf(
    spark: SparkSession, key: str, size: int
) -> AbstractContextManager[None]:
    return (
        _override_conf(spark, key, size)
        if _parse_byte_size(spark.conf.get(key)) > size
        else nullcontext()
    )


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
