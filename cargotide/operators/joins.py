"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.sources.workspace import materialize_with_size

MAX_BROADCAST_BYTES = 32 << 20
PAIRS_PER_TASK = 1_000_000
SAMPLES_PER_TASK = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(size_bytes: int) -> bool:
    """Return whether a table is small enough to broadcast, given its size from ``materialize_with_size``."""
    return size_bytes <= MAX_BROADCAST_BYTES


@dataclass(frozen=True)
class SkewedKeys:
    """Keys with more than one task's share of the rows, and the number of salt buckets for each.

    The number of skewed keys is bounded by the shuffle partition count, so they are safe to broadcast. They are
    detected by sampling, which affects only partitioning, never results. An instance is falsy if no key is skewed.
    """

    _keys: tuple[str, ...]
    _ways: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> SkewedKeys:
        """Detect skewed keys. ``rows`` is scanned twice, so materialize it first if it is expensive to compute."""
        spark = rows.sparkSession
        row_count = rows.count()
        if row_count <= SAMPLES_PER_TASK:
            return cls(tuple(keys), None)
        bucket_counts = (
            rows.select(F.xxhash64(*keys).alias("_key"))
            .sample(
                min(1.0, SAMPLES_PER_TASK * get_shuffle_partitions(spark) / row_count),
                seed=0,
            )
            .groupBy("_key")
            .count()
            .where(F.col("count") > SAMPLES_PER_TASK)
            .select(
                "_key",
                F.ceil(4 * F.col("count") / SAMPLES_PER_TASK)
                .cast("int")
                .alias("_ways"),
            )
            .toArrow()
        )
        return cls(
            tuple(keys),
            spark.createDataFrame(bucket_counts) if bucket_counts.num_rows else None,
        )

    def __bool__(self) -> bool:
        return self._ways is not None

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add ``_ways``, the number of salt buckets for the row's key, which is greater than 1 for skewed keys."""
        if not self:
            return rows.withColumn("_ways", F.lit(1))
        joined = rows.withColumn("_key", F.xxhash64(*self._keys)).join(
            F.broadcast(self._ways), "_key", "left"
        )
        return joined.select(
            *rows.columns, F.coalesce("_ways", F.lit(1)).alias("_ways")
        )

    def divided(self, rows: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Add ``_ways`` and the salt ``_piece``, assigning each row to one bucket by hashing ``salt_by``."""
        return self.marked(rows).withColumn("_piece", F.pmod(F.hash(*salt_by), "_ways"))

    def copied(self, rows: DataFrame) -> DataFrame:
        """Add ``_ways`` and the salt ``_piece``, replicating each row to every bucket of its key."""
        return self.marked(rows).withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup`` table with few rows per key, salting any skewed keys."""
    skewed_keys = SkewedKeys.of(rows, on)
    if not skewed_keys:
        return rows.join(lookup, list(on), how)
    # Skewed keys are matched by hash, which is type-dependent, so both sides need the same key types.
    lookup = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType) for key in on}
    )
    rows, lookup = skewed_keys.divided(rows, salt_by).drop("_ways"), skewed_keys.copied(
        lookup
    ).drop("_ways")
    return rows.join(lookup, [*on, "_piece"], how).drop("_piece")


def look_up(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], salt_by: str
) -> DataFrame:
    """Left join a large DataFrame to a narrow ``lookup`` table with one row per key.

    The lookup table is materialized first to get its size. If it is small, it is broadcast to avoid shuffling
    ``rows``. Otherwise, skewed keys are salted using the ``salt_by`` column.
    """
    return _left_join_lookup(rows, *materialize_with_size(lookup), on, [salt_by])


def semi_join(rows: DataFrame, keys: DataFrame, salt_by: str) -> DataFrame:
    """Left semi join ``rows`` on all columns of ``keys``. A small key set is broadcast to avoid shuffling ``rows``."""
    distinct_keys = keys.distinct().withColumn("_wanted", F.lit(True))
    return (
        look_up(rows, distinct_keys, keys.columns, salt_by)
        .where("_wanted")
        .select(*rows.columns)
    )


def fanout_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, spreading high-fanout keys across tasks.

    Spark's skew join optimization is based on input size, so it misses keys whose modest input produces a huge
    output. For each such key, the larger side is salted and the smaller side is replicated to every salt bucket.
    """
    on = list(on)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    tagged_keys = left.select(*on, F.lit(True).alias("_is_left")).union(
        right.select(*on, F.lit(False))
    )
    left_count = F.count_if("_is_left")
    right_count = F.count_if(~F.col("_is_left"))
    hot_keys = (
        tagged_keys.groupBy(*on)
        .agg(
            (left_count / PAIRS_PER_TASK * right_count).alias("_tasks"),
            (left_count >= right_count).alias("_divide_left"),
        )
        .where(F.col("_tasks") > 1)
    )
    if hot_keys.isEmpty():
        return left.join(right, on)
    hot_keys, size_bytes = materialize_with_size(hot_keys)
    num_buckets = F.ceil(F.least(F.coalesce("_tasks", F.lit(1)), F.lit(num_partitions)))

    def add_salt(df: DataFrame, should_split: Column) -> DataFrame:
        hashed_salt = F.array(F.pmod(F.xxhash64(*df.columns), num_buckets))
        salts = F.when(should_split, hashed_salt).otherwise(
            F.sequence(F.lit(0), num_buckets - 1)
        )
        joined = _left_join_lookup(df, hot_keys, size_bytes, on, df.columns)
        return joined.select(*df.columns, F.explode(salts).alias("_piece"))

    # An explicit partition count stops Spark from coalescing the salted partitions because their input is small.
    split_left = F.col("_divide_left")
    left, right = (
        df.repartition(num_partitions, *on, "_piece")
        for df in (add_salt(left, split_left), add_salt(right, ~split_left))
    )
    return left.join(right, [*on, "_piece"]).drop("_piece")


def _left_join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    size_bytes: int,
    on: Sequence[str],
    salt_by: Sequence[str],
) -> DataFrame:
    if can_broadcast(size_bytes):
        return rows.join(F.broadcast(lookup), list(on), "left")
    return salted_join(rows, lookup, on, salt_by, "left")
