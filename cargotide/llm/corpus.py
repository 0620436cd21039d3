"""Corpus table definitions and DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cargotide.llm.arrays import to_binary_array, to_ragged_bytes, lengths_to_offsets
from cargotide.operators.joins import get_shuffle_partitions
from cargotide.sources.tables import Table
from cargotide.sources.workspace import materialize

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality bigint, toxic bigint")

CHUNK_BYTES = 2 << 20
SLICES_PER_TASK = 16
SLAB_CELLS = 1 << 17

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Chunks = Iterable[pa.RecordBatch]
Columns = list[pa.Array | np.ndarray]


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_columns
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, which cross-document operators cannot reference."""
    return docs.where(F.col("doc_id").isNotNull())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each ``doc_id``, breaking ties by a hash of the other columns."""
    metadata_json = F.to_json(
        F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"), "tie")
    )
    packed_df = docs.select(
        "doc_id", F.struct("*").alias("row"), F.xxhash64(metadata_json).alias("tie")
    )
    return packed_df.withColumn("place", row_number).where("place = 1").select("row.*")


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc_id`` flagged as ``kept`` in ``decisions_df``."""
    retained_df = docs.join(
        decisions_df.where("kept").select("doc_id"), "doc_id", "left_semi"
    )
    return deduplicate_by_id(retained_df.select(*map(quoted, docs.columns)))


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so that names containing dots resolve literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` equals ``fold``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash ``seed`` and ``columns`` to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` on shared storage and clean up its upstream shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _MATERIALIZE_CONF}
    try:
        for key, value in _MATERIALIZE_CONF.items():
            conf.set(key, value)
        return materialize(df)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``CHUNK_BYTES``, unless the session already sets a limit.

    Intermediate arrays are many times larger than the input text. A single text above the limit is not split.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(CHUNK_BYTES))


def map_chunks(
    df: DataFrame, func: Callable[[Chunks], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It receives small Arrow batches and yields columns matching ``schema``."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Chunks) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(columns, names=arrow_schema.names).cast(arrow_schema)
        # The Python worker is reused across tasks, and Arrow's pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def compute_histogram(
    df: DataFrame, get_bins: Callable[[pa.RecordBatch], np.ndarray], num_bins: int
) -> np.ndarray:
    """Count how often each bin index below ``num_bins`` occurs in ``get_bins(chunk)``, across all rows of ``df``."""

    def count_partition(chunks: Chunks) -> np.ndarray:
        counts = np.zeros(num_bins, np.int64)
        for chunk in chunks:
            np.add.at(counts, get_bins(chunk), 1)
        return counts

    return sum_partition_vectors(df, count_partition, num_bins)


def sum_partition_vectors(
    df: DataFrame, func: Callable[[Chunks], np.ndarray], size: int
) -> np.ndarray:
    """Sum the integer vectors of length ``size`` that ``func`` computes for each partition.

    Indices are assigned round-robin to shards (``slab``) that separate tasks sum, so the driver collects only one
    vector and a hot index range, such as that of the most frequent tokens, is spread across all tasks.
    """
    # Use an odd count so that each column of a table with a power-of-two width is also spread across shards.
    num_shards = -(-size // SLAB_CELLS) | 1

    def split_into_shards(vector: np.ndarray) -> Iterator[Columns]:
        indices = np.flatnonzero(vector).astype(np.int32)
        shard_ids = (indices % num_shards).astype(np.min_scalar_type(num_shards))
        sizes = np.bincount(shard_ids)
        indices = indices[np.argsort(shard_ids, kind="stable")]
        offsets = lengths_to_offsets(sizes[sizes > 0])
        yield [
            np.flatnonzero(sizes),
            to_binary_array(indices, offsets),
            to_binary_array(vector[indices], offsets),
        ]

    def sum_shards(shards: Chunks) -> np.ndarray:
        vector = np.zeros(size, np.int64)
        for shard in shards:
            np.add.at(
                vector,
                to_ragged_bytes(shard["cells"])[0].view(np.int32),
                to_ragged_bytes(shard["values"])[0].view(np.int64),
            )
        return vector

    schema = "slab int, cells binary, values binary"
    partial_sums_df = map_chunks(
        df, lambda chunks: split_into_shards(func(chunks)), schema
    )
    sharded_df = partial_sums_df.repartitionById(num_shards, "slab")
    return sum_shards(
        map_chunks(
            sharded_df, lambda shards: split_into_shards(sum_shards(shards)), schema
        )
        .toArrow()
        .to_batches()
    )


def with_group_rank(
    df: DataFrame, keys: list[str], order_col: str, tiebreakers: list[str]
) -> DataFrame:
    """Add ``group_size`` and each row's zero-based ``rank`` in its group, ordered by ``order_col`` and ``tiebreakers``.

    ``order_col`` must be uniformly distributed over [0, 1). Each group is range-partitioned on it into slices, and only
    the slice counts are gathered in one task, so groups can be arbitrarily large. ``df`` is read twice.
    """
    num_slices = SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("slice", F.floor(F.col(order_col) * num_slices))
    group_window = Window.partitionBy(*keys)
    slice_offset = F.sum("count").over(group_window.orderBy("slice")) - F.col("count")
    slices_df = df.groupBy(*keys, "slice").count()
    slices_df = slices_df.select(
        *keys,
        "slice",
        slice_offset.alias("rank"),
        F.sum("count").over(group_window).alias("group_size")
    )
    rank_in_slice = (
        F.row_number().over(
            Window.partitionBy(*keys, "slice").orderBy(order_col, *tiebreakers)
        )
        - 1
    )
    return (
        df.join(slices_df, [*keys, "slice"])
        .withColumn("rank", F.col("rank") + rank_in_slice)
        .drop("slice")
    )
