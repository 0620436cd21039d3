"""Exact deduplication using deterministic block naming, based on Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer content id (``name``).
Adjacent ids are then paired and the pairs assigned ids in the same way, halving each document until one id remains.
Ids come from comparing contents, so they cannot collide. The text is shuffled once; each later level shuffles half as
many ids as the one before.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargotide.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    concat_ranges,
    lengths_to_row_indices,
)
from cargotide.llm.corpus import (
    Chunks,
    Columns,
    drop_null_ids,
    map_chunks,
    materialize_and_cleanup,
    select_texts,
)
from cargotide.operators.joins import (
    SAMPLES_PER_TASK,
    SkewedKeys,
    salted_join,
    get_shuffle_partitions,
)

# The digest distinguishes different texts that share a doc_id. It is never compared across documents.
_DOCUMENT_COLUMNS = ["doc_id", "sha256"]


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, sha256`` for every document, including the duplicates to drop.

    Texts are duplicates if they are identical after ASCII lowercasing, and the largest id in each group is kept. Null
    and empty texts form one group. ``sha256`` is the binary digest of the lowercased text. Duplicate rows count as one
    document, an id with several texts gets one row per text, and rows with a null id are excluded.
    """
    schema = "doc_id long, sha256 binary, cells int, position int, content binary"
    texts_df = select_texts(drop_null_ids(docs))
    # A small sample is enough to detect skewed blocks that would overload a single task.
    fraction = min(
        1.0,
        SAMPLES_PER_TASK
        * get_shuffle_partitions(docs.sparkSession)
        / max(1, texts_df.count()),
    )
    cells_df = map_chunks(texts_df, partial(_split_into_blocks, block_bytes), schema)
    sample_df = materialize_and_cleanup(
        map_chunks(
            texts_df.sample(fraction, seed=0),
            partial(_split_into_blocks, block_bytes),
            schema,
        )
    )
    identity_dfs = []
    while not identity_dfs or not cells_df.isEmpty():
        pairs_df = materialize_and_cleanup(
            _pair_adjacent_cells(_assign_content_ids(cells_df, sample_df))
        )
        identity = F.struct(
            F.lit(len(identity_dfs)).alias("level"), F.col("content.left").alias("name")
        )
        identity_dfs.append(
            pairs_df.where("is_whole").select(
                *_DOCUMENT_COLUMNS, identity.alias("identity")
            )
        )
        sample_df = cells_df = pairs_df.where(~F.col("is_whole")).drop("is_whole")
    keyed_df = reduce(DataFrame.unionByName, identity_dfs)
    groups_df = keyed_df.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    members_df = salted_join(keyed_df, groups_df, ["identity"], ["doc_id"])
    return members_df.select("doc_id", "keep_id", "group_size", is_kept, "sha256")


def _split_into_blocks(block_bytes: int, chunks: Chunks) -> Iterator[Columns]:
    for chunk in chunks:
        data, offsets = to_ragged_bytes(pc.ascii_lower(chunk["text"]))
        digests = pa.array(
            [
                hashlib.sha256(data[start:end]).digest()
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        block_counts = np.maximum(1, -(-np.diff(offsets) // block_bytes))
        rows = lengths_to_row_indices(block_counts)
        positions = concat_ranges(0, block_counts)
        blocks = to_binary_array(
            data, np.append(offsets[rows] + positions * block_bytes, len(data))
        )
        yield [
            chunk["doc_id"].take(rows),
            digests.take(rows),
            block_counts[rows],
            positions,
            blocks,
        ]


def _assign_content_ids(cells_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Add ``name``, a content id that combines the content's hash bucket with its dense rank in that bucket.

    Contents that are skewed in ``sample_df`` are ranked separately, in their own id range. Their ids are broadcast, so
    those cells need not be co-located and are spread across the buckets with their content set to null.
    """
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    content_id = F.shiftleft(F.col("bucket").cast("long"), 32) + rank
    skewed_keys = SkewedKeys.of(sample_df, ["content"])
    if not skewed_keys:
        return cells_df.withColumn("bucket", F.hash("content")).withColumn(
            "name", content_id
        )
    skewed_df = (
        skewed_keys.marked(sample_df)
        .where("_ways > 1")
        .select("content", F.hash("content").alias("bucket"))
        .distinct()
    )
    joined_df = cells_df.join(
        F.broadcast(
            skewed_df.select("content", (content_id + (1 << 31)).alias("name"))
        ),
        "content",
        "left",
    )
    content = F.when(F.isnull("name"), F.col("content"))
    bucket = F.when(F.isnull("name"), F.hash("content")).otherwise(
        F.hash("doc_id", "position")
    )
    return joined_df.withColumns({"bucket": bucket, "content": content}).withColumn(
        "name", F.coalesce("name", content_id)
    )


def _pair_adjacent_cells(cells_df: DataFrame) -> DataFrame:
    """Pair adjacent content ids to form the next level's cells.

    An unpaired last id has a null ``right``. ``is_whole`` marks documents that are reduced to a single id.
    """
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    return cells_df.groupBy(
        *_DOCUMENT_COLUMNS,
        (F.col("cells") == 1).alias("is_whole"),
        F.shiftright(F.col("cells") + 1, 1).alias("cells"),
        F.shiftright("position", 1).alias("position"),
    ).agg(F.struct(left.alias("left"), right.alias("right")).alias("content"))
