"""Token shards in training order: fixed-length sequences, shuffled by a keyed permutation, in fixed-stride files.

Documents are ordered by a keyed hash, concatenated into one token stream and split into sequences. A Feistel network
with cycle-walking (Black and Rogaway, 2002) maps each sequence id to its slot without a lookup table or a sort. Each
shard holds a range of slots, so a trainer reads the files sequentially and can resume at any slot with one seek.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargotide.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from cargotide.llm.corpus import (
    SLICES_PER_TASK,
    Chunks,
    Columns,
    map_chunks,
    materialize_and_cleanup,
    select_texts,
    uniform,
)
from cargotide.llm.tokens import Tokenizer, get_id_dtype, tokenize, append_end_token
from cargotide.operators.joins import look_up, get_shuffle_partitions
from cargotide.sources.folders import Folder

FEISTEL_ROUNDS = 8
MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of ``range(size)`` that can be computed and inverted for each index independently."""

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def backward(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(slots, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return mix64(
            np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO
            + np.uint64(self.key % (1 << 64))
        )

    def _walk(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network until each value is below ``size``, since its domain is the next power of four."""
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        values = indices.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} have a place")
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a shard directory, stored in that directory as ``manifest.json``."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: int

    @classmethod
    def of(cls, folder: str) -> Self:
        filesystem, path = _resolve_filesystem(folder)
        with filesystem.open_input_stream(f"{path}/{MANIFEST}") as manifest:
            return cls(**json.load(manifest))

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> Permutation:
        return Permutation(self.sequences, self.key)

    @staticmethod
    def file_name(shard: int) -> str:
        return f"shard-{shard:07d}.bin"


def write_training_shards(
    docs: DataFrame,
    output_dir: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: int = 0,
    waves: int = 3,
    keep_order: bool = False,
) -> DataFrame:
    """Write shards, their manifest and their index to ``<output_dir>/tokens``, and return the index.

    The index has one row per sequence: ``slot, sequence_id, shard, byte_offset, n_tokens, ids_crc32``, the ``doc_ids``
    it contains, and the ``doc_starts`` offsets where they begin or continue. Each text is followed by the end token id
    ``tokenizer.size``, which also pads the last sequence. A null or empty text produces only that id. Duplicate rows
    and rows with a null id are written like any other.

    The files depend only on the rows and ``key``, regardless of input partitioning or order. With ``keep_order``, rows
    are concatenated in input order instead, which keeps adjacent rows together and saves one shuffle of the tokens.

    The shards are written in ``waves`` passes, each of which shuffles only its own tokens. The directory is published
    once complete, and any existing one is moved to ``_previous``. It must be on storage accessible to ``pyarrow.fs``.
    """
    spark, end_id = docs.sparkSession, tokenizer.size
    schema = "part int, start long, length long, doc_id long, ids binary"
    tokens = map_chunks(select_texts(docs), partial(_tokenize, tokenizer), schema)
    tokens = materialize_and_cleanup(
        tokens if keep_order else _partition_by_keyed_hash(tokens, key)
    )
    # One row per input partition, or per range of the keyed hash.
    parts = tokens.groupBy("part").agg(F.sum("length").alias("tokens"))
    parts = materialize_and_cleanup(
        parts.withColumn(
            "before", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
        )
    )
    total_tokens = parts.agg(F.sum("tokens")).first()[0] or 0
    layout = ShardLayout(
        total_tokens,
        sequence_length,
        sequences_per_shard,
        get_id_dtype(end_id),
        end_id,
        key,
    )
    token_stream = look_up(tokens, parts, ["part"], "start").selectExpr(
        "before + start as start", "doc_id", "ids"
    )

    with Folder(spark, output_dir).replacing("tokens") as staging_dir:
        folder = Folder(spark, staging_dir)
        folder.create()
        waves = max(1, min(waves, layout.shards))
        wave_indexes = [
            materialize_and_cleanup(
                _write_wave(token_stream, folder.uri, layout, wave, waves)
            )
            for wave in range(waves)
        ]
        index = reduce(DataFrame.union, wave_indexes)
        index.write.parquet(f"{staging_dir}/index")
        folder.write_text(MANIFEST, json.dumps(asdict(layout)))
    return spark.read.schema(index.schema).parquet(f"{output_dir}/tokens/index")


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a shard directory's sequences in training order, starting at ``first_slot``. Needs no Spark session."""
    layout = ShardLayout.of(folder)
    filesystem, path = _resolve_filesystem(folder)
    first_shard, slot_offset = divmod(
        min(first_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.shards):
        with filesystem.open_input_file(f"{path}/{layout.file_name(shard)}") as file:
            file.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _tokenize(tokenizer: Tokenizer, chunks: Chunks) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    chunk_start = 0
    for chunk, id_lists in tokenize(chunks, tokenizer):
        ids, offsets = append_end_token(
            id_lists, tokenizer.size, get_id_dtype(tokenizer.size)
        )
        partition_ids = np.full(chunk.num_rows, partition_id)
        yield [
            partition_ids,
            chunk_start + offsets[:-1],
            np.diff(offsets),
            chunk["doc_id"],
            to_binary_array(ids, offsets),
        ]
        chunk_start += len(ids)


def _partition_by_keyed_hash(tokens: DataFrame, key: int) -> DataFrame:
    """Assign ``part`` by hash range, so that the token stream is the same for any number of partitions."""
    n_slices = SLICES_PER_TASK * get_shuffle_partitions(tokens.sparkSession)
    hashed = tokens.withColumn("draw", uniform(key % (1 << 63), "doc_id", "ids"))
    partitioned = hashed.withColumn("part", F.floor(F.col("draw") * n_slices))
    window = Window.partitionBy("part").orderBy("draw", "doc_id", "ids")
    end_offset = F.sum("length").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn("start", end_offset - F.col("length")).drop("draw")


def _write_wave(
    token_stream: DataFrame, folder: str, layout: ShardLayout, wave: int, waves: int
) -> DataFrame:
    """Write the shards where ``shard % waves == wave``, using one task per shard."""
    fragment_schema = "slot long, offset int, doc_id long, ids binary"
    fragments = map_chunks(
        token_stream,
        partial(_split_into_fragments, layout, wave, waves),
        fragment_schema,
    )
    partition_id = F.expr(f"cast(slot div {layout.sequences_per_shard * waves} as int)")
    by_shard = fragments.repartitionById(
        max(1, -(-layout.shards // waves)), partition_id
    )
    index_schema = (
        "slot long, sequence_id long, shard int, byte_offset long, n_tokens int, ids_crc32 long,"
        " doc_ids array<long>, doc_starts array<int>"
    )
    return map_chunks(by_shard, partial(_write_shard, folder, layout), index_schema)


def _split_into_fragments(
    layout: ShardLayout, wave: int, waves: int, chunks: Chunks
) -> Iterator[Columns]:
    """Split documents at sequence boundaries and yield the fragments that belong to this wave."""
    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize
    for chunk in chunks:
        data, offsets = to_ragged_bytes(chunk["ids"])
        doc_starts = chunk["start"].to_numpy()
        n_fragments = (
            (doc_starts + np.diff(offsets) // itemsize - 1) // seq_len
            - doc_starts // seq_len
            + 1
        )
        rows = lengths_to_row_indices(n_fragments)
        sequence_ids = concat_ranges(doc_starts // seq_len, n_fragments)
        fragment_starts = np.maximum(doc_starts[rows], sequence_ids * seq_len)
        ids = to_binary_array(
            data,
            np.append(
                offsets[rows] + (fragment_starts - doc_starts[rows]) * itemsize,
                len(data),
            ),
        )
        slots = layout.permutation.forward(sequence_ids)
        in_wave = np.flatnonzero(slots // layout.sequences_per_shard % waves == wave)
        yield [
            slots[in_wave],
            fragment_starts[in_wave] % seq_len,
            chunk["doc_id"].take(rows[in_wave]),
            ids.take(in_wave),
        ]


def _write_shard(folder: str, layout: ShardLayout, chunks: Chunks) -> Iterator[Columns]:
    """Write one shard idempotently: each task attempt writes the same bytes to a hidden file, then renames it."""
    records = np.full(
        (layout.sequences_per_shard, layout.sequence_length),
        layout.end_id,
        layout.dtype,
    )
    metadata_batches = []
    for chunk in chunks:
        for slot, offset, id_bytes in zip(
            *(chunk[name].to_pylist() for name in ("slot", "offset", "ids"))
        ):
            ids = np.frombuffer(id_bytes, layout.dtype)
            records[slot % len(records), offset : offset + len(ids)] = ids
        metadata_batches.append(
            chunk.drop_columns("ids").take(np.arange(chunk.num_rows))
        )
    if not metadata_batches:
        return
    fragments = pa.Table.from_batches(metadata_batches).sort_by(
        [("slot", "ascending"), ("offset", "ascending")]
    )
    slots, counts = np.unique(fragments["slot"].to_numpy(), return_counts=True)
    shard, records = int(slots[0]) // len(records), records[: len(slots)]
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(records.tobytes())
    filesystem.move(temp_path, f"{path}/{layout.file_name(shard)}")
    sequence_ids = layout.permutation.backward(slots)
    yield [
        slots,
        sequence_ids,
        np.full(len(slots), shard),
        np.arange(len(slots)) * layout.stride,
        np.minimum(
            layout.sequence_length,
            layout.tokens - sequence_ids * layout.sequence_length,
        ),
        np.array([zlib.crc32(record) for record in records]),
        *(
            to_list_array(fragments[name].combine_chunks(), lengths_to_offsets(counts))
            for name in ("doc_id", "offset")
        ),
    ]
