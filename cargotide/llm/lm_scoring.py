"""Document scoring with a self-attention language model trained on the corpus.

The text is read once and stored as subword ids. Training runs exactly one epoch of local SGD: documents are
hash-partitioned into slices, each task updates the current weights on its slice, and the results are averaged after
each of a few rounds. Only weights and token counts are collected to the driver, and both have a fixed size. Slice
assignment depends only on the data, so the model is independent of the input partitioning.

A word unigram model with exact counts, which stay distributed, provides a baseline score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargotide.llm.arrays import (
    TextSegments,
    to_binary_array,
    to_ragged_bytes,
    row_sums,
    split_words,
)
from cargotide.llm.attention import Lexicon, AttentionModel, ModelConfig
from cargotide.llm.bpe import BytePairTokenizer
from cargotide.llm.corpus import (
    Chunks,
    Columns,
    compute_histogram,
    map_chunks,
    materialize_and_cleanup,
    sum_partition_vectors,
    select_texts,
)
from cargotide.llm.tokens import get_id_dtype, group_chunks, append_end_token

WORD_SMOOTHING = 0.1
# Token classes are derived from bigram counts, with the preceding token bucketed into this many groups.
CONTEXT_GROUPS = 64
# Weights are quantized to integer multiples of this before averaging, so summation order does not affect the result.
WEIGHT_UNIT = 2.0**-20

_ROW_SCHEMA = (
    "stretch long,"
    " doc struct<doc_id: long, held_out: boolean, n_tokens: long, n_subwords: long, words: binary, ids: binary>,"
    " word struct<text: string, number: int, count: long>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Local SGD settings. The first slice trains alone as a warm start, so the others share aligned representations."""

    tokens_per_slice: int = 2_000_000
    averaging_steps: int = 3
    first_rate: float = 0.02
    last_rate: float = 0.002
    seed: int = 0


def score_documents(
    docs: DataFrame,
    vocabulary: BytePairTokenizer,
    held_out: Column,
    shape: ModelConfig = ModelConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, and score every row.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The output columns are:

    - ``doc_id`` and ``held_out``
    - ``n_tokens``: words plus the end token; ``n_known``: those seen in training; ``train_tokens``: the training total
    - ``base_score``: the log10 probability under the word unigram model, with additive smoothing of 0.1
    - ``score``: the log10 probability of the text's ``n_subwords`` ids under the attention model

    A null or empty text contains only the end token. Duplicate rows and rows with a null id are counted and scored
    like any other. With no training rows, the attention model predicts a uniform distribution over ids.
    """
    texts = select_texts(docs, held_out.eqNullSafe(True).alias("held_out"))
    encoded = materialize_and_cleanup(
        map_chunks(texts, partial(_encode_chunk_groups, vocabulary), _ROW_SCHEMA)
    )
    documents = encoded.where(F.col("doc.n_tokens").isNotNull()).select(
        "stretch", "doc.*"
    )
    words = encoded.where(F.col("word.number").isNotNull()).select("stretch", "word.*")
    model = train_network(
        documents.where(~F.col("held_out")), vocabulary.size, shape, training
    )
    return _with_base_scores(documents, words, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def train_network(
    documents: DataFrame, end_id: int, shape: ModelConfig, training: TrainingConfig
) -> AttentionModel:
    """Train on ``doc_id, n_subwords, ids``, where ``ids`` are packed and end with ``end_id``, the largest id."""
    dtype = get_id_dtype(end_id)

    def get_bigram_bins(chunk: pa.RecordBatch) -> np.ndarray:
        ids = to_ragged_bytes(chunk["ids"])[0].view(dtype)
        return ids.astype(np.int64) * CONTEXT_GROUPS + (
            np.roll(ids, 1) & (CONTEXT_GROUPS - 1)
        )

    bigram_counts = compute_histogram(
        documents.select("ids"), get_bigram_bins, (end_id + 1) * CONTEXT_GROUPS
    )
    lexicon = Lexicon.of(bigram_counts.reshape(-1, CONTEXT_GROUPS), shape)
    weights = shape.initial_weights(training.seed)
    num_slices = math.ceil(bigram_counts.sum() / training.tokens_per_slice)
    bounds = sorted(
        {
            0,
            *np.linspace(min(1, num_slices), num_slices, training.averaging_steps + 1)
            .astype(int)
            .tolist(),
        }
    )
    rates = np.geomspace(training.first_rate, training.last_rate, len(bounds)).tolist()
    hashed = documents.select(
        "ids", F.xxhash64(F.lit(training.seed), "doc_id", "n_subwords").alias("draw")
    )
    for step, (start, end) in enumerate(zip(bounds, bounds[1:])):
        partition_id = (F.pmod("draw", F.lit(num_slices)) - start).cast("int")
        partitioned = hashed.where(
            partition_id.between(0, end - start - 1)
        ).repartitionById(end - start, partition_id)
        train_fn = partial(
            _train_slice,
            shape,
            lexicon,
            weights,
            (rates[step], rates[step + 1]),
            training.seed,
        )
        *weight_sums, num_models = sum_partition_vectors(
            partitioned.sortWithinPartitions("draw", "ids"), train_fn, len(weights) + 1
        )
        if num_models:
            weights = (np.array(weight_sums) * WEIGHT_UNIT / num_models).astype(
                np.float32
            )
    return AttentionModel(shape, lexicon, weights)


def _train_slice(
    shape: ModelConfig,
    lexicon: Lexicon,
    weights: np.ndarray,
    rates: tuple[float, float],
    seed: int,
    chunks: Chunks,
) -> np.ndarray:
    """Train on one slice and return the quantized weights followed by a count of 1, or all zeros if it is empty."""
    id_arrays = [
        to_ragged_bytes(chunk["ids"])[0].view(get_id_dtype(lexicon.end_id))
        for chunk in chunks
    ]
    if not id_arrays:
        return np.zeros(len(weights) + 1, np.int64)
    model = AttentionModel(shape, lexicon, weights.copy())
    model.learn(np.concatenate(id_arrays), rates, seed)
    return np.append(np.rint(model.weights / WEIGHT_UNIT).astype(np.int64), 1)


def _encode_chunk_groups(
    vocabulary: BytePairTokenizer, chunks: Chunks
) -> Iterator[Columns]:
    """Yield a row per document and per distinct word of each chunk group (``stretch``). Word ids are group-local."""

    def split_lowercase(texts: pa.Array) -> TextSegments:
        return split_words(pc.ascii_lower(texts.cast(pa.string())))

    for group_id, group in enumerate(
        group_chunks(chunks, split_lowercase), TaskContext.get().partitionId() << 32
    ):
        subwords = vocabulary.encode(
            pc.binary_join_element_wise(" ", group.distinct, "")
        )
        counts = np.zeros(len(group.distinct), np.int64)
        for chunk, words, group_word_ids in group.chunks:
            word_ids = group_word_ids[words.index]
            lengths = np.diff(words.offsets)
            np.add.at(
                counts,
                word_ids[
                    np.repeat(
                        ~chunk["held_out"].to_numpy(zero_copy_only=False), lengths
                    )
                ],
                1,
            )
            ids, offsets = append_end_token(
                words.expand(subwords.take(group_word_ids)),
                vocabulary.size,
                get_id_dtype(vocabulary.size),
            )
            fields = {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": lengths + 1,
                "n_subwords": np.diff(offsets),
                "words": to_binary_array(word_ids, words.offsets),
                "ids": to_binary_array(ids, offsets),
            }
            yield [
                np.full(len(lengths), group_id),
                pa.record_batch(fields).to_struct_array(),
                pa.nulls(len(lengths)),
            ]
        words = pa.table(
            {"text": group.distinct, "number": np.arange(len(counts)), "count": counts}
        )
        for batch in words.to_batches(1 << 16):
            yield [
                np.full(batch.num_rows, group_id),
                pa.nulls(batch.num_rows),
                batch.to_struct_array(),
            ]


def _with_base_scores(
    documents: DataFrame, words: DataFrame, model: AttentionModel
) -> DataFrame:
    """Add the model and unigram scores, cogrouping each chunk group with the corpus counts of its own words.

    Skew is bounded because even the most frequent word has only one row per chunk group.
    """
    word_window = Window.partitionBy("text")
    is_first = (F.col("stretch") == F.min("stretch").over(word_window)).alias(
        "is_first"
    )
    counts = words.select(
        "stretch", "number", F.sum("count").over(word_window).alias("count"), is_first
    )
    counts = materialize_and_cleanup(counts.where("count > 0"))
    vocab_size, train_tokens = (
        counts.where("is_first").agg(F.count("*"), F.zeroifnull(F.sum("count"))).first()
    )
    num_end_tokens = documents.where(~F.col("held_out")).count()
    vocab_size, train_tokens = (
        vocab_size + (num_end_tokens > 0),
        train_tokens + num_end_tokens,
    )
    dtype = np.dtype(get_id_dtype(model.lexicon.end_id))

    def with_model_score(chunks: Chunks) -> Iterator[Columns]:
        for chunk in chunks:
            data, offsets = to_ragged_bytes(chunk["ids"])
            yield [
                *chunk.drop_columns("ids").columns,
                model.score(data.view(dtype), offsets // dtype.itemsize),
            ]

    def with_base_score(scored: pa.Table, word_counts: pa.Table) -> pa.Table:
        data, offsets = to_ragged_bytes(scored["words"].combine_chunks())
        word_ids = data.view(np.int32)
        offsets = offsets // 4
        counts_by_id = np.zeros(word_ids.max(initial=0) + 2, np.int64)
        counts_by_id[word_counts["number"].to_numpy()], counts_by_id[-1] = (
            word_counts["count"].to_numpy(),
            num_end_tokens,
        )
        log_probs = np.log10(
            (counts_by_id + WORD_SMOOTHING)
            / (train_tokens + WORD_SMOOTHING * (vocab_size + 1))
        )
        n_known = row_sums((counts_by_id > 0)[word_ids], offsets) + (num_end_tokens > 0)
        scored = scored.drop_columns(["stretch", "words"]).append_column(
            "n_known", pa.array(n_known)
        )
        return scored.append_column(
            "base_score",
            pa.array(row_sums(log_probs[word_ids], offsets) + log_probs[-1]),
        )

    doc_schema = "doc_id long, held_out boolean, n_tokens long, n_subwords long"
    scored = map_chunks(
        documents,
        with_model_score,
        f"stretch long, {doc_schema}, words binary, score double",
    )
    cogrouped = scored.groupBy("stretch").cogroup(
        counts.drop("is_first").groupBy("stretch")
    )
    result = cogrouped.applyInArrow(
        with_base_score, f"{doc_schema}, score double, n_known long, base_score double"
    )
    return result.withColumn("train_tokens", F.lit(train_tokens).cast("long"))
