"""Tests for the attention model's numerical correctness and for corpus scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargotide.llm.attention import Lexicon, AttentionModel, ModelConfig
from cargotide.llm.bpe import BytePairTokenizer
from cargotide.llm.lm_scoring import TrainingConfig, score_documents
from cargotide.llm.queries import BYTE_VOCABULARY
from cargotide.llm.tokens import resolve_tokenizer_path
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    generate_text,
    split_words,
)

SHAPE = ModelConfig(
    width=4, context=6, overlap=2, classes=3, members=2, own_embeddings=5
)
TOKENS = 9


@pytest.fixture
def network() -> AttentionModel:
    rng = np.random.default_rng(1)
    lexicon = Lexicon.of(rng.integers(0, 50, (TOKENS, 4)), SHAPE)
    return AttentionModel(
        SHAPE, lexicon, rng.normal(0, 0.5, len(SHAPE.initial_weights(0)))
    )


@pytest.fixture(scope="module")
def vocabulary() -> BytePairTokenizer:
    return BytePairTokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))


def test_gradient_matches_finite_differences(network):
    windows = np.random.default_rng(2).integers(0, TOKENS, (5, SHAPE.context + 1))
    gradient = network.gradient(windows)
    loss = -network.log_probabilities(windows).sum()
    for i, derivative in enumerate(gradient):
        network.weights[i] += 1e-7
        assert (
            -network.log_probabilities(windows).sum() - loss
        ) / 1e-7 == pytest.approx(derivative, abs=1e-4)
        network.weights[i] -= 1e-7


def test_next_token_probabilities_sum_to_one_and_attention_is_causal(network):
    windows = np.array([[3, 1, 4, 1, token, 2, 6] for token in range(TOKENS)])
    log_probs = network.log_probabilities(windows)
    assert np.exp(log_probs[:, 3]).sum() == pytest.approx(1)
    assert np.ptp(log_probs[:, :3], axis=0).max() < 1e-12 < np.ptp(log_probs[:, 5])


def test_model_distinguishes_same_class_tokens_by_context():
    config = ModelConfig(classes=1, members=TOKENS)
    model = AttentionModel(
        config, Lexicon.of(np.ones((TOKENS, 1), int), config), config.initial_weights(0)
    )
    cyclic_ids = np.arange(500_000) % (TOKENS - 1)
    window = cyclic_ids[None, : config.context + 1]
    assert np.exp(model.log_probabilities(window)) == pytest.approx(1 / TOKENS)
    model.learn(cyclic_ids, (0.02, 0.002), seed=0)
    assert np.exp(model.log_probabilities(window)).min() > 0.9


def test_overlapping_windows_score_each_token_once(network):
    rng = np.random.default_rng(3)
    stride = SHAPE.context - SHAPE.overlap
    sequences = [rng.integers(0, TOKENS, length) for length in (1, 3, 4, 5, 8, 3_001)]
    expected = []
    for ids in sequences:
        padded = np.pad(ids, (SHAPE.overlap + 1, stride), constant_values=TOKENS - 1)
        windows = [
            padded[pos - pos % stride :][: SHAPE.context + 1] for pos in range(len(ids))
        ]
        log_probs = network.log_probabilities(np.array(windows))
        expected.append(
            sum(row[SHAPE.overlap + pos % stride] for pos, row in enumerate(log_probs))
            / math.log(10)
        )
    assert network.score(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    ) == pytest.approx(expected)


def test_unigram_baseline_matches_reference_and_model_learns_word_order(
    spark, vocabulary
):
    def generate_sentences(seed: int, count: int) -> str:
        rng = random.Random(seed)
        word_choices = (
            ["The", "A"],
            ["red", "old", "big"],
            ["truck", "van"],
            ["left", "took"],
            ["town.", "cargo."],
        )
        return " ".join(
            rng.choice(options) for _ in range(count) for options in word_choices
        )

    clean_text = generate_sentences(0, 50)
    shuffled_text = " ".join(random.Random(0).sample(clean_text.split(), 250))
    records = [
        (-1, clean_text),
        (-2, shuffled_text),
        (-3, generate_text(1, 99)),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    records += [(n, generate_sentences(n, 300)) for n in range(10, 200)] + [
        (200, generate_sentences(1, 40_000)),
        (3, "one"),
    ]
    docs = documents(spark, records)
    training_config = TrainingConfig(tokens_per_slice=200_000, averaging_steps=1)
    scored_df = score_documents(
        docs, vocabulary, F.col("doc_id") < 0, training=training_config
    )

    tokenized = [
        (doc_id, (doc_id or 0) < 0, [*split_words(ascii_lower(text)), None])
        for doc_id, text in records
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total()
    log_probs = [
        sum(
            math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for t in tokens
        )
        for *_, tokens in tokenized
    ]
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            log_prob,
        )
        for (doc_id, held_out, tokens), log_prob in zip(tokenized, log_probs)
    ]
    actual = rows(scored_df)
    assert_same_rows([row[:6] for row in actual], expected)
    per_token = {doc_id: score / n_subwords for doc_id, *_, score, n_subwords in actual}
    assert (
        0 > per_token[-1] > -0.4
        and per_token[-2] < 2 * per_token[-1]
        and per_token[-3] < per_token[-2]
    )
    assert_same_rows(
        rows(
            score_documents(
                docs.repartition(2),
                vocabulary,
                F.col("doc_id") < 0,
                training=training_config,
            )
        ),
        actual,
    )


def test_token_distribution_is_uniform_without_training_data(spark, vocabulary):
    (row,) = score_documents(
        documents(spark, [(1, "two words")]), vocabulary, F.lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0)
    assert row.score == pytest.approx(-3 * math.log10(vocabulary.size + 1))
