"""A causal self-attention language model in NumPy, small enough to train on every token of a corpus.

A single attention head with a learned relative position bias attends over a context window, and its output is added
to the current token's embedding. The output layer is a class-factored softmax (Goodman, "Classes for Fast Maximum
Entropy Training", 2001): the network reweights the class priors and then the member priors within a class. Rare
tokens in a class share one member, whose probability is split by corpus frequency. Probabilities therefore sum to 1
over the full vocabulary, and an untrained network is equivalent to the unigram model.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cargotide.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    lengths_to_row_indices,
)

TOKENS_PER_STEP = 4096
TOKENS_PER_BLOCK = 32
# Logits are clipped to this magnitude so that softmax is stable without subtracting the maximum.
MAX_LOGIT = 20.0


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Each scored token is conditioned on more than ``overlap`` tokens of its ``context`` window."""

    width: int = 16
    context: int = 16
    overlap: int = 4
    classes: int = 32
    members: int = 16
    own_embeddings: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context:
            raise ValueError("the overlap must be shorter than the context")

    @property
    def layout(self) -> list[tuple[int, ...]]:
        """Shapes of the embedding, query, value, class, member and relative position weights."""
        projection_shape = (self.width, self.width)
        embedding_shape = (self.classes + self.own_embeddings, self.width)
        output_shapes = [
            (self.width, self.classes),
            (self.classes, self.width, self.members),
        ]
        return [
            embedding_shape,
            projection_shape,
            projection_shape,
            *output_shapes,
            (self.context,),
        ]

    def unpack(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector into one view per parameter tensor."""
        offsets = lengths_to_offsets([math.prod(shape) for shape in self.layout])
        return [
            weights[start:end].reshape(shape)
            for start, end, shape in zip(offsets, offsets[1:], self.layout)
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        num_weights = sum(math.prod(shape) for shape in self.layout)
        weights = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, num_weights)
            .astype(np.float32)
        )
        *_, class_weights, member_weights, position_bias = self.unpack(weights)
        class_weights[:], member_weights[:], position_bias[:] = 0, 0, 0
        return weights


@dataclass(frozen=True)
class Lexicon:
    """Per-token embedding index, class, member index and unigram probability. The last token is end-of-text."""

    embedding: np.ndarray
    token_class: np.ndarray
    member: np.ndarray
    log_unigram: np.ndarray
    class_shares: np.ndarray
    member_shares: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, config: ModelConfig) -> Self:
        """Cluster tokens into classes using ``counts``, the frequency of each token after each kind of token.

        The most frequent tokens get dedicated embeddings, and the rest use their class embedding. Likewise, the most
        frequent tokens in each class get dedicated member indices, and the rest share the last one.
        """
        totals = counts.sum(axis=1)
        ids_by_frequency = np.argsort(-totals, kind="stable")
        seen_ids = np.flatnonzero(totals)
        context_counts = counts[seen_ids].astype(float)
        class_ids = np.zeros(len(counts), np.int64)
        centroids = counts[ids_by_frequency[: config.classes]] + 0.5
        for _ in range(20):
            class_ids[seen_ids] = (
                context_counts @ np.log(centroids.T / centroids.sum(axis=1))
            ).argmax(axis=1)
            centroids = (
                np.eye(config.classes)[class_ids[seen_ids]].T @ context_counts + 0.5
            )
        embedding_ids = class_ids.copy()
        frequent_ids = ids_by_frequency[: min(config.own_embeddings, len(seen_ids))]
        embedding_ids[frequent_ids] = config.classes + np.arange(len(frequent_ids))
        unigram = (totals + 0.1) / (totals + 0.1).sum()
        member_ids = np.empty_like(class_ids)
        member_ids[np.lexsort((-totals, class_ids))] = concat_ranges(
            0, np.bincount(class_ids)
        ).clip(max=config.members - 1)
        class_priors = np.bincount(class_ids, unigram, config.classes)
        member_priors = np.zeros((config.classes, config.members))
        np.add.at(
            member_priors, (class_ids, member_ids), unigram / class_priors[class_ids]
        )
        priors = (prior.astype(np.float32) for prior in (class_priors, member_priors))
        return cls(
            embedding_ids,
            class_ids.astype(np.min_scalar_type(config.classes)),
            member_ids,
            np.log(unigram),
            *priors
        )

    @property
    def end_id(self) -> int:
        return len(self.embedding) - 1


class _PriorWeightedSoftmax(NamedTuple):
    """Softmax that reweights the priors in ``shares``, with separate ``weights`` for each block of hidden states."""

    hidden: np.ndarray
    weights: np.ndarray
    shares: np.ndarray
    boosts: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, hidden: np.ndarray, weights: np.ndarray, priors: np.ndarray) -> Self:
        # Tokens are rows of fixed-size blocks, so floating-point rounding is independent of position in the batch.
        exp_logits = _exp_in_place(hidden @ weights)
        return cls(hidden, weights, priors, exp_logits, exp_logits @ priors[..., None])

    def boost(self, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the ratio of predicted to prior probability for the target in each of ``rows``."""
        return self.boosts.take(
            rows * self.boosts.shape[-1] + targets
        ) / self.totals.take(rows)

    def gradients(
        self, rows: np.ndarray, targets: np.ndarray, target_priors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return negative log-likelihood gradients for the hidden states and per-block weights. Overwrites ``boosts``.

        ``target_priors`` holds the prior probabilities of ``targets``. Rows not in ``rows`` are ignored as padding.
        """
        normalizers = self.totals.take(rows)
        scale = np.zeros_like(self.totals)
        scale.ravel()[rows] = 1 / normalizers
        scale = scale.repeat(self.hidden.shape[-1], axis=-1)
        self.boosts.ravel()[rows * self.boosts.shape[-1] + targets] -= (
            normalizers / target_priors
        )
        priors = self.shares[..., None, :]
        d_hidden = self.boosts @ np.ascontiguousarray((self.weights * priors).mT)
        d_hidden *= scale
        scale *= self.hidden
        return d_hidden.reshape(-1, d_hidden.shape[-1]), scale.mT @ self.boosts * priors


class AttentionModel:
    """Language model backed by a flat weight vector, which :meth:`learn` updates in place."""

    def __init__(
        self, config: ModelConfig, lexicon: Lexicon, weights: np.ndarray
    ) -> None:
        self.shape = config
        self.lexicon = lexicon
        self.weights = weights
        (
            self._embeddings,
            self._query,
            self._value,
            self._classes,
            self._members,
            self._distance,
        ) = config.unpack(weights)
        positions = np.arange(config.context)
        self._back = np.abs(positions[:, None] - positions)

    def score(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text in a ragged array. Texts are scored independently.

        Each sliding window scores only the tokens after its overlap. Texts are left-padded with end-of-text tokens.
        """
        context = self.shape.context
        overlap = self.shape.overlap
        lengths = np.diff(offsets)
        stride = context - overlap
        window_counts = -(-lengths // stride)
        padded_offsets = lengths_to_offsets(overlap + 1 + window_counts * stride)
        padded_ids = np.full(padded_offsets[-1], self.lexicon.end_id, token_ids.dtype)
        padded_ids[concat_ranges(padded_offsets[:-1] + overlap + 1, lengths)] = (
            token_ids
        )
        window_starts = (
            np.repeat(padded_offsets[:-1], window_counts)
            + concat_ranges(0, window_counts) * stride
        )
        # Pad the last batch to full size, because a matrix product of a different shape would round differently.
        batch_size = TOKENS_PER_STEP // context
        batches = np.pad(window_starts, (0, -len(window_starts) % batch_size)).reshape(
            -1, batch_size
        )
        windows = sliding_window_view(padded_ids, context + 1)
        log_probs = np.concatenate(
            [self.log_probabilities(windows[batch], overlap) for batch in batches]
        )
        log_probs = log_probs[: len(window_starts)]
        score_offsets = lengths_to_offsets(window_counts * stride)
        log_probs.ravel()[
            concat_ranges(
                score_offsets[:-1] + lengths, window_counts * stride - lengths
            )
        ] = 0
        return row_sums(log_probs.ravel(), score_offsets) / math.log(10)

    def log_probabilities(self, windows: np.ndarray, skip: int = 0) -> np.ndarray:
        """Return natural log probabilities for tokens after the first ``skip + 1`` in rows of ``context + 1`` ids."""
        *_, hidden = self._forward(self.lexicon.embedding.take(windows[:, :-1]), skip)
        targets = windows[:, skip + 1 :]
        class_ids = self.lexicon.token_class.take(targets).ravel()
        member_ids = self.lexicon.member.take(targets).ravel()
        member_softmax, positions, _ = self._member_choice(hidden, class_ids)
        class_softmax = _PriorWeightedSoftmax.of(
            hidden, self._classes, self.lexicon.class_shares
        )
        ratios = class_softmax.boost(
            np.arange(targets.size), class_ids
        ) * member_softmax.boost(positions, member_ids)
        return self.lexicon.log_unigram.take(targets) + np.log(ratios).reshape(
            targets.shape
        )

    def learn(
        self, token_ids: np.ndarray, lr_range: tuple[float, float], seed: int
    ) -> None:
        """Train for one epoch with Adam on shuffled windows, with a linear learning rate schedule over ``lr_range``."""
        context = self.shape.context
        batch_size = TOKENS_PER_STEP // self.shape.context
        padded_ids = np.pad(
            token_ids,
            (1, -len(token_ids) % context),
            constant_values=self.lexicon.end_id,
        )
        windows = sliding_window_view(padded_ids, context + 1)[::context]
        order = np.random.default_rng(seed).permutation(len(windows))
        exp_avg = np.zeros_like(self.weights)
        exp_avg_sq = np.zeros_like(self.weights)
        for step, lr in enumerate(
            np.linspace(*lr_range, -(-len(order) // batch_size)).tolist(), 1
        ):
            # The epsilon keeps the moment estimates of unused weights out of the slow subnormal range.
            gradient = (
                self.gradient(
                    windows[order[(step - 1) * batch_size : step * batch_size]]
                )
                + 1e-15
            )
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            self.weights -= (
                lr
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
                * exp_avg
                / (np.sqrt(exp_avg_sq) + 1e-3)
            )

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood (the negated sum of :meth:`log_probabilities`)."""
        embedding_ids = self.lexicon.embedding.take(windows[:, :-1])
        inputs, keys, queries, attention, attn_output, hidden = self._forward(
            embedding_ids, 0
        )
        gradient = np.zeros_like(self.weights)
        width = self.shape.width
        (
            d_embeddings,
            d_query_proj,
            d_value_proj,
            d_classes,
            d_members,
            d_position_bias,
        ) = self.shape.unpack(gradient)

        d_hidden, d_classes[:], d_members[:] = self._output_gradients(
            hidden, windows[:, 1:].ravel()
        )
        d_value_proj[:] = attn_output.T @ d_hidden
        d_attn_output = (d_hidden @ self._value.T).reshape(inputs.shape)
        d_scores = d_attn_output @ keys
        d_scores *= attention
        d_scores -= attention * self._row_totals(d_scores)
        d_position_bias[:] = np.bincount(
            self._back.ravel(), d_scores.sum(axis=0).ravel()
        )
        d_queries = (d_scores @ inputs).reshape(-1, width)
        d_query_proj[:] = inputs.reshape(-1, width).T @ d_queries
        d_inputs = (d_hidden + d_queries @ self._query.T).reshape(inputs.shape)
        d_inputs += attention.mT @ d_attn_output
        d_inputs += d_scores.mT @ queries
        flat_indices = (
            np.arange(d_embeddings.size)
            .reshape(d_embeddings.shape)
            .take(embedding_ids, axis=0)
        )
        np.add.at(d_embeddings.ravel(), flat_indices.ravel(), d_inputs.ravel())
        return gradient

    def _forward(self, embedding_ids: np.ndarray, skip: int) -> tuple[np.ndarray, ...]:
        inputs = self._embeddings.take(embedding_ids, axis=0)
        keys = np.ascontiguousarray(inputs.mT)
        residual = inputs[:, skip:].reshape(-1, self.shape.width)
        queries = (residual @ self._query).reshape(
            len(embedding_ids), -1, self.shape.width
        )
        attention = _exp_in_place(queries @ keys)
        attention *= np.tril(np.exp(self._distance)[self._back])[skip:]
        attention /= self._row_totals(attention)
        attn_output = (attention @ inputs).reshape(residual.shape)
        return (
            inputs,
            keys,
            queries,
            attention,
            attn_output,
            residual + attn_output @ self._value,
        )

    def _member_choice(
        self, hidden: np.ndarray, class_ids: np.ndarray
    ) -> tuple[_PriorWeightedSoftmax, np.ndarray, np.ndarray]:
        """Group tokens into single-class blocks; return the within-class softmax, token positions and block classes."""
        class_counts = np.bincount(class_ids)
        block_counts = -(-class_counts // TOKENS_PER_BLOCK)
        block_classes = lengths_to_row_indices(block_counts)
        positions = np.empty(len(class_ids), np.int64)
        positions[np.argsort(class_ids, kind="stable")] = concat_ranges(
            lengths_to_offsets(block_counts)[:-1] * TOKENS_PER_BLOCK, class_counts
        )
        token_indices = np.zeros((len(block_classes), TOKENS_PER_BLOCK), np.int64)
        token_indices.ravel()[positions] = np.arange(len(class_ids))
        weights = self._members.take(block_classes, axis=0)
        priors = self.lexicon.member_shares.take(block_classes, axis=0)
        return (
            _PriorWeightedSoftmax.of(
                hidden.take(token_indices, axis=0), weights, priors
            ),
            positions,
            block_classes,
        )

    def _output_gradients(
        self, hidden: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the output layer's gradients for the hidden states, class weights and member weights."""
        lexicon = self.lexicon
        class_ids = lexicon.token_class.take(targets)
        member_ids = lexicon.member.take(targets)
        class_softmax = _PriorWeightedSoftmax.of(
            hidden, self._classes, lexicon.class_shares
        )
        d_hidden, d_classes = class_softmax.gradients(
            np.arange(len(targets)), class_ids, lexicon.class_shares.take(class_ids)
        )
        member_softmax, positions, block_classes = self._member_choice(
            hidden, class_ids
        )
        d_block_hidden, d_block_weights = member_softmax.gradients(
            positions, member_ids, lexicon.member_shares[class_ids, member_ids]
        )
        d_hidden += d_block_hidden.take(positions, axis=0)
        class_one_hot = np.eye(self.shape.classes, dtype=d_block_weights.dtype).take(
            block_classes, axis=1
        )
        return d_hidden, d_classes, np.tensordot(class_one_hot, d_block_weights, 1)

    def _row_totals(self, scores: np.ndarray) -> np.ndarray:
        """Return row sums broadcast to the input shape. For rows this short, matmul is much faster than ``sum``."""
        ones = np.ones(self._back.shape, scores.dtype)
        return (scores.reshape(-1, len(ones)) @ ones).reshape(scores.shape)


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    if logits.max() > MAX_LOGIT or logits.min() < -MAX_LOGIT:
        np.clip(logits, -MAX_LOGIT, MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)
