"""Language identification that models each text as a mixture of languages.

Each language is a multinomial over the hashed byte n-grams of words, which gives every word a likelihood under every
language. Expectation-maximisation (EM) estimates each text's mixture proportions, and languages are added only while
the log-likelihood gain exceeds a penalty. Training shuffles only n-gram counts, and prediction requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargotide.llm.arrays import (
    to_ragged_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    split_words,
)
from cargotide.llm.corpus import (
    Chunks,
    Columns,
    limit_arrow_batch_size,
    map_chunks,
    materialize_and_cleanup,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
MAX_LANGUAGES = 256
EM_STEPS = 12
# Floor on a word's likelihood relative to its best language, since names and loanwords occur in every language.
MIN_LIKELIHOOD = 1e-4
# In scripts without spaces a "word" is a whole phrase, so words are weighted by length in units of this many bytes.
BYTES_PER_WORD = 16
CELLS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in alphabetical order, with each language's log probability for every n-gram bucket."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_profiles(labelled_df: DataFrame, smoothing: float = 0.01) -> LanguageProfiles:
    """Fit n-gram profiles on the rows with non-null ``text`` and ``lang``. Duplicate rows are counted each time.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all buckets. To bound the
    model size, more than ``MAX_LANGUAGES`` distinct labels raise a ``ValueError``.
    """
    valid_df = labelled_df.select("lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    partial_counts_df = map_chunks(
        valid_df, _count_ngrams, "lang string, cell int, count long"
    )
    counts_df = materialize_and_cleanup(
        partial_counts_df.groupBy("lang", "cell").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang for row in counts_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the lang column has more than {MAX_LANGUAGES} values")
    table = counts_df.toArrow()
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    language_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, table["cell"].to_numpy()] = table["count"].to_numpy()
    probabilities = (1 - smoothing) * counts / counts.sum(
        axis=1, keepdims=True
    ) + smoothing / counts.shape[1]
    return LanguageProfiles(languages, np.log(probabilities).astype(np.float32))


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 1.0
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with ``lang_pred``, its share as ``score``, and the full ``mixture``.

    ``mixture`` lists ``lang, share`` for the selected languages by descending share, with ties in alphabetical order.
    Each additional language must improve the log likelihood by ``penalty`` times the log of the word count. Texts that
    are null or contain no letters get ``und`` with a score of 0, as do all texts if ``profiles`` is empty. Only
    ``text`` is read, so duplicate rows and rows with a null id are processed like any other.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<struct<lang: string, share: double>>")
    def predict_mixture(texts: pa.Array) -> pa.Array:
        return _to_mixtures(
            _estimate_language_shares(texts.fill_null(""), profiles, penalty),
            profiles.languages,
        )

    top_language = F.get("mixture", 0)
    return docs.select(
        F.struct("*").alias("doc"), predict_mixture("text").alias("mixture")
    ).select(
        "doc",
        F.coalesce(top_language["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(top_language["share"], F.lit(0.0)).alias("score"),
        "mixture",
    )


@dataclass(frozen=True)
class _Evidence:
    """Word likelihoods (one row per language), word weights and per-text word counts for a batch of texts."""

    likelihoods: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(text_mask, self.lengths)
        return _Evidence(
            self.likelihoods.compress(word_mask, axis=1),
            self.weights[word_mask],
            self.lengths[text_mask],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1], axis=-1)

    def maximise(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return the updated ``shares`` and each text's log likelihood. A share of 0 stays 0."""
        for _ in range(EM_STEPS):
            shares = shares * self.per_text(
                self.likelihoods * (self.weights / self._mixed(shares))
            )
            shares /= shares.sum(axis=0)
        return shares, self.per_text(self.weights * np.log(self._mixed(shares)))

    def _mixed(self, shares: np.ndarray) -> np.ndarray:
        # Flush tiny shares to zero: subnormal arithmetic is very slow and does not affect the result.
        shares = np.where(shares > 1e-12, shares, 0)
        return (np.repeat(shares, self.lengths, axis=1) * self.likelihoods).sum(axis=0)


def _select_languages(evidence: _Evidence, penalty: float) -> np.ndarray:
    """Select languages greedily: start with the best one, then try the top 2, 3, ... of the unrestricted mixture."""
    monolingual_scores = evidence.per_text(
        evidence.weights * np.log(evidence.likelihoods)
    )
    best_shares = (
        np.arange(len(monolingual_scores))[:, None] == monolingual_scores.argmax(axis=0)
    ).astype(np.float32)
    best_scores = monolingual_scores.max(axis=0)
    min_gain = penalty * np.log1p(evidence.per_text(evidence.weights))
    unrestricted_shares, _ = evidence.maximise(np.ones_like(best_shares))
    ranks = np.argsort(np.argsort(-unrestricted_shares, axis=0, kind="stable"), axis=0)
    active_texts = np.arange(len(best_scores))
    for num_languages in range(2, len(monolingual_scores) + 1):
        shares, scores = evidence.maximise(
            (unrestricted_shares * (ranks < num_languages))[:, active_texts]
        )
        improved = scores > best_scores[active_texts] + min_gain[active_texts]
        if not improved.any():
            break
        active_texts = active_texts[improved]
        evidence = evidence.of_texts(improved)
        best_shares[:, active_texts], best_scores[active_texts] = (
            shares[:, improved],
            scores[improved],
        )
    return best_shares.T


def _estimate_language_shares(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> np.ndarray:
    """Return shares with one row per text and one column per language. Texts with no letters get all zeros."""
    shares = np.zeros((len(texts), len(profiles.languages)))
    words = split_words(pc.utf8_lower(texts))
    has_letter = _has_letter(words.distinct)[words.index]
    if not profiles.languages or not has_letter.any():
        return shares
    word_ids = words.index[has_letter]
    lengths = row_sums(has_letter, words.offsets)
    likelihoods = _compute_word_likelihoods(words.distinct, profiles)
    weights = np.ceil(
        pc.binary_length(words.distinct).to_numpy() / BYTES_PER_WORD
    ).astype(np.float32)
    offsets = lengths_to_offsets(lengths)
    nonempty_rows = np.flatnonzero(lengths)
    batch_ids = offsets[nonempty_rows] * len(profiles.languages) // CELLS_PER_STEP
    for batch_rows in np.split(nonempty_rows, np.flatnonzero(np.diff(batch_ids)) + 1):
        batch_word_ids = word_ids[offsets[batch_rows[0]] : offsets[batch_rows[-1] + 1]]
        evidence = _Evidence(
            likelihoods.take(batch_word_ids, axis=1),
            weights[batch_word_ids],
            lengths[batch_rows],
        )
        shares[batch_rows] = _select_languages(evidence, penalty)
    return shares


def _compute_word_likelihoods(
    words: pa.Array, profiles: LanguageProfiles
) -> np.ndarray:
    """Return each word's likelihood per language, relative to its most likely language.

    Each n-gram length covers the word once, so log likelihoods are averaged across lengths.
    """
    log_likelihoods = np.zeros((len(profiles.languages), len(words)), np.float32)
    for buckets, counts in _hash_ngrams(words):
        offsets = lengths_to_offsets(counts)
        for language_index, log_probabilities in enumerate(profiles.log_probabilities):
            log_likelihoods[language_index] += row_sums(
                log_probabilities[buckets], offsets
            )
    return np.exp(
        np.maximum(
            (log_likelihoods - log_likelihoods.max(axis=0)) / MAX_NGRAM_LENGTH,
            np.float32(np.log(MIN_LIKELIHOOD)),
        )
    )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the hash buckets of the space-padded words' byte n-grams and the n-gram count per word."""
    space, separator = (pa.scalar(text, words.type) for text in (" ", ""))
    data, offsets = to_ragged_bytes(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    packed = np.ones(len(data), np.uint64)
    for shift in range(MAX_NGRAM_LENGTH):
        packed = packed << 8 | np.roll(data, -shift)
        counts = np.maximum(np.diff(offsets) - shift, 0)
        yield (
            mix64(packed[concat_ranges(offsets[:-1], counts)]) >> (64 - BUCKET_BITS)
        ).view(np.int64), counts


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)


def _count_ngrams(chunks: Chunks) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for chunk in chunks:
        for language in chunk["lang"].unique():
            words = split_words(
                pc.utf8_lower(chunk["text"].filter(pc.equal(chunk["lang"], language)))
            )
            word_counts = words.counts() * _has_letter(words.distinct)
            for buckets, counts in _hash_ngrams(words.distinct):
                np.add.at(
                    totals[language.as_py()], buckets, np.repeat(word_counts, counts)
                )
    for language, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        yield [
            pa.repeat(language, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets],
        ]


def _to_mixtures(shares: np.ndarray, languages: list[str]) -> pa.ListArray:
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_present = sorted_shares > 0
    labels = pa.array(languages, pa.string()).take(order[is_present])
    entries = pa.StructArray.from_arrays(
        [labels, pa.array(sorted_shares[is_present])], ["lang", "share"]
    )
    return to_list_array(entries, lengths_to_offsets(is_present.sum(axis=1)))
