"""Quality filtering with a hashed n-gram likelihood ratio, using only built-in DataFrame functions.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets models trusted documents and another
the raw corpus, as in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A text's score
is the mean log ratio of the two over its n-grams: about 0 if it is equally likely under both, and strongly negative if
its n-grams are rare in the trusted text. Only bucket counts are shuffled.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.functions.columns import with_pushdown_barrier

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Runs of letters and digits, or of other non-whitespace characters. Case is preserved, as all caps is a quality signal.
TOKEN = r"[\p{L}\p{N}]+|[^\x20\x09-\x0D\p{L}\p{N}]+"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 10_000,
    smoothing: float = 5.0,
    max_trusted: int = 200_000,
) -> list[float]:
    """Return each bucket's log ratio of its probability in the trusted documents to that in all ``docs``.

    ``trusted`` contains ids from ``docs``. Only the ``max_trusted`` ids with the smallest hashes are used, to bound the
    broadcast size; the raw corpus is always counted in full. Raw counts are scaled to the trusted total, and
    ``smoothing`` is added to both counts in each bucket. If there is no trusted text, every log ratio is 0.
    """
    ids = (
        trusted.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(ids.withColumn("trusted", F.lit(True))), "doc_id", "left"
    )
    counts = (
        flagged.select(
            "trusted", F.explode(_ngram_buckets(F.col("text"), buckets)).alias("bucket")
        )
        .groupBy("bucket")
        .agg(F.count("trusted").alias("target"), F.count("*").alias("raw"))
        .collect()
    )
    scale = sum(row.target for row in counts) / max(1, sum(row.raw for row in counts))
    log_ratios = [0.0] * buckets
    for bucket, target_count, raw_count in counts:
        log_ratios[bucket] = math.log(
            (target_count + smoothing) / (raw_count * scale + smoothing)
        )
    return log_ratios


def score_quality(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = -0.2
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its text quality metrics and a ``kept`` flag.

    - ``n_words``: words delimited by ASCII whitespace; ``word_chars``: their total length in code points
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text
    - ``base_failed``: fewer than 50 words, or more than half of them repeated
    - ``score``: the mean log ratio, or 0 if there are no tokens
    - ``kept``: not ``base_failed``, and a score of at least ``threshold``

    Rows are scored independently, including duplicates and rows with a null id. A null text has no words and fails.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.select(F.struct("*").alias("doc"), text.alias("text"))
    tokenized = tokenized.select(
        "*",
        with_pushdown_barrier(
            F.regexp_extract_all("text", F.lit(WORD), 0).alias("words")
        ),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_dup_lines": _let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    score = _mean_log_ratio(F.col("text"), log_ratios).alias("score")
    scored = tokenized.select(
        "doc",
        with_pushdown_barrier(
            *(m.cast("long").alias(name) for name, m in metrics.items()), score
        ),
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("score") >= threshold)}
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` references it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _ngram_buckets(text: Column, buckets: int) -> Column:
    def to_buckets(hashes: Column) -> Column:
        next_hashes = F.slice(hashes, 2, F.size(hashes))
        bigram_buckets = F.transform(
            next_hashes,
            lambda next_hash, i: F.pmod(F.hash(hashes[i], next_hash), buckets),
        )
        return F.concat(
            F.transform(hashes, lambda token_hash: F.pmod(token_hash, buckets)),
            bigram_buckets,
        )

    return _let(
        F.transform(
            F.regexp_extract_all(text, F.lit(TOKEN), 0), lambda token: F.hash(token)
        ),
        to_buckets,
    )


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    # The optimizer constant-folds this single literal into an array; a literal per bucket would take seconds to build.
    lookup = F.split(F.lit(",".join(f"{ratio:.6f}" for ratio in log_ratios)), ",").cast(
        "array<double>"
    )

    def mean(ngrams: Column) -> Column:
        return F.aggregate(
            ngrams, F.lit(0.0), lambda acc, x: acc + lookup[x]
        ) / F.greatest(F.size(ngrams), F.lit(1))

    return _let(_ngram_buckets(text, len(log_ratios)), mean)


def _count_repeated_words(words: Column) -> Column:
    """Count the distinct word positions covered by repeated trigrams. Sorting makes duplicate trigrams adjacent."""
    n_trigrams = F.size(words) - 2
    shifted = [
        F.slice(words, shift + 1, n_trigrams).alias(name)
        for shift, name in enumerate("abc")
    ]
    sorted_trigrams = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), n_trigrams).alias("at"))
    )

    def count_covered_words(trigrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            current, previous = trigrams[i], trigrams[i - 1]
            return (
                (current["c"] == previous["c"])
                & (current["b"] == previous["b"])
                & (current["a"] == previous["a"])
            )

        def get_pair_word_positions(i: Column) -> Column:
            return F.array(
                *(
                    trigrams[i - lag]["at"] + shift
                    for lag in (0, 1)
                    for shift in range(3)
                )
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), n_trigrams - 1), equals_previous
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_pair_word_positions))
            )
        )

    return F.when(
        n_trigrams >= 2, _let(sorted_trigrams, count_covered_words)
    ).otherwise(0)
