"""Tests for quality metrics against a pure Python reference and for likelihood-ratio scoring on held-out labels."""

import math
import random
import re
from collections import Counter

import pytest

from cargotide.llm.corpus import DOCUMENTS, LABELS
from cargotide.llm.quality import fit_log_ratios, score_quality
from cargotide.llm.queries import score_quality_from_labels
from tests.comparison import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    generate_text,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_filters_on_heuristics_only_when_reference_corpus_is_empty(spark):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(75)]
    boundary_cases = [
        words[:49],
        words[:50],
        words + words[:25],
        words[:74] + words[:25],
        ["a"] * 3,
        ["a"] * 4,
    ]
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "A ", "#", "<|", "\n", "\r\n", " "], k=n))
        for n in range(0, 300, 5)
    ]
    records = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *map(" ".join, boundary_cases),
            *noisy_texts,
            generate_text(1, 200_000),
        ]
    )
    records += [records[9], (None, generate_text(2, 60))]
    docs = documents(spark, records)
    scored_df = score_quality(docs, fit_log_ratios(docs, docs.limit(0), buckets=16))
    expected = [
        (
            doc_id,
            *compute_expected_metrics(text),
            not compute_expected_metrics(text)[-1],
            0.0,
        )
        for doc_id, text in records
    ]
    assert rows(scored_df, "doc.doc_id", *METRIC_COLUMNS, "kept", "score") == sort_rows(
        expected
    )
    assert scored_df.select("doc.*").columns == docs.columns


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs = documents(spark, [(1, "good good"), (2, "good bad")])
    scores = rows(
        score_quality(
            docs, fit_log_ratios(docs, docs.where("doc_id = 1"), smoothing=1)
        ),
        "score",
    )
    log_good = math.log(3 / 2.5)
    log_seen = math.log(2 / 1.5)
    log_unseen = math.log(1 / 1.5)
    assert [score for (score,) in scores] == pytest.approx(
        [(log_good + 2 * log_unseen) / 3, (2 * log_good + log_seen) / 3], abs=1e-6
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predicts_held_out_labels_without_python_udfs_or_shuffles(
    spark, data_root, capsys, scale
):
    docs, labels = (
        table.load(spark, str(data_root / scale)) for table in (DOCUMENTS, LABELS)
    )
    scored_df = score_quality_from_labels(docs, labels.where("doc_id % 2 = 0"))
    scored_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    held_out_df = scored_df.select("doc.doc_id", "kept", "base_failed").join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    assert set(rows(held_out_df.where("NOT base_failed"), "quality", "kept")) == {
        (0, False),
        (1, True),
    }
