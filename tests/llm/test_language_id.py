"""Tests for language identification: mixtures with known proportions and held-out accuracy."""

import zlib

import pytest
from pyspark.sql import functions as F

from cargotide.llm import language_id, queries
from cargotide.llm.corpus import DOCUMENTS, in_fold
from cargotide.llm.language_id import fit_profiles, identify_languages
from tests.comparison import rows
from tests.llm.corpus import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def labelled(spark):
    records = [
        (n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 5)
    ]
    return documents(
        spark,
        [
            *records,
            (90, None, "aa"),
            (91, generate_text(1, 999, "bb"), None),
            (92, "123", "digits"),
        ],
    )


def test_estimates_language_proportions_and_ignores_single_foreign_word(
    spark, labelled
):
    expected_mixtures = [
        {"aa": 1},
        {"bb": 700, "aa": 300},
        {"cc": 100, "aa": 60, "bb": 40},
        {"cc": 300_000, "bb": 100_000},
    ]
    texts = [
        " ".join(generate_text(50, n_words, lang) for lang, n_words in mixture.items())
        for mixture in expected_mixtures
    ]
    texts[0] = f"{generate_text(51, 2_000).upper()} {generate_text(52, 1, 'bb')}"
    actual = rows(
        identify_languages(documents(spark, enumerate(texts)), fit_profiles(labelled)),
        "doc.doc_id",
        "mixture",
    )
    for (_, mixture), word_counts in zip(actual, expected_mixtures, strict=True):
        assert [lang for lang, _ in mixture] == list(word_counts)
        assert dict(mixture) == pytest.approx(
            {lang: n / sum(word_counts.values()) for lang, n in word_counts.items()},
            abs=0.02,
        )


def test_language_is_undetermined_without_letters_or_profiles(spark, labelled):
    records = [
        (1, None),
        (2, ""),
        (3, "12 ½ -- 🚚"),
        (4, "1 жико!"),
        (4, "1 жико!"),
        (None, "kalo"),
    ]
    docs = documents(spark, records)
    columns = ("doc.doc_id", "lang_pred", "score")
    assert rows(identify_languages(docs, fit_profiles(labelled)), *columns) == [
        (None, "aa", 1.0),
        *[(doc_id, "und", 0.0) for doc_id in (1, 2, 3)],
        *[(4, "cc", 1.0)] * 2,
    ]
    assert {
        row[1:] for row in rows(identify_languages(docs, fit_profiles(docs)), *columns)
    } == {("und", 0.0)}


def test_fit_profiles_rejects_too_many_languages(labelled, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_profiles(labelled)


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs = DOCUMENTS.load(spark, str(data_root / "sf0.01"))
    masked_df = docs.withColumn(
        "lang", F.when(in_fold(4, 2), "wrong").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(DOCUMENTS.path(str(tmp_path)))
    predictions = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(0 < row.score <= 1 and row.lang_pred != "wrong" for row in predictions)
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
