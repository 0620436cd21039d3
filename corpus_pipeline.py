"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the retained rows of ``docs`` unchanged, including any extra columns. Empty input produces empty output.

The two filters evaluate each row independently, so they allow duplicate rows and rows with a null id or ``lang``, and
drop null and empty texts. The two deduplication stages keep one row per id and drop rows with a null id; they treat
null and empty texts as duplicates of each other, but never as near-duplicates of other texts. Packing includes every
input row and encodes a null text as a single end-of-text token.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.llm.corpus import (
    DOCUMENTS,
    LABELS,
    filter_kept_documents,
    materialize_and_cleanup,
)
from cargotide.llm.exact_dedup import find_exact_duplicates
from cargotide.llm.language_id import fit_profiles, identify_languages
from cargotide.llm.near_dedup import find_near_duplicates
from cargotide.llm.queries import score_quality_from_labels, build_packing_plan

MIN_LANGUAGE_SHARE = 0.5


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or dissimilar to the positive examples in the ``labels`` table."""
    return (
        score_quality_from_labels(docs, LABELS.load(spark, sf_dir))
        .where("kept")
        .select("doc.*")
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which one language makes up at least half of the text, using profiles fitted on ``lang``."""
    return (
        identify_languages(docs, fit_profiles(docs))
        .where(F.col("score") >= MIN_LANGUAGE_SHARE)
        .select("doc.*")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents connected by 80% overlap in five-word shingles, and keep the smallest id in each cluster."""
    return filter_kept_documents(docs, find_near_duplicates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each stage's result is written as Parquet and read by the next."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
    return docs
