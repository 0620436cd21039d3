"""Queries that run each operator with its production settings on the full ``documents`` table of a data directory.

Queries return digests in place of large operator outputs.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.llm.bpe import BytePairTokenizer, decode_ids, encode_texts
from cargotide.llm.corpus import DOCUMENTS, LABELS, in_fold, select_texts
from cargotide.llm.exact_dedup import find_exact_duplicates
from cargotide.llm.language_id import fit_profiles, identify_languages
from cargotide.llm.line_dedup import remove_repeated_lines
from cargotide.llm.lm_scoring import score_documents
from cargotide.llm.near_dedup import find_near_duplicates
from cargotide.llm.packing import split_into_pieces, pack_pieces
from cargotide.llm.quality import fit_log_ratios, score_quality
from cargotide.llm.sharding import assign_shards
from cargotide.llm.tokens import WordTokenizer, resolve_tokenizer_path
from cargotide.llm.training_order import write_training_shards
from cargotide.sources.workspace import scratch_dir

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
RECORD_OVERHEAD_BYTES = 16


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    duplicates = find_exact_duplicates(DOCUMENTS.load(spark, data_dir))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def stratified_shards(
    spark: SparkSession, data_dir: str, shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, with shards balanced by row count and stratified by source."""
    doc_metadata = select_texts(DOCUMENTS.load(spark, data_dir), "source").select(
        "doc_id",
        "source",
        (F.octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    # Adding a shard changes every shard, so rows have no stable assignment after resharding and grown_shard is null.
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assignments = assign_shards(doc_metadata, shards)
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into sequences of at most 2,048 tokens."""
    return build_packing_plan(DOCUMENTS.load(spark, data_dir), tokenizer_dir)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents that share at least 80% of their four-word shingles."""
    return find_near_duplicates(DOCUMENTS.load(spark, data_dir), shingle_words=4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share of the text, training on 75% of the documents."""
    docs = DOCUMENTS.load(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    profiles = fit_profiles(docs.where(~F.col("held_out")))
    predicted = identify_languages(docs.select("doc_id", "held_out", "text"), profiles)
    return predicted.select(
        "doc.doc_id",
        "doc.held_out",
        "lang_pred",
        "score",
        F.size("mixture").alias("n_languages"),
    )


def training_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as shuffled token shards to a new directory on shared storage, and return their index."""
    tokenizer = BytePairTokenizer.from_file(
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return write_training_shards(
        DOCUMENTS.load(spark, data_dir), scratch_dir(spark, "shards"), tokenizer
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning digests of the token ids and the decoded bytes."""
    tokenizer = BytePairTokenizer.from_file(
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return decode_ids(
        encode_texts(DOCUMENTS.load(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition and noise metrics, similarity to trusted text, and ``kept`` flag."""
    scored = score_quality_from_labels(
        DOCUMENTS.load(spark, data_dir), LABELS.load(spark, data_dir)
    )
    return scored.select("doc.doc_id", *scored.columns[1:])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that share at least 80% of their words with an earlier line in the corpus."""
    return remove_repeated_lines(DOCUMENTS.load(spark, data_dir))


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under self-attention and word unigram models, using a 90% training split."""
    tokenizer = BytePairTokenizer.from_file(
        resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return score_documents(DOCUMENTS.load(spark, data_dir), tokenizer, in_fold(10, 0))


def score_quality_from_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs``, using those labelled good quality and not labelled toxic as the trusted set."""
    trusted = labels.where((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    return score_quality(docs, fit_log_ratios(docs, trusted))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split ``docs`` into pieces and pack them, replacing their token ids with a checksum."""
    pieces = split_into_pieces(
        docs,
        WordTokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def load_reference_sql(name: str) -> str:
    """Load the DuckDB query over ``documents`` that defines an expected result, or the part expressible in SQL."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
