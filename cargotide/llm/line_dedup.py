"""Exact and near-duplicate line removal using an exact set-similarity join.

Each line is represented as a set of tokens, ordered by ascending corpus frequency. Identical sets are deduplicated by
grouping. Similar sets must share one of their rarest tokens, so only these prefixes are shuffled; candidate pairs that
pass the length, position and sketch filters in ``line_join`` are then verified against their full token sets.

A single earlier match is enough to remove a line. The first pass therefore limits each line to a few candidates, which
keeps the cost linear for large clusters of similar lines. A second, exhaustive pass covers every line whose search
was truncated and that has no verified match yet.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.functions.columns import with_pushdown_barrier
from cargotide.llm.corpus import (
    Chunks,
    Columns,
    compute_histogram,
    drop_null_ids,
    map_chunks,
    materialize_and_cleanup,
    select_texts,
)
from cargotide.llm.line_join import (
    PROBES,
    WAITS,
    PrefixIndex,
    prefix_counters,
    search_lists,
    word_counters,
)
from cargotide.operators.joins import look_up, salted_join, get_shuffle_partitions

POSTINGS_PER_TASK = 400_000
FIRST_PASS_CANDIDATES = 2
FIRST_PASS_PATIENCE = 2_000

_LINE_KEYS = ["doc_id", "line"]
_OTHER_LINE_KEYS = ["other_id", "other_line"]
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_PACKED_POSTINGS_SCHEMA = "task int, postings binary"


def remove_repeated_lines(
    docs: DataFrame, threshold_pct: int = 80, rarity_bits: int = 22
) -> DataFrame:
    """Return ``doc_id, text, n_lines, removed_lines`` for every row, with duplicate lines removed from ``text``.

    ``removed_lines`` holds zero-based indices into the original ``n_lines`` lines. A null text stays null and has no
    lines. Rows with a null id are returned unchanged and never cause lines to be removed from other rows.
    """
    duplicates = find_repeated_lines(docs, threshold_pct, rarity_bits)
    annotated_docs = _with_line_numbers(
        docs.select(F.col("doc_id").cast("long"), "text"), duplicates
    )
    removed_indices = F.coalesce("numbers", F.array())
    line_count = F.zeroifnull(F.array_size("lines"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), line_count - 1), removed_indices
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda line_number: F.col("lines")[line_number]),
        "\n",
    )
    text = F.when(F.isnull("numbers") | F.isnull("text"), F.col("text")).otherwise(
        deduped_text
    )
    return annotated_docs.select(
        "doc_id",
        text.alias("text"),
        line_count.alias("n_lines"),
        removed_indices.alias("removed_lines"),
    )


def find_repeated_lines(
    docs: DataFrame, threshold_pct: int = 80, rarity_bits: int = 22
) -> DataFrame:
    """Return ``doc_id, line`` for lines whose Jaccard similarity to an earlier line is at least ``threshold_pct``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in the text; the earlier line may itself
    be a duplicate. Tokens are split on ASCII whitespace, with A to Z lowercased. A line without tokens never matches.
    Rows that share an id are treated as copies of one document and are not deduplicated against each other.

    Token frequencies are counted across all documents in ``2 ** rarity_bits`` hash buckets. Token order does not
    affect the result, but more accurate frequencies produce fewer candidates.
    """
    if not 1 <= threshold_pct <= 100:
        raise ValueError("the similarity must be from 1 to 100 percent")
    texts = select_texts(drop_null_ids(docs))
    token_counts = compute_histogram(
        texts.select("text"), partial(word_counters, rarity_bits), 1 << rarity_bits
    )
    index = PrefixIndex.of(token_counts, threshold_pct, POSTINGS_PER_TASK)
    schema = "doc_id long, line int, digest_a long, digest_b long, size int, sketch binary, prefix binary"
    lines = materialize_and_cleanup(map_chunks(texts, index.describe_lines, schema))

    first_occurrence = F.min(F.struct(*_LINE_KEYS, "size", "sketch", "prefix")).alias(
        "first"
    )
    token_sets = materialize_and_cleanup(
        lines.groupBy(*_DIGEST_COLUMNS)
        .agg(first_occurrence, F.count("*").alias("n"))
        .select("first.*", "n", *_DIGEST_COLUMNS)
    )
    originals = token_sets.where("n > 1").select(
        *_DIGEST_COLUMNS, F.struct(*_LINE_KEYS).alias("original")
    )
    lines_with_original = look_up(
        lines.select(*_LINE_KEYS, *_DIGEST_COLUMNS),
        originals,
        _DIGEST_COLUMNS,
        "doc_id",
    )
    duplicates = lines_with_original.where(
        F.col("original") < F.struct(*_LINE_KEYS)
    ).select(*_LINE_KEYS)

    estimated_postings = (
        token_sets.agg(F.sum(F.col("size") * (100 - threshold_pct) / 100 + 1)).first()[
            0
        ]
        or 0
    )
    tasks = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(estimated_postings / POSTINGS_PER_TASK),
    )
    postings = map_chunks(
        token_sets, partial(index.deal_to_own_piece, tasks), _PACKED_POSTINGS_SCHEMA
    )
    candidates = _find_candidates(
        postings, tasks, threshold_pct, FIRST_PASS_CANDIDATES, FIRST_PASS_PATIENCE
    )
    matched = materialize_and_cleanup(
        _verify_candidates(
            candidates.where(F.col("other_id").isNotNull()), texts, threshold_pct
        )
    )
    unresolved = candidates.where(F.col("other_id").isNull()).join(
        matched, _LINE_KEYS, "left_anti"
    )
    unresolved = materialize_and_cleanup(
        unresolved.select(*_LINE_KEYS, F.lit(True).alias("is_undecided"))
    )
    if not unresolved.isEmpty():
        probes = materialize_and_cleanup(
            look_up(token_sets, unresolved, _LINE_KEYS, "doc_id").where("is_undecided")
        )
        duplicates = duplicates.union(
            _verify_candidates(
                _find_all_candidates(probes, token_sets, index, tasks),
                texts,
                threshold_pct,
            )
        )
    return duplicates.union(matched)


def _find_all_candidates(
    probes: DataFrame, token_sets: DataFrame, index: PrefixIndex, tasks: int
) -> DataFrame:
    shard_counts = -(
        -compute_histogram(
            probes, partial(prefix_counters, index.bits), 1 << index.bits
        )
        // index.piece_size
    )
    shard_counts = shard_counts.astype(np.min_scalar_type(shard_counts.max()))
    probe_postings, build_postings = (
        map_chunks(
            lines,
            partial(index.deal_to_grid, role, shard_counts, tasks),
            _PACKED_POSTINGS_SCHEMA,
        )
        for lines, role in ((probes, PROBES), (token_sets, WAITS))
    )
    return _find_candidates(
        probe_postings.union(build_postings), tasks, index.percent, math.inf, math.inf
    )


def _find_candidates(
    postings: DataFrame,
    tasks: int,
    threshold_pct: int,
    max_candidates: float,
    max_comparisons: float,
) -> DataFrame:
    """Return candidate pairs of a line and an earlier line. A null earlier line marks a truncated search."""
    schema = "doc_id long, line int, other_id long, other_line int, needed int"
    hits = map_chunks(
        postings.repartitionById(tasks, "task"),
        partial(search_lists, threshold_pct, max_candidates, max_comparisons),
        schema,
    )
    return materialize_and_cleanup(
        hits.groupBy(*_LINE_KEYS, *_OTHER_LINE_KEYS, "needed")
        .count()
        .where("count >= needed")
        .select(*_LINE_KEYS, *_OTHER_LINE_KEYS)
    )


def _with_line_numbers(texts: DataFrame, line_refs: DataFrame) -> DataFrame:
    """Add ``lines`` (the split text) and ``numbers`` (the document's sorted line numbers in ``line_refs``, or null)."""
    line_numbers = line_refs.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line")).alias("numbers")
    )
    joined = look_up(texts, line_numbers, ["doc_id"], "text")
    return joined.select(
        "*", with_pushdown_barrier(F.split("text", "\n").alias("lines"))
    )


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return ``doc_id, line`` for lines that meet the Jaccard threshold with at least one of their candidates."""
    if pairs.isEmpty():
        return pairs.select(*_LINE_KEYS)

    def is_match(line: bytes, other_line: bytes) -> bool:
        tokens = set(line.lower().split())
        other_tokens = set(other_line.lower().split())
        return 100 * len(tokens & other_tokens) >= threshold_pct * len(
            tokens | other_tokens
        )

    def filter_matches(chunks: Chunks) -> Iterator[Columns]:
        for chunk in chunks:
            text_arrays = (
                chunk[name].cast(pa.binary()).to_numpy(zero_copy_only=False)
                for name in ("one", "other")
            )
            yield chunk.select(_LINE_KEYS).filter(
                list(map(is_match, *text_arrays))
            ).columns

    def build_line_struct(line_number: Column) -> Column:
        return F.struct(
            line_number.alias("line"), F.get("lines", line_number).alias("words")
        )

    # Explode each pair into two rows so that one join fetches both lines, however many pairs a line appears in.
    earlier_line_key = F.struct(
        F.col("other_id").alias("doc_id"), F.col("other_line").alias("line")
    )
    exploded_pairs = pairs.select(
        F.struct("*").alias("pair"),
        F.inline(F.array(F.struct(*_LINE_KEYS), earlier_line_key)),
    )
    candidate_docs = _with_line_numbers(texts, exploded_pairs).where(
        F.col("numbers").isNotNull()
    )
    joined = salted_join(
        exploded_pairs,
        candidate_docs.select(
            "doc_id", F.inline(F.transform("numbers", build_line_struct))
        ),
        _LINE_KEYS,
        ["pair"],
    )
    pair_texts = joined.groupBy("pair").agg(
        F.min("words").alias("one"), F.max("words").alias("other")
    )
    return map_chunks(
        pair_texts.select("pair.*", "one", "other"),
        filter_matches,
        "doc_id long, line int",
    ).distinct()
