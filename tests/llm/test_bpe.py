"""Tests for the byte-level BPE tokenizer, using tiktoken as the reference."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from cargotide.llm import queries, tokens
from cargotide.llm.bpe import PATTERN, BytePairTokenizer, decode_ids
from tests.comparison import sort_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_ids, generate_text


@pytest.fixture(scope="module")
def vocabulary() -> BytePairTokenizer:
    return BytePairTokenizer.from_file(
        tokens.resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    )


def build_tiktoken_encoding(tokenizer: BytePairTokenizer) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(tokenizer: BytePairTokenizer, texts: list[str]) -> None:
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(97)
    ids = pa.concat_arrays(
        [batch_ids for _, batch_ids in tokens.tokenize(batches, tokenizer)]
    )
    assert ids.to_pylist() == list(
        map(build_tiktoken_encoding(tokenizer).encode_ordinary, texts)
    )
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_matches_tiktoken_on_random_unicode_and_whitespace(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "STRETCH_BYTES", 10_000)
    rng = random.Random(1)
    fragments = [
        *"    \n\t\r\x0b\x1c\x85\xa0  　'sé漢ж🚚.1²\x00",
        "'ll",
        "the",
        "ing",
        "é",
        "—",
        "«",
    ]
    assert_matches_tiktoken(
        vocabulary,
        ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3_000)],
    )


def test_pretokenization_matches_tiktoken_across_code_points():
    # Each of "a", "1" and "!" merges with any preceding byte, unless the pre-tokenizer regex splits between them.
    vocab_tokens = [
        bytes([byte]) + suffix
        for suffix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"{char}a{char}1{char}!" for char in chars]
    assert_matches_tiktoken(
        BytePairTokenizer.from_ranks(
            {token: rank for rank, token in enumerate(vocab_tokens)}
        ),
        texts,
    )


def test_matches_tiktoken_on_boundary_length_and_very_long_pretokens(vocabulary):
    letters = generate_text(1, 5_000).replace(" ", "")
    lengths = [1, 2, 4, 5, 32, 33, 1023, 1024, 1025, 20_000]
    assert_matches_tiktoken(
        vocabulary,
        [text[:n] for n in lengths for text in (letters, "a" * n, " " * n, "=" * n)],
    )


@pytest.mark.parametrize("seed", range(5))
def test_merge_ties_resolve_to_leftmost_pair_for_random_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)}
    )
    vocab_tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    texts = ["".join(rng.choices("ab", k=length)) for length in [*range(1, 60), 1_500]]
    assert_matches_tiktoken(
        BytePairTokenizer.from_ranks(
            {token: rank for rank, token in enumerate(vocab_tokens)}
        ),
        texts,
    )


def test_encode_decode_round_trip_preserves_every_row(spark, vocabulary, tmp_path):
    records = [
        *assign_ids([*EDGE_CASE_TEXTS, generate_text(2, 400_000, "cc")]),
        (1, "one"),
        (None, "no id"),
    ]
    documents(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    reference_encoding = build_tiktoken_encoding(vocabulary)
    expected = []
    for doc_id, text in records:
        ids = reference_encoding.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.bpe_round_trip(spark, str(tmp_path))) == sort_rows(expected)


def test_decode_returns_empty_bytes_for_null_ids_and_raises_on_unknown_ids(
    spark, vocabulary
):
    null_ids_df = spark.sql("SELECT 1L AS doc_id, cast(NULL AS array<int>) AS ids")
    assert rows(decode_ids(null_ids_df, vocabulary)) == [(1, None, b"")]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[vocabulary.size]]))
