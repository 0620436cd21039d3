"""Tokenizing inside tasks. Most words of a stretch of text are repeats, so each distinct one is encoded once."""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from cargotide.llm.arrays import (
    TextSegments,
    to_ragged_bytes,
    to_list_array,
    to_ragged_array,
    lengths_to_offsets,
    split_words,
)
from cargotide.llm.corpus import Chunks

STRETCH_BYTES = 32 << 20
WORDS_PER_CALL = 100

# Words of printable ASCII and Latin-1 letters, which Unicode normalization leaves alone. Special tokens start with "<".
PLAIN_WORD = r"^[!-;=-~À-ÿ]+$"
PROBE_TEXT = " It's 42 ÉTÉS,\n\n<|endoftext|>\tnaïve!'ll é ΟΔΟΣ "


class Tokenizer(Protocol):
    """A vocabulary that travels to the tasks with their code, so its file need not exist on the executors."""

    @property
    def size(self) -> int:
        """All ids are below this number."""

    def split(self, texts: pa.Array) -> TextSegments:
        """Cut texts into short parts whose ids do not depend on their neighbours."""

    def encode(self, parts: pa.Array) -> pa.ListArray:
        """The ids of each part."""


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class ChunkGroup:
    """Consecutive chunks and their ``distinct`` parts.

    Each chunk comes as its columns other than the text, its parts, and the numbers of its distinct parts among all.
    """

    distinct: pa.Array
    chunks: list[tuple[pa.RecordBatch, TextSegments, np.ndarray]]

    @classmethod
    def of(cls, split_chunks: list[tuple[pa.RecordBatch, TextSegments]]) -> Self:
        own = [parts.distinct for _, parts in split_chunks]
        shared = TextSegments.of(
            pa.concat_arrays(own), lengths_to_offsets([len(each) for each in own])
        )
        numbers = np.split(shared.index, shared.offsets[1:-1])
        return cls(
            shared.distinct,
            [(*chunk, each) for chunk, each in zip(split_chunks, numbers)],
        )


def group_chunks(
    chunks: Chunks, split: Callable[[pa.Array], TextSegments]
) -> Iterator[ChunkGroup]:
    held, size = [], 0
    for chunk in chunks:
        held.append((chunk.drop_columns("text"), split(chunk["text"])))
        size += chunk.nbytes
        if size >= STRETCH_BYTES:
            yield ChunkGroup.of(held)
            held, size = [], 0
    if held:
        yield ChunkGroup.of(held)


def tokenize(
    chunks: Chunks, tokenizer: Tokenizer
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """For each chunk, its columns other than the text and the ids of its texts."""
    for stretch in group_chunks(chunks, tokenizer.split):
        ids = tokenizer.encode(stretch.distinct)
        for chunk, parts, numbers in stretch.chunks:
            yield chunk, parts.expand(ids.take(numbers))


def append_end_token(
    lists: pa.ListArray, end_id: int, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as a ragged array, each followed by ``end_id``."""
    ids, offsets = to_ragged_array(lists)
    return np.insert(ids.astype(dtype), offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )


def get_id_dtype(largest_id: int) -> str:
    """The narrower of the little-endian unsigned 16-bit and 32-bit types that holds every id."""
    return "<u2" if largest_id < 1 << 16 else "<u4"


@dataclass(frozen=True)
class WordTokenizer:
    """A lower-casing BPE with word ends, from a file of the ``tokenizers`` library, which gives that library's ids."""

    definition: str
    pattern: str
    ends_word: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> Self:
        definition = Path(path).read_text("utf-8")
        library = tokenizers.Tokenizer.from_str(definition)
        settings = json.loads(definition)
        if suffix := settings["model"].get("end_of_word_suffix"):
            tokens = map(library.id_to_token, range(library.get_vocab_size()))
            pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            tokenizer = cls(
                definition,
                pattern,
                np.array([token.endswith(suffix) for token in tokens]),
            )
            words = tokenizer.split(pa.array([PROBE_TEXT]))
            ids = words.expand(tokenizer.encode(words.distinct))
            if (
                ids[0].as_py()
                == library.encode(PROBE_TEXT, add_special_tokens=False).ids
            ):
                return tokenizer
        raise ValueError(f"{path} is not a lower-casing BPE with word ends")

    @property
    def size(self) -> int:
        return len(self.ends_word)

    def split(self, texts: pa.Array) -> TextSegments:
        return split_words(texts)

    def encode(self, parts: pa.Array) -> pa.ListArray:
        library = tokenizers.Tokenizer.from_str(self.definition)
        is_plain = pc.match_substring_regex(parts, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = self._encode_plain(library, parts.filter(is_plain))
        others = [
            library.encode(word, add_special_tokens=False).ids
            for word in parts.filter(~is_plain).to_pylist()
        ]
        places = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays([plain, pa.array(others, plain.type)]).take(places)

    def _encode_plain(
        self, library: tokenizers.Tokenizer, words: pa.Array
    ) -> pa.ListArray:
        """The library takes longer to lower-case and split than to merge, so it gets only the distinct pieces."""
        words = pc.utf8_lower(words)
        found = [
            pa.array(regex.findall(self.pattern, line))
            for line in _join_words(words, 50 * WORDS_PER_CALL)
        ]
        found = pa.chunked_array(found, pa.string()).combine_chunks()
        pieces = TextSegments.of(
            found, np.searchsorted(to_ragged_bytes(found)[1], to_ragged_bytes(words)[1])
        )
        merger = tokenizers.Tokenizer(library.model)
        merger.normalizer = tokenizers.normalizers.ByteLevel()
        merger.pre_tokenizer = tokenizers.pre_tokenizers.CharDelimiterSplit(
            merger.normalizer.normalize_str(" ")
        )
        lines = (
            merger.encode_batch_fast([line])[0].ids
            for line in _join_words(pieces.distinct, WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(lines), np.int32)
        return pieces.expand(
            to_list_array(ids, np.append(0, np.flatnonzero(self.ends_word[ids]) + 1))
        )


def _join_words(words: pa.Array, at_a_time: int) -> list[str]:
    lines = to_list_array(
        words.cast(pa.string()),
        np.append(np.arange(0, len(words), at_a_time), len(words)),
    )
    return pc.binary_join(lines, " ").to_pylist()
