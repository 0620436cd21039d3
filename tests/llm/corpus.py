"""Helpers for building small test corpora of synthetic text generated from syllables."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.sources.workspace import materialize

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ra", "ne", "so", "pi", "da", "ve"],
    "bb": ["sch", "ung", "heit", "ör", "zw", "ach", "ei", "pf", "ß", "äu"],
    "cc": ["жи", "ко", "ст", "ря", "ло", "ну", "вэ", "ды", "що", "ме"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "Ünï cödé　ΟΔΟΣ 漢字かな 🚚🚚 é \x00 \x1c\x85 it's <|endoftext|>",
    "12 345, --- !!",
    "a  b\x0bc\x0cd \n\n e ",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bucket cells component content count doc draw fraction ids kept label length line lines mixture name node numbers"
    " offset piece place position rank row score shard size slice slot stratum tie trusted words _key _piece _ways a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in ``text`` with unique placeholder words."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_ids(texts: Iterable[str | None]) -> list[tuple]:
    """Return ``(doc_id, text)`` rows. The ids are non-contiguous, and the first few are negative."""
    return [(7 * index - 20, text) for index, text in enumerate(texts)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Materialize ``(doc_id, text[, lang[, source]])`` rows, optionally adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    ).coalesce(3)
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if add_conflicting_columns
    ]
    return materialize(df.withColumn("n_chars", F.length("text").cast("long"))).select(
        "*", *extra_columns
    )
