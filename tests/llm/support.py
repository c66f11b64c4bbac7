"""Shared test data and reference implementations. All texts are synthetic."""

from __future__ import annotations

import functools
import os
import random
import re
import struct
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import get_dataset_dir
from tillhouse.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "It's 3.14, isn't it?!  We'll   see...\n\n  Yes:no;maybe \n",
    "naïve café ́ İstanbul ΟΔΟΣ. 東京 タワー 👩‍👩‍👧   x  y　\nz\u0085   !",
    "a <|endoftext|> b<|endoftext|>,c <|startoftext|>",
    "nul\x00byte \x1c\x1d \x7f \u0c5c's",
    "a" * 3000,
    " " * 700 + "=" * 500 + "0" * 333,
    "word, " * 6000,
]

# Names that the operators use for output or internal columns.
CONFLICTING_COLUMN_NAMES = "ids start length count bucket slice row found places shingles rank label cuts digest"


def corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (ID, text) pairs, with extra columns to expose name collisions."""
    docs = create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES.split(), "a.b c"]}
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts plus a duplicate row, an ID with two texts, and a null ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (4, "another"), (None, "no id")]


def load_texts_by_id(name: str = "sf0.01") -> dict[int, str]:
    """Load the texts of a test dataset, keyed by document ID."""
    table = pq.read_table(f"{get_dataset_dir(name)}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def random_text(seed: int, n_words: int) -> str:
    """Generate random words such that different seeds share no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_shingles(text: str | None, width: int = 5) -> frozenset[tuple[str, ...]]:
    words = reference_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token IDs that the ``tokenizers`` library produces for the full text."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))
