"""Test data and helpers for the text operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic edge cases: empty, repetitive or very long texts, unusual whitespace and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "two words",
    "  padded\n\nlines \n\n and\ttabs \r\n",
    "no\xa0break \xa0 em\u2003 space\u2003  next\x85 line\u2028 \u3000 end\x1c \x1f x",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\u0301 \u0301x 한국어 中文 😀👩‍👩‍👧 it's we'll !!!'s 12345",
    "a  <|endoftext|>  b<|startoftext|> <|ENDOFTEXT|> </s>[INST]",
    "\x00" * 250 + " nul " + "\x00" * 120,
    "a" * 3000,
    "ab " * 2000,
    "line one\nline one\n \n \nline two\nline one\r\n# $ % & | < > *",
    " ".join(f"w{i * i % 20011}" for i in range(30_000)),
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def label_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def generate_overlapping_texts(
    seed: int, symbols: Sequence[str], max_fragment_length: int
) -> list[str]:
    """Generate texts from fragments of earlier texts to produce many overlapping and branching repeats."""
    rng = random.Random(seed)
    texts = [rng.choices(symbols, k=max_fragment_length)]
    for _ in range(60):
        text = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            text += source[start : start + rng.randrange(max_fragment_length)]
            text += rng.choices(symbols, k=rng.choice([0, 1, 30]))
        texts.append(text)
    rng.shuffle(texts)
    return ["".join(text) for text in texts]
