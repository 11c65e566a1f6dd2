"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.sources.tables import create_local_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row size draw copies fingerprint score spans line kept start length dropped _salt a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int = 80, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_document_row(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "xa",
    source: str | None = "web",
):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_document_rows(texts: Iterable[str | None], first_id: int = 100) -> list[tuple]:
    return [
        make_document_row(doc_id, text) for doc_id, text in enumerate(texts, first_id)
    ]


EDGE_CASE_ROWS = [
    make_document_row(1, None),
    make_document_row(2, ""),
    make_document_row(3, " \t\n\r\x0b\x0c "),
    make_document_row(4, "one"),
    make_document_row(5, "Two WORDS"),
    make_document_row(6, "Ünï cödé 漢字 😀 É é x <|endoftext|>\x00 end\n"),
    make_document_row(7, generate_text(7), None, None),
    make_document_row(8, generate_text(8)),
    make_document_row(8, generate_text(8)),
    make_document_row(8, generate_text(9)),
    make_document_row(None, generate_text(10)),
    make_document_row(None, None, None, None),
    make_document_row(-(2**63), generate_text(11, 20_000), source=""),
    make_document_row(2**63 - 1, "x" * 30_000 + " " + "7" * 30_000),
]


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    extra_cols = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return create_local_table(spark, rows, SCHEMA).coalesce(3).select("*", *extra_cols)


def write_corpus_tables(spark: SparkSession, rows: Iterable[tuple], path: Path) -> str:
    """Write the job input tables and return their path. Every third id is labelled low quality."""
    docs = table(spark, rows)
    docs.write.parquet(f"{path}/documents.parquet")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 != 0) AS quality")
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def get_test_data_dir(scale: str = "sf0.001") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_test_data_rows(
    table_name: str = "documents", scale: str = "sf0.001"
) -> list[tuple]:
    records = pq.read_table(
        f"{get_test_data_dir(scale)}/{table_name}.parquet"
    ).to_pylist()
    return [tuple(record.values()) for record in records]
