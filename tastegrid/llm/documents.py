"""Column expressions and projections shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Spark's regular expressions, whitespace is exactly U+0020 and U+0009 to U+000D.
WORD_PATTERN = r"\S+"
LETTER_PATTERN = r"\p{L}"


def with_document_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``key``, ``doc_id``, ``text`` (empty if null), ``columns`` and ``row``.

    ``key`` is a non-null join key shared by rows with the same id and text. It lets results be
    joined back even with null or duplicate ids, and avoids a hot key when many ids share a text.
    ``row`` holds the input row as a struct, so its column names cannot collide with an operator's.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.struct(doc_id, F.xxhash64(text).alias("text_hash"))
    return docs.select(
        key.alias("key"),
        doc_id,
        text.alias("text"),
        *columns,
        F.struct("*").alias("row"),
    )


def min_id_key() -> Column:
    """Return an aggregate that selects the ``key`` with the smallest ``doc_id``, nulls last."""
    return F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of non-overlapping matches as a bigint."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
