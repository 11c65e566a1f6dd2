"""Predefined jobs that apply each operator to the ``documents`` table in a data directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` assigns a
``quality`` of 0 or 1 to a subset of ``doc_id`` values. Each job takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.fingerprints import as_hex, fingerprint_documents
from tastegrid.llm.language_id import fit_languages
from tastegrid.llm.line_templates import remove_template_lines
from tastegrid.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from tastegrid.llm.packing import tokenize_documents, pack_pieces
from tastegrid.llm.personal_data import PII_KINDS, find_personal_data
from tastegrid.llm.quality_classifier import fit_quality
from tastegrid.llm.quality_rules import evaluate_quality
from tastegrid.llm.repeated_passages import remove_repeated_passages
from tastegrid.llm.simhash import find_near_duplicate_groups

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_MIX_REPEATS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Flag the third of ``doc_id`` values held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with cyclic source weights of 5, 2, 1 and a budget of 150% of all words.

    Each source is used at most twice.
    """
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_MIX_REPEATS
    )


def build_default_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of byte-level BPE ids and add an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_documents(docs, tokenizer_path).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by SimHash of 3-word shingles, within a Hamming distance of 2."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", as_hex(F.col("fingerprint")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in the default mix, along with its source's target."""
    docs = read_documents(spark, data_dir)
    return plan_default_mix(docs).allocate(docs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on the training split's labels."""
    docs = read_documents(spark, data_dir)
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~is_held_out()
    )
    scored = fit_quality(docs, train_labels).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_lines",
        "n_bad_lines",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts and whether it passes the weighted quality-rule vote."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models fitted on the training split."""
    docs = read_documents(spark, data_dir)
    predictions = fit_languages(docs.filter(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a seed span digest."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_seeds(kind: str) -> Column:
        return F.size(F.filter("seeds", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    detections = find_personal_data(read_documents(spark, data_dir))
    return detections.withColumn(
        "seeds", F.filter("spans", lambda span: ~span["learned"])
    ).select(
        "doc_id",
        *(count_seeds(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(F.col("seeds")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("seeds")).cast("bigint").alias("n_learned"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return remove_template_lines(read_documents(spark, data_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200 bytes or more; report removal counts and a digest of what remains."""
    n_removed = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's one-permutation MinHash over 5-word shingles."""
    return fingerprint_documents(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 1024-token sequences; report each piece's position and checksum."""
    pieces = build_default_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )
    return pack_pieces(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


JOBS = (
    simhash_groups,
    source_mix,
    quality_scores,
    quality_verdicts,
    languages,
    personal_data_spans,
    texts_without_boilerplate,
    repeated_passage_removal,
    document_fingerprints,
    packed_pieces,
)
