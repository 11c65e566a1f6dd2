"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve their input
columns, including any extra ones. Stages accept nulls in any column, duplicate rows, and empty or
very long texts. Empty input produces empty output.

Stages that pass text to Python set ``spark.sql.execution.arrow.maxBytesPerBatch`` unless the
session already has. The setting is not restored, because their results are evaluated lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.jobs import read_documents, plan_default_mix, build_default_pieces
from tastegrid.llm.line_templates import TemplateSettings, strip_boilerplate
from tastegrid.llm.packing import pack_pieces
from tastegrid.llm.quality_rules import drop_low_quality
from tastegrid.llm.simhash import drop_near_duplicates
from tastegrid.plans.scratch import Scratch, temporary_results

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each task buffers several batches off-heap, in both the JVM and the Python worker.
ARROW_BATCH_BYTES = 8 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts. Duplicate rows are treated identically."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. No rows are dropped.

    The first document in a near-duplicate group keeps the shared lines, preserving one copy.
    """
    stripped = strip_boilerplate(docs, TemplateSettings(spare_originals=True))
    return stripped.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target, emitting each row zero, one or two times."""
    return plan_default_mix(docs).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences, returning their token ids and positions."""
    _limit_arrow_batch_size(spark)
    return pack_pieces(build_default_pieces(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            with temporary_results(spark):
                previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return scratch.keep(docs)
