"""Remove all repeated passages from a corpus (exact substring deduplication) with suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the windows are partitioned first. Texts
are split into overlapping segments such that equal windows fall in segments with the same anchor.
A segment with a unique anchor cannot contain a repeat. The remaining segments are counted,
deduplicated and shuffled by anchor into collections of bounded size, whose suffix arrays are built
column by column. Duplicates are inserted only once, and an anchor with only duplicated segments
needs no comparison. If an anchor has too many distinct segments, they are re-segmented with longer
anchors, up to the window length, so size limits never cause a repeat to be missed.
"""

from __future__ import annotations

from functools import partial, reduce
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.documents import with_document_key
from tastegrid.llm.kernels.anchors import segment_by_anchor
from tastegrid.llm.kernels.repeats import cut_out, repeated_runs
from tastegrid.plans.joins import lookup_join
from tastegrid.plans.scratch import Scratch, materialize
from tastegrid.sources import files

# Anchor length as a fraction of the window, for each successive segmentation pass.
ANCHOR_WINDOW_FRACTIONS = (0.32, 0.64, 0.92, 1.0)
SEGMENTS_PER_ANCHOR = 4096
SEGMENTS_PER_TASK = 20_000
SEGMENTS_SCHEMA = "array<struct<anchor long, start int, length int, n_anchors int>>"
SPANS_SCHEMA = "array<struct<start long, end long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Returns each row's ``doc_id``, ``kept`` bytes and ``removed`` spans, which are maximal runs with
    ``start`` and ``end``. All occurrences are removed, including the first and any that overlap
    within a text. Matches never cross documents, but may split a multibyte character. Null text is
    treated as empty. Duplicate rows count as additional occurrences and are each returned.
    """
    if window < 2:
        raise ValueError("window must be at least 2 bytes")
    texts = with_document_key(docs).select(
        "key", F.col("text").cast("binary").alias("data")
    )
    with Scratch(docs.sparkSession) as scratch:
        removed = materialize(
            _find_repeated_ranges(texts, window, scratch)
            .groupBy("key")
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"))
        )
    return (
        texts.join(removed, "key", "left")
        .select("key.doc_id", "data", "removed")
        .mapInArrow(cut_out, f"doc_id long, kept binary, removed {SPANS_SCHEMA}")
    )


def _find_repeated_ranges(texts: DataFrame, window: int, scratch: Scratch) -> DataFrame:
    """Return overlapping ranges (``key``, ``start``, ``end``) that cover all repeated windows."""
    pieces = texts.withColumn("offset", F.lit(0))
    ranges = []
    for fraction in ANCHOR_WINDOW_FRACTIONS:
        segments = _find_candidate_segments(
            pieces, window, max(round(fraction * window), 1), scratch
        )
        deduped = scratch.table(
            segments.groupBy("anchor", "segment", "data").agg(
                F.count("*").alias("copies")
            )
        )
        is_hot = (F.col("count") > SEGMENTS_PER_ANCHOR) & F.lit(fraction < 1)
        hot_anchors = scratch.table(
            deduped.groupBy("anchor").count().filter(is_hot).drop("count")
        )
        runs = _find_repeated_runs(
            lookup_join(deduped, hot_anchors, "anchor", "anti"), window, scratch
        )
        scratch.release(deduped)
        ranges.append(
            lookup_join(segments.drop("data"), runs, "segment")
            .select("key", "anchor", "offset", F.inline("runs"))
            .filter(F.col("found_at") == F.col("anchor"))
            .selectExpr("key", "offset + start AS start", "offset + end AS end")
        )
        if hot_anchors.isEmpty():
            break
        pieces = scratch.table(
            lookup_join(segments, hot_anchors, "anchor", "semi").select(
                "key", "data", "offset"
            )
        )
    return reduce(DataFrame.union, ranges)


def _find_candidate_segments(
    pieces: DataFrame, window: int, anchor_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return segments whose anchor occurs more than once, fetching bytes only for those."""
    segment_udf = F.arrow_udf(
        lambda texts: segment_by_anchor(texts, window, anchor_bytes), SEGMENTS_SCHEMA
    )
    segmented = scratch.table(
        pieces.select("key", "offset", segment_udf("data").alias("cuts"))
    )
    segments = segmented.select("key", "offset", F.inline("cuts"))
    counts = segments.groupBy("anchor").agg(F.sum("n_anchors").alias("count"))
    repeated_anchors = scratch.table(counts.filter(F.col("count") > 1).select("anchor"))
    candidates = scratch.table(
        lookup_join(segments, repeated_anchors, "anchor", "semi")
        .groupBy("key", "offset")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length", "anchor"))).alias(
                "cuts"
            )
        )
    )
    scratch.release(segmented)
    data = F.substring("data", F.col("start") + 1, F.col("length"))
    return scratch.table(
        pieces.join(candidates, ["key", "offset"])
        .select("key", "offset", "data", F.inline("cuts"))
        .select("key", "anchor", F.expr("offset + start AS offset"), data.alias("data"))
        .withColumn("segment", F.xxhash64("data"))
    )


def _find_repeated_runs(
    segments: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return the byte ``runs`` covered by repeated windows, per distinct ``segment`` with any."""
    spark = segments.sparkSession
    scratch_dir = scratch.folder()
    files.make_dirs(spark, scratch_dir)
    # Adaptive query execution sizes tasks by bytes, which is a poor proxy for this stage's cost.
    n_partitions = max(
        segments.count() // SEGMENTS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return scratch.table(
        segments.repartition(n_partitions, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(repeated_runs, window=window, folder=urlparse(scratch_dir).path),
            "segment long, found_at long, start long, end long",
        )
        .groupBy("segment")
        .agg(F.collect_list(F.struct("found_at", "start", "end")).alias("runs"))
    )
