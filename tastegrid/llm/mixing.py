"""Mix sources to target weights using hash-based document sampling.

Each source meets its target with zero or more full passes plus one partial pass, which samples the
documents whose hash (``draw``) is below a threshold. The threshold comes from a histogram of word
counts by hash, refining only the bucket that contains the target. Documents are never sorted or
shuffled. Hashes do not depend on the budget, so a smaller budget yields a subset of a larger mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.documents import WORD_PATTERN, count_matches, with_document_key
from tastegrid.plans.joins import lookup_join
from tastegrid.plans.numbering import with_row_number
from tastegrid.plans.scratch import Scratch, materialize

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 12


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines how many copies of each document a mix contains.

    ``sources`` has ``source``, ``source_size``, ``target``, ``passes`` and ``threshold``. Null is a
    valid source. Rows with the same id and text share a sampling hash and a copy count.
    """

    sources: DataFrame
    seed: int

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (sampled
        word count), ``source`` and ``copies``."""
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return self._with_copies(docs).select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with all input columns and one row per sampled copy."""
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return self._with_copies(docs).select("row", repeats).select("row.*")

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
        return _join_on_source(
            _with_size_and_draw(docs, self.seed), self.sources
        ).withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 1.0,
    seed: int = 42,
) -> MixPlan:
    """Allocate ``budget`` times the total word count to sources by their ``weight`` in ``weights``.

    Each target is capped at ``max_repeats`` times the source's word count, and the excess is
    redistributed by weight. Sources with no positive weight or no words get nothing. Documents are
    sampled whole, so a source misses its target by at most half of the document at its threshold.
    """
    if budget < 0 or max_repeats < 0:
        raise ValueError("budget and max_repeats must not be negative")
    with Scratch(docs.sparkSession) as scratch:
        sizes = scratch.table(
            _with_size_and_draw(docs, seed).select("source", "size", "draw")
        )
        sources = scratch.table(
            sizes.unionByName(
                weights.select("source", "weight"), allowMissingColumns=True
            )
            .groupBy("source")
            .agg(
                F.sum("size").alias("source_size"),
                F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
            )
            .filter(F.isnotnull("source_size"))
        )
        targets = _with_targets(sources, budget, max_repeats)
        passes = F.floor(F.try_divide("target", "source_size")).cast("int")
        targets = targets.withColumn("passes", F.coalesce(passes, F.lit(0)))
        thresholds = _compute_sampling_thresholds(
            sizes, targets, scratch
        ).withColumnRenamed("source", "settled")
        plan = targets.join(
            thresholds, F.col("source").eqNullSafe(F.col("settled")), "left"
        )
        return MixPlan(materialize(plan.drop("settled").fillna({"threshold": 0})), seed)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    ranked = with_row_number(sources, [], [F.asc_nulls_last("source")], "place")
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("place") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def _with_size_and_draw(docs: DataFrame, seed: int) -> DataFrame:
    return with_document_key(docs, "source").withColumns(
        {
            "source": F.col("source").cast("string"),
            "size": count_matches(F.col("text"), WORD_PATTERN),
            "draw": F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "key"), 64 - SAMPLE_HASH_BITS
            ),
        }
    )


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    """Perform a null-safe join on ``source``, spreading skewed sources across tasks."""
    source_hash = F.xxhash64("source")
    lookup = per_source.withColumn("source_hash", source_hash).withColumnRenamed(
        "source", "listed"
    )
    joined = lookup_join(
        df.withColumn("source_hash", source_hash), lookup, "source_hash"
    )
    return joined.filter(F.equal_null("source", "listed")).drop("source_hash", "listed")


def _with_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until no more sources are capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * rate > cap
        remaining = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        rate_expr = F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        n_capped, next_rate = sources.agg(F.count_if(is_capped), rate_expr).first()
        if next_rate is None or n_capped == prev_n_capped:
            return sources.withColumn("target", F.least(weight * rate, cap))
        rate = max(rate, next_rate)
        prev_n_capped = n_capped


def _compute_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the exclusive upper bound on ``draw`` for each source that needs a partial pass."""
    remaining, words = F.col("wanted"), F.col("words")
    preceding_words = (
        F.sum(words).over(Window.partitionBy("source").orderBy("bucket")) - words
    )
    unresolved = targets.selectExpr(
        "source", "0L AS bucket", "target - passes * source_size AS wanted"
    ).filter(remaining > 0)
    resolved = []
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = scratch.table(
            _join_on_source(sizes, unresolved)
            .filter(F.shiftright("draw", shift + BUCKET_BITS) == F.col("bucket"))
            .groupBy("source", "wanted", F.shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("least"),
                (F.min("draw") == F.max("draw")).alias("single"),
            )
            .withColumn("wanted", remaining - preceding_words)
            .filter((remaining >= 0) & (remaining < words))
        )
        threshold = F.col("least") + (2 * remaining >= words).cast("int")
        resolved.append(
            boundaries.filter("single").select("source", threshold.alias("threshold"))
        )
        unresolved = boundaries.filter(~F.col("single")).select(
            "source", "bucket", "wanted"
        )
        if unresolved.isEmpty():
            break
    return reduce(DataFrame.union, resolved)
