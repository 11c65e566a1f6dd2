"""Compression-based language identification: predict the language with the shortest code length.

Each language has a byte context tree for prediction by partial matching (PPM). Spark counts the
n-grams of all training texts. The counts are then frozen, so each text is scored independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastegrid.kernels.batches import to_vectors
from tastegrid.llm.documents import LETTER_PATTERN, with_document_key
from tastegrid.llm.kernels.ppm import (
    MAX_ORDER,
    ContextTree,
    TreeShard,
    code_lengths,
    count_grams,
    build_context_tree,
    build_tree_shard,
    shard_code_lengths,
)
from tastegrid.plans.scratch import Scratch

UNDETERMINED = "und"
GRAMS_PER_CONTEXT = 256


@dataclass(frozen=True)
class LanguageModel:
    """PPM model with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, spark: SparkSession, text: Column | str) -> Column:
        """Return an array column with the full text's code length in bits for each language."""
        # Broadcast plain tuples: pickle refers to classes by name, and executors lack these classes.
        order = self.order
        trees_bc = spark.sparkContext.broadcast([*map(tuple, self.trees.values())])

        def compute_bits(texts):
            trees = [ContextTree(*arrays) for arrays in trees_bc.value]
            return to_vectors(code_lengths(texts, trees, order))

        return F.arrow_udf(compute_bits, "array<double>")(text)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score`` for each row.

        Ties resolve to the first language by name. Texts that are null or have no letters get
        ``und`` with score 0, as do all texts if the model has no languages.
        """
        keyed_docs = with_document_key(docs)
        if not self.trees:
            return keyed_docs.selectExpr(
                "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
            )
        bits = self.code_lengths(docs.sparkSession, "text").alias("bits")
        return _select_best_language(
            keyed_docs.select("doc_id", _has_letters(), bits), list(self.trees)
        )


@dataclass(frozen=True)
class ShardedLanguageModel:
    """PPM model too large for one broadcast, stored as an n-gram table partitioned by ``shard``.

    Texts are scanned once per shard, and executors hold one shard at a time.
    """

    order: int
    languages: list[str]
    grams: DataFrame
    n_shards: int

    def shard(self, shard_id: int) -> list[TreeShard | None]:
        """Load a shard for each language, or None for a language with no contexts in it."""
        shard_grams = self.grams.filter(F.col("shard") == shard_id)
        shards = {
            lang: build_tree_shard(*arrays)
            for lang, arrays in _iter_language_grams(shard_grams, "count", "excluded")
        }
        return [shards.get(lang) for lang in self.languages]

    def code_length_table(self, docs: DataFrame) -> DataFrame:
        """Return one row per distinct ``key`` with ``bits``, its code length in each language."""
        spark = docs.sparkSession
        keyed_docs = with_document_key(docs)
        totals = None
        with Scratch(spark) as scratch:
            for shard_id in range(self.n_shards):
                shards_bc = spark.sparkContext.broadcast(
                    [s and tuple(s) for s in self.shard(shard_id)]
                )
                raw_bits = F.array_repeat(
                    8.0 * F.octet_length("text"), len(self.languages)
                )
                scores = keyed_docs.select(
                    "key", raw_bits.alias("bits"), self._added(shards_bc).alias("added")
                )
                scores = scores.dropDuplicates(["key"])
                if totals is not None:
                    scores = scores.drop("bits").join(totals, "key")
                bits = F.zip_with("bits", "added", lambda acc, delta: acc + delta)
                prev_totals, totals = totals, scratch.table(
                    scores.select("key", bits.alias("bits"))
                )
                scratch.release(prev_totals)
                shards_bc.destroy()
            return scratch.keep(totals)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language, with the same output as :meth:`LanguageModel.identify`."""
        keyed_docs = with_document_key(docs).select("key", "doc_id", _has_letters())
        return _select_best_language(
            keyed_docs.join(self.code_length_table(docs), "key"), self.languages
        )

    def _added(self, shards_bc: Broadcast) -> Column:
        order = self.order

        def compute_bits(texts):
            shards = [arrays and TreeShard(*arrays) for arrays in shards_bc.value]
            return to_vectors(shard_code_lengths(texts, shards, order))

        return F.arrow_udf(compute_bits, "array<double>")("text")


def fit_languages(
    docs: DataFrame, order: int = 4, max_grams: int = 4_000_000
) -> LanguageModel | ShardedLanguageModel:
    """Fit a model on all rows with a ``lang`` and a non-empty ``text``, including duplicates.

    Contexts have up to ``order`` bytes, and no n-grams are pruned. Each broadcast holds at most
    ``max_grams`` n-grams of up to 32 bytes each. Larger models are sharded, which costs one scan of
    the texts per shard but does not change the code lengths.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    if max_grams < GRAMS_PER_CONTEXT:
        raise ValueError(
            f"max_grams must hold a whole context, {GRAMS_PER_CONTEXT} grams"
        )
    texts = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    gram = F.col("gram")
    sentinel_bit = F.col("one")
    count = F.sum("count").alias("count")
    sentinel_bits = F.lit([256**length for length in range(1, order + 2)])
    with Scratch(docs.sparkSession) as scratch:
        counts = scratch.table(
            texts.mapInArrow(
                lambda batches: count_grams(batches, order),
                "lang string, gram long, count long",
            )
            .groupBy("lang", "gram")
            .agg(count)
            .withColumn("one", F.explode(sentinel_bits))
            .filter(gram >= sentinel_bit)
            .groupBy("lang", "one", (gram % sentinel_bit + sentinel_bit).alias("gram"))
            .agg(count)
        )
        grams_per_lang = dict(counts.groupBy("lang").count().collect())
        if sum(grams_per_lang.values()) <= max_grams:
            trees = {
                lang: build_context_tree(*arrays)
                for lang, arrays in _iter_language_grams(counts, "count")
            }
            return LanguageModel(order, trees)
        n_shards = _choose_shard_count(counts, sum(grams_per_lang.values()), max_grams)
        sharded = _with_exclusion_probability(counts).withColumn(
            "shard", _shard_id(n_shards)
        )
        grams = scratch.keep(scratch.table(sharded, "shard"))
        return ShardedLanguageModel(order, sorted(grams_per_lang), grams, n_shards)


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("lang", F.shiftright("gram", 8)), F.lit(n_shards)).cast(
        "int"
    )


def _choose_shard_count(counts: DataFrame, n_grams: int, max_grams: int) -> int:
    """Find a shard count such that no shard exceeds ``max_grams`` n-grams."""
    n_shards, max_shard_size = 1, n_grams
    while max_shard_size > max_grams:
        n_shards = math.ceil(n_shards * max_shard_size / max_grams)
        max_shard_size = (
            counts.groupBy(_shard_id(n_shards)).count().agg(F.max("count")).first()[0]
        )
    return n_shards


def _with_exclusion_probability(counts: DataFrame) -> DataFrame:
    """Add the probability of each n-gram's lower-order suffix, which may be in another shard."""
    context_window = Window.partitionBy("lang", F.shiftright("gram", 8))
    prob = F.col("count") / F.sum(F.col("count") + 1).over(context_window)
    # Skip the highest-order n-grams, since they are never the suffix of another n-gram.
    suffixes = counts.filter(F.col("one") < counts.agg(F.max("one")).first()[0])
    suffix_probs = suffixes.select(
        "lang", F.col("gram").alias("shorter"), prob.alias("share")
    )
    sentinel_bit = F.shiftright("one", 8)
    return (
        counts.withColumn("shorter", F.col("gram") % sentinel_bit + sentinel_bit)
        .join(suffix_probs, ["lang", "shorter"], "left")
        .select(
            "lang",
            "gram",
            "count",
            F.coalesce("share", F.lit(1 / 256)).alias("excluded"),
        )
    )


def _iter_language_grams(
    grams: DataFrame, *columns: str
) -> Iterator[tuple[str, list[np.ndarray]]]:
    """Yield each language in name order, with arrays of its sorted n-grams and ``columns``."""
    table = grams.select("lang", "gram", *columns).toArrow()
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = (
            table.filter(pc.field("lang") == lang).drop_columns("lang").sort_by("gram")
        )
        yield lang, [column.to_numpy() for column in lang_table.columns]


def _has_letters() -> Column:
    return F.col("text").rlike(LETTER_PATTERN).alias("readable")


def _select_best_language(
    scored_docs: DataFrame, languages: Sequence[str]
) -> DataFrame:
    bits = F.col("bits")
    min_bits = F.col("least")
    has_letters = F.col("readable")
    best_lang = F.lit(list(languages))[F.array_position(bits, min_bits) - 1]
    normalizer = F.aggregate(
        bits, F.lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
    )
    return scored_docs.withColumn("least", F.array_min(bits)).select(
        "doc_id",
        F.when(has_letters, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letters, 1 / normalizer).otherwise(0.0).alias("score"),
    )
