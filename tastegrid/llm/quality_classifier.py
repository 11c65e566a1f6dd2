"""Score document quality with a line-level conditional random field (CRF).

The CRF labels each line good or bad (Lafferty, McCallum and Pereira, ICML 2001). A document's
score is the expected fraction of its bytes in good lines. Training needs only document-level
labels. Executors compute the likelihood and its gradient, and L-BFGS runs on the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.documents import with_document_key
from tastegrid.llm.kernels.crf import (
    FEATURES,
    N_WEIGHTS,
    line_marginals,
    loss_and_gradient,
    build_training_block,
)
from tastegrid.plans.scratch import Scratch

DOCUMENTS_PER_BLOCK = 256
# L2 penalties: one for the few line features, the other for transitions and the many word features.
FEATURE_PENALTY = 0.02
OTHER_PENALTY = 1.0
LBFGS_HISTORY_SIZE = 20
TOLERANCE = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Fitted CRF weights and the fraction of good documents in the training set."""

    weights: np.ndarray
    good_share: float

    def line_quality(self, text: Column | str) -> Column:
        """Return the byte ``length`` and ``good`` probability of each line that contains a word."""
        weights = self.weights
        return F.arrow_udf(
            lambda texts: line_marginals(texts, weights),
            "array<struct<length long, good double>>",
        )(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (0 to 1), ``n_lines`` and ``n_bad_lines``.

        Text that is null or has no words has no lines to score and defaults to ``good_share``.
        """
        lines = F.col("lines")

        def sum_lines(term: Callable[[Column], Column]) -> Column:
            return F.aggregate(lines, F.lit(0.0), lambda acc, line: acc + term(line))

        good_fraction = F.try_divide(
            sum_lines(lambda line: line["length"] * line["good"]),
            sum_lines(lambda line: line["length"]),
        )
        labelled = with_document_key(docs).select(
            "doc_id", self.line_quality("text").alias("lines")
        )
        return labelled.select(
            "doc_id",
            F.least(
                F.coalesce(good_fraction, F.lit(self.good_share)), F.lit(1.0)
            ).alias("score"),
            F.size(lines).alias("n_lines"),
            F.size(F.filter(lines, lambda line: line["good"] < 0.5)).alias(
                "n_bad_lines"
            ),
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_evaluations: int = 40,
    seed: int = 42,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_documents`` labels are randomly sampled and joined to their full text, using the
    lexicographically smallest if an id has several. Null labels and ids are ignored, labels are
    deduplicated, and an id with both labels counts as both. With no labels, all documents score 0.5.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        sample = (
            labels.select("doc_id", F.col("quality").cast("int").alias("label"))
            .filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
            .distinct()
            .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
            .orderBy("draw", "label")
            .limit(max_documents)
        )
        examples = scratch.table(
            with_document_key(docs)
            .join(F.broadcast(sample), "doc_id")
            .groupBy("draw", "label")
            .agg(F.min("text").alias("text"))
        )
        n_examples, n_good = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        weights = np.zeros(N_WEIGHTS)
        if n_examples:
            n_blocks = n_examples // DOCUMENTS_PER_BLOCK + 1
            blocks = scratch.table(
                examples.withColumn("block_no", F.pmod("draw", F.lit(n_blocks)))
                .groupBy("block_no")
                .applyInArrow(
                    lambda documents: build_training_block(documents), "block binary"
                )
            ).coalesce(min(n_blocks, spark.sparkContext.defaultParallelism))
            weights = minimise_lbfgs(
                partial(_objective, blocks), weights, max_evaluations
            )
    return QualityModel(weights, (n_good + 1) / (n_examples + 2))


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_evaluations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking on a strictly convex objective returning (value, gradient)."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    step = -gradient / max(np.linalg.norm(gradient), 1.0)
    for _ in range(max_evaluations - 1):
        expected_decrease = -step @ gradient
        if expected_decrease <= TOLERANCE * value:
            break
        new_value, new_gradient = objective(point + step)
        if not new_value <= value - 1e-4 * expected_decrease:
            step /= 3
            continue
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
        step = _quasi_newton_step(gradient, history)
    return point


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    step, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ step / (delta_x @ delta_grad))
        step -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for delta_x, delta_grad in history:
        step += (alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    return step


def _objective(blocks: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the L2-regularised loss and its gradient.

    Blocks are summed in a fixed order, so the result does not depend on partitioning.
    """
    rows = blocks.mapInArrow(
        partial(loss_and_gradient, weights=weights), "terms binary"
    ).collect()
    terms = sum(map(np.frombuffer, sorted(row.terms for row in rows)))
    penalties = np.full(N_WEIGHTS, OTHER_PENALTY)
    penalties[FEATURES] = FEATURE_PENALTY
    return terms[0] + penalties @ weights**2 / 2, terms[1:] + penalties * weights
