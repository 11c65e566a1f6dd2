"""Filter documents by quality using weak supervision.

Each rule votes good or bad on a document, or abstains. Expectation-maximisation estimates each
rule's accuracy from rule agreement across the corpus, without labels (Dawid and Skene, 1979;
Ratner et al., NIPS 2016). Documents are classified by their posterior probability of being good,
so a false positive from a single rule does not remove a document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.documents import (
    WORD_PATTERN,
    bind,
    count_matches,
    with_document_key,
    split_words,
)
from tastegrid.plans.scratch import Scratch, materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3
START_BITS = 32
# Fitting collects one count per vote pattern, so at most 3 ** MAX_RULES rows for any corpus.
MAX_RULES = 12
# Prior pseudocount for each estimate, which keeps it stable on a small corpus.
PRIOR_DOCUMENTS = 10
PRIOR_ACCURACY = 0.8
MAX_EM_STEPS = 200
EM_TOLERANCE = 1e-7

# Letters, joined by single hyphens or apostrophes, with ordinary punctuation around them.
PLAIN_WORD_PATTERN = (
    r"""["'(¿¡\p{Pi}]?+[\p{L}\p{M}]++(?:['’-][\p{L}\p{M}]++)*+[.,;:!?]?+["')\p{Pf}]?+"""
)
PLAIN_RUN_PATTERN = rf"(?<!\S)(?:\p{{L}}++ |{PLAIN_WORD_PATTERN}(?:\s++|\z))++"
LOWER_CASE_RUN_PATTERN = r"[\p{Ll} ]++"
TERMINATED_LINE_PATTERN = r"""(?s)\A.*[.!?"'…。！？”»][ \t\r]*+\z"""


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates over a document's quality signals. Abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to ``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    Rule("plain_words", "n_odd_words > 0.3 * n_words", "n_odd_words < 0.1 * n_words"),
    Rule("letterless_words", "n_letterless_words > 0.2 * n_words"),
    Rule(
        "letters",
        "n_non_letters > 0.25 * word_chars",
        "n_non_letters < 0.07 * word_chars",
    ),
    Rule("shouting", "n_capitals > 0.5 * word_chars"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 1 AND n_dup_lines > 0.3 * n_lines"),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    Rule("vocabulary", "n_distinct_words < 2 * sqrt(n_words)"),
    Rule(
        "sentence_ends",
        "n_ended_lines < 0.2 * n_lines",
        "n_ended_lines > 0.9 * n_lines",
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """Label model: the fraction of good documents and each rule's accuracy when not abstaining."""

    good_share: float
    accuracies: tuple[float, ...]

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        return 1 / (1 + math.exp(-self._log_odds(votes)))

    def probability_column(self, votes: Column) -> Column:
        """Compute :meth:`probability` for an array column of votes."""
        return 1 / (1 + F.exp(-self._log_odds(votes)))

    def _log_odds(self, votes):
        evidence = (
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return _logit(self.good_share) + sum(evidence)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty text) or with
    over half of their words in repeated phrases. Other texts are kept if the posterior probability
    ``quality`` is at least ``min_probability``. Duplicate rows are each evaluated and counted.
    """
    return _apply_quality_rules(
        materialize(_compute_signals(docs)), rules, min_probability
    ).drop("key")


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    with Scratch(docs.sparkSession) as scratch:
        scored = _apply_quality_rules(
            scratch.table(_compute_signals(docs)), rules, min_probability
        )
        rejected = materialize(scored.filter(~F.col("kept")).select("key").distinct())
    return with_document_key(docs).join(rejected, "key", "anti").select("row.*")


def fit_vote_model(
    pattern_counts: Sequence[tuple[Sequence[int], int]], n_rules: int
) -> VoteModel:
    """Fit the model with EM from (vote pattern, document count) pairs.

    Accuracies are clamped to at least 0.5, so a rule can get zero weight but is never inverted.
    """
    model = VoteModel(0.5, (PRIOR_ACCURACY,) * n_rules)
    for _ in range(MAX_EM_STEPS):
        n_good = 0.5 * PRIOR_DOCUMENTS
        n_total = PRIOR_DOCUMENTS
        n_correct, n_votes = [PRIOR_ACCURACY * PRIOR_DOCUMENTS] * n_rules, [
            PRIOR_DOCUMENTS
        ] * n_rules
        for votes, count in pattern_counts:
            p_good = model.probability(votes)
            n_good = n_good + count * p_good
            n_total = n_total + count
            for i, vote in enumerate(votes):
                if vote != ABSTAIN:
                    n_correct[i] += count * (p_good if vote == GOOD else 1 - p_good)
                    n_votes[i] += count
        accuracies = tuple(
            max(correct / n, 0.5) for correct, n in zip(n_correct, n_votes, strict=True)
        )
        prev = model
        model = VoteModel(n_good / n_total, accuracies)
        delta = math.dist(
            (prev.good_share, *prev.accuracies), (model.good_share, *accuracies)
        )
        if delta < EM_TOLERANCE:
            break
    return model


def _apply_quality_rules(
    signals: DataFrame, rules: Sequence[Rule], min_probability: float
) -> DataFrame:
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    with_votes = signals.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    model = fit_vote_model(
        sorted(with_votes.groupBy("votes").count().collect()), len(rules)
    )
    quality = model.probability_column(F.col("votes"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    passed = ~base_failed & (quality >= min_probability)
    return with_votes.withColumns(
        {"quality": quality, "base_failed": base_failed, "kept": passed}
    )


def _compute_signals(docs: DataFrame) -> DataFrame:
    """Compute the quality signals for each document.

    Most text is plain words, so these are stripped in long runs and the counts scan only the rest.
    """
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")
    non_plain = F.col("odd_text")
    non_lowercase = F.col("not_lower")
    helper_columns = {
        "words": split_words(text),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        "odd_text": F.regexp_replace(text, PLAIN_RUN_PATTERN, ""),
        "not_lower": F.regexp_replace(text, LOWER_CASE_RUN_PATTERN, ""),
    }
    n_non_plain_words = count_matches(non_plain, WORD_PATTERN)
    signals = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": count_matches(non_plain, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(
            tokens, _colliding_starts(F.col("windows"))
        ),
        "n_distinct_words": F.size(F.array_distinct(tokens)),
        "n_odd_words": n_non_plain_words,
        "n_letterless_words": n_non_plain_words - count_matches(non_plain, r"\p{L}\S*"),
        "n_non_letters": count_matches(non_lowercase, r"[^\p{L}\s\p{M}]"),
        "n_capitals": count_matches(non_lowercase, r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_ended_lines": F.size(
            F.filter(lines, lambda line: line.rlike(TERMINATED_LINE_PATTERN))
        ),
    }
    counts = (value.cast("bigint").alias(name) for name, value in signals.items())
    prepared = (
        with_document_key(docs)
        .withColumns(helper_columns)
        .withColumn("windows", _hashed_windows(tokens))
    )
    return prepared.select("key", "doc_id", *counts)


def _hashed_windows(tokens: Column) -> Column:
    """Return sorted bigints that pack each n-gram's hash (high bits) and start index (low bits)."""

    def encode_window(_: Column, start: Column) -> Column:
        digest = F.hash(*(tokens[start + offset] for offset in range(WINDOW_WORDS)))
        return F.shiftleft(digest.cast("bigint"), START_BITS).bitwiseOR(start)

    n_windows = F.size(tokens) - (WINDOW_WORDS - 1)
    return F.sort_array(F.transform(F.array_repeat(F.lit(0), n_windows), encode_window))


def _colliding_starts(windows: Column) -> Column:
    """Return the start indices of n-grams that share a hash, a superset of the repeated n-grams."""
    start_mask = (1 << START_BITS) - 1

    def matches_previous_hash(i: Column) -> Column:
        difference = windows[i].bitwiseXOR(windows[i - 1])
        return F.shiftrightunsigned(difference, START_BITS) == 0

    def get_pair_starts(i: Column) -> Column:
        return F.array(
            *(windows[i - lag].bitwiseAND(start_mask).cast("int") for lag in (0, 1))
        )

    indices = F.filter(F.sequence(F.lit(1), F.size(windows) - 1), matches_previous_hash)
    starts = F.array_distinct(F.flatten(F.transform(indices, get_pair_starts)))
    return F.when(F.size(windows) > 1, starts).otherwise(F.array())


def _words_in_repeated_windows(tokens: Column, starts: Column) -> Column:
    """Count the words covered by repeated n-grams.

    The candidates at ``starts`` are sorted to make duplicates adjacent, then compared exactly.
    """

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(WINDOW_WORDS))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["phrase"].isin(
                *(F.get(ngrams, i + offset)["phrase"] for offset in (-1, 1))
            )

        repeated = F.filter(ngrams, is_duplicate)["start"]
        indices = F.transform(
            repeated, lambda start: F.sequence(start, start + WINDOW_WORDS - 1)
        )
        return F.size(F.array_distinct(F.flatten(indices)))

    return bind(F.sort_array(F.transform(starts, build_ngram)), count_covered_words)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
