"""Tests for quality rule metrics and the label model that weights the rules' votes."""

import random
from collections import Counter

import pytest

from tastegrid.llm import jobs, quality_rules
from tests.llm import corpus
from tests.support import assert_same_rows


def expected_base_counts(text):
    words, text = corpus.split_words(text), text or ""
    lines = [line for line in text.split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_python_reference(spark, tmp_path):
    texts = [
        "a a a",
        "a a a a",
        "a b c a b c d",
        "x\n\nx\n \n \nx \nx",
        "#<|> a b c a b C",
    ]
    rows = (
        corpus.EDGE_CASE_ROWS
        + corpus.make_document_rows(texts)
        + corpus.read_test_data_rows()
    )
    results = jobs.quality_verdicts(
        spark, corpus.write_corpus_tables(spark, rows, tmp_path)
    ).collect()
    assert_same_rows(
        [row[:7] for row in results],
        [(row[0], *expected_base_counts(row[1])) for row in rows],
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many trigrams, about ten pairs collide under a 32-bit hash.
    text = corpus.generate_text(0, 300_000) + " a b c a b c"
    result = quality_rules.evaluate_quality(
        corpus.table(spark, corpus.make_document_rows([text]))
    ).first()
    assert result.n_repeat_words == expected_base_counts(text)[4] == 6


def test_quality_signals_handle_punctuation_digits_and_unicode(spark):
    text = "It's well-known, (Ünï) 42 a#b -- ÉCOLE.\t\nno end here\n \n«Fin»"
    result = quality_rules.evaluate_quality(
        corpus.table(spark, corpus.make_document_rows([text]))
    ).first()
    assert (result.n_words, result.n_odd_words, result.n_letterless_words) == (11, 3, 2)
    assert (result.n_capitals, result.n_non_letters) == (8, 13)
    assert (result.n_lines, result.n_ended_lines) == (3, 2)


def test_predictions_match_unseen_labels(spark):
    labels = {
        doc_id: quality
        for doc_id, quality, _ in corpus.read_test_data_rows("labels", "sf0.01")
    }
    results = jobs.quality_verdicts(spark, corpus.get_test_data_dir("sf0.01")).collect()
    correct = [
        r.kept == labels[r.doc_id]
        for r in results
        if r.doc_id in labels and not r.base_failed
    ]
    assert sum(correct) >= 0.99 * len(correct) > 0


def test_filter_tolerates_one_failed_rule_but_not_several(spark):
    clean = [corpus.generate_text(seed) for seed in range(20)] + [
        corpus.generate_text(20).replace(".", "")
    ]
    # Deliberately corrupted to resemble a navigation bar and markup.
    corrupted = [
        corpus.generate_text(21).replace(" ", " | "),
        corpus.generate_text(22).replace(" ", "### "),
    ]
    docs = corpus.table(
        spark,
        corpus.make_document_rows(clean + corrupted) * 2 + corpus.EDGE_CASE_ROWS[:5],
    )
    filtered = quality_rules.drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(filtered.select("text"), zip(clean * 2))


def test_vote_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.75, 0.6)
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = quality_rules.fit_vote_model(list(pattern_counts.items()), 4)
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )
