"""Test the conditional random field against brute-force enumeration and on held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest

from tastegrid.llm import jobs
from tastegrid.llm.kernels import crf
from tastegrid.llm.kernels.line_features import extract_line_features
from tastegrid.llm.quality_classifier import fit_quality
from tastegrid.sources.tables import create_local_table
from tests.llm import corpus


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 0, 7, 2, 5])
    emissions = rng.normal(0, 2, lengths.sum())
    transitions = rng.normal(size=(2, 2))
    marginals, log_partition = [], 0.0
    for chain in np.split(emissions, np.cumsum(lengths)[:-1]):
        label_sequences = np.array(list(product((0, 1), repeat=len(chain))), int)
        potentials = np.exp(
            [
                chain @ y + sum(transitions[p] for p in pairwise(y))
                for y in label_sequences
            ]
        )
        marginals += list(potentials @ label_sequences / potentials.sum())
        log_partition += np.log(potentials.sum())
    actual_marginals, _, actual_log_partition = crf.forward_backward(
        emissions, transitions, lengths
    )
    assert [*actual_marginals, actual_log_partition] == pytest.approx(
        [*marginals, log_partition]
    )


def test_forward_backward_is_stable_on_long_chain_with_extreme_emissions():
    emissions = np.resize([2000.0, -2000.0, 0.0], 20_000)
    marginals, _, log_partition = crf.forward_backward(
        emissions, np.eye(2) * 5, np.array([20_000])
    )
    assert np.isfinite(log_partition) and marginals[:3] == pytest.approx([1, 0, 0.5])


def test_gradient_matches_finite_differences():
    lines = extract_line_features(
        [corpus.generate_text(seed).encode() for seed in range(3)] + [b"", b"a | b"]
    )
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=len(lines.lengths))
    weights, direction = rng.normal(0, 0.3, (2, crf.N_WEIGHTS))
    result_minus, (_, gradient), result_plus = (
        crf.block_loss(lines, lines.per_text, labels, weights + step * direction)
        for step in (-1e-5, 0, 1e-5)
    )
    assert gradient @ direction == pytest.approx(
        (result_plus[0] - result_minus[0]) / 2e-5, rel=1e-5
    )


def test_held_out_recall_is_at_least_90_percent_per_class(spark):
    labels = {
        doc_id: quality
        for doc_id, quality, _ in corpus.read_test_data_rows("labels", "sf0.01")
    }
    scored = jobs.quality_scores(spark, corpus.get_test_data_dir("sf0.01")).collect()
    for label in (0, 1):
        predicted = [
            r.predicted for r in scored if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0


def test_score_reflects_clean_text_fraction_and_handles_edge_cases(spark):
    # Every other text is deliberately corrupted.
    texts = [
        corpus.generate_text(i).replace(" ", "$$ " if i % 2 else " ") for i in range(60)
    ]
    labels = [(100 + i, 1 - i % 2) for i in range(60)] * 2 + [
        (None, 1),
        (1, 1),
        (2, None),
    ]
    clean = corpus.generate_text(70, 180)
    corrupted = corpus.generate_text(71, 60).replace(" ", "$$ ")
    rows = (
        corpus.make_document_rows(texts)
        + corpus.EDGE_CASE_ROWS
        + [corpus.make_document_row(99, f"{clean}\n{corrupted}")]
    )
    docs = corpus.table(spark, rows)
    model = fit_quality(
        docs, create_local_table(spark, labels, "doc_id bigint, quality int")
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert (
        by_id[1].score
        == by_id[2].score
        == by_id[3].score
        == model.good_share
        == 32 / 63
    )
    assert by_id[99].n_bad_lines == 2
    assert by_id[99].score == pytest.approx(
        len(clean) / len(clean + corrupted), abs=0.05
    )
