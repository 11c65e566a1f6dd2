"""Tests comparing MinHash estimates with exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastegrid.llm.fingerprints import MinHash, fingerprint_documents
from tastegrid.llm.kernels import minhash
from tastegrid.sources.tables import create_local_table
from tests.llm import corpus


def jaccard(*texts):
    left, right = (
        set(zip(*(t.lower().split()[offset:] for offset in range(5)))) for t in texts
    )
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("kind", [MinHash(), MinHash(bins=1024, bits=1)])
def test_similarity_estimate_is_unbiased_for_short_and_long_texts(spark, kind):
    pairs = []
    for n_words, shift in (
        (10, 2),
        (10, 10),
        (600, 0),
        (600, 60),
        (600, 300),
        (600, 600),
    ):
        for seed in range(40):
            words = corpus.generate_text(seed, n_words + shift).split()
            left = " ".join(words[:n_words])
            right = " ".join(words[shift:])
            pairs.append((n_words, jaccard(left, right), left, right))
    df = create_local_table(
        spark, pairs, "n_words int, truth double, one string, other string"
    )
    df = df.withColumns({name: kind.fingerprint(name) for name in ("one", "other")})
    error = kind.likeness("one", "other") - F.col("truth")
    errors = (
        df.groupBy("n_words", "truth").agg(F.avg(error), F.max(F.abs(error))).collect()
    )
    assert all(
        abs(bias) < 0.025 and max_error < 0.17 for _, _, bias, max_error in errors
    )


def test_densify_fills_empty_bins_uniformly_from_non_empty_bins():
    minima = np.full((1, 1024), minhash.EMPTY_BIN, np.uint64)
    minima[0, :4] = range(4)
    (dense,) = minhash.densify(minima).astype(int)
    assert dense[:4].tolist() == [0, 1, 2, 3]
    assert np.bincount(dense) == pytest.approx([256] * 4, abs=50)


def test_fingerprints_match_iff_normalised_texts_match(spark):
    rows = corpus.EDGE_CASE_ROWS + [corpus.make_document_row(50, "two\nwords ")]
    result = fingerprint_documents(corpus.table(spark, rows)).collect()
    by_id = dict(result)
    assert (
        len(result) == len(rows)
        and len({tuple(row.fingerprint) for row in result}) == 10
    )
    assert by_id[1] == by_id[2] == by_id[3] == [0] * 16 and by_id[5] == by_id[50]
