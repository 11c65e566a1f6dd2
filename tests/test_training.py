"""Tests for SGD training: the update rule, data layouts, and resuming interrupted runs."""

import sys
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings

from tastegrid import SgdSettings
from tastegrid.jobs.inputs import InputTables
from tastegrid.training import biases
from tests import brute_force, made_up
from tests.support import assert_same_rows

RATINGS_SCHEMA = "user_id bigint, item_id bigint, score double"
TINY_RATINGS = [(0, 0, 4.0), (0, 1, 2.0), (1, 0, 5.0), (3, 1, 3.0), (3, 1, 1.0)]
FAST_SGD_SETTINGS = SgdSettings(rank=4, iterations=1)


@pytest.fixture
def lopsided(spark):
    """Return skewed synthetic low-rank ratings: a third for one item and a third from one user."""
    rng, n = np.random.default_rng(0), 45_000
    users = np.where(np.arange(n) % 3 == 0, 0, rng.integers(400, size=n))
    items = np.where(np.arange(n) % 3 == 1, 0, rng.integers(150, size=n))
    return spark.createDataFrame(made_up.generate_low_rank_scores(users, items))


def test_biases_match_reference_above_broadcast_threshold(
    spark, supplied, many_hot_keys, monkeypatch
):
    monkeypatch.setattr(biases, "MAX_BROADCAST_IDS", 0)
    fitted = biases.fit_biases(
        InputTables(spark, supplied.path).ratings, alternations=2
    )
    assert_same_rows(fitted, brute_force.compute_biases(supplied.ratings, 2))
