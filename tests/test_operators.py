"""Tests for operator edge cases that the standard tables do not cover."""

from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from tastegrid import FactorModel, split_ratings
from tastegrid.functions.vectors import dot
from tastegrid.kernels import contraction
from tastegrid.operators import order_agreement, profile
from tastegrid.operators.clusters import cluster_vectors
from tastegrid.operators.components import connected_components
from tastegrid.operators.current_ratings import CurrentRatings
from tastegrid.sources.tables import create_local_table
from tests import brute_force
from tests.support import assert_same_rows

RATINGS_SCHEMA = "user_id bigint, item_id bigint, score double"
FACTORS_SCHEMA = "id bigint, features array<double>"


@pytest.fixture
def tiny_model(spark):
    users = [(0, [1, 0]), (1, [0, 2]), (3, [1, 1])]
    items = [(0, [3, 1]), (1, [1, 2]), (2, [3, 0])]
    return FactorModel(
        2,
        create_local_table(spark, users, FACTORS_SCHEMA),
        create_local_table(spark, items, FACTORS_SCHEMA),
    )


@pytest.mark.parametrize("rank", [1, 32, 128, 1000])
def test_dot_product_sums_terms_in_order(spark, rank):
    left, right = np.random.default_rng(rank).normal(size=(2, rank))
    pairs = create_local_table(
        spark, [(left, right), (left, None)], "a array<double>, b array<double>"
    )
    products = pairs.repartition(1).select(dot("a", "b", rank))
    assert_same_rows(
        products, [(float((left * right).cumsum()[-1]),), (None,)], tolerance=0
    )


def test_split_depends_on_seed_but_not_row_order(spark):
    ratings = spark.range(2000).selectExpr(
        "id AS rating_id", "1 AS user_id", "1 AS item_id", "1 AS score"
    )
    train = set(split_ratings(ratings)[0].collect())
    assert train == set(split_ratings(ratings.repartition(7))[0].collect())
    reseeded_train = set(split_ratings(ratings, seed=1)[0].collect())
    assert len(train & reseeded_train) == pytest.approx(1280, abs=90)


def test_finds_hot_ids_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "if(id < 800, -1, if(id % 500 = 7, -2, if(id % 1001 = 0, -3, id)))"
    ratings = spark.range(0, 400_000, 1, 3).selectExpr(
        "id AS user_id", f"{item_expr} AS item_id"
    )
    estimates = {
        row[:2]: row.est_ratings for row in profile.hot_id_estimates(ratings).collect()
    }
    assert estimates == pytest.approx({("item", -1): 800, ("item", -2): 798}, abs=200)


def test_order_agreement_handles_users_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(order_agreement, "POINTS_PER_SLICE", 25)
    rng = np.random.default_rng(0)
    rows = [(0, int(rng.integers(60)), rng.random()) for _ in range(300)]
    rows += [
        (user, int(rng.integers(60)), float(rng.integers(4)))
        for user in [1] * 200 + [2] * 9
    ]
    users = create_local_table(
        spark, [(user, [1.0]) for user in range(3)], FACTORS_SCHEMA
    )
    items = create_local_table(
        spark, [(item, [item % 41]) for item in range(60)], FACTORS_SCHEMA
    )
    expected = []
    for user in range(3):
        pairs = combinations(
            [(item % 41, score) for row_user, item, score in rows if row_user == user],
            2,
        )
        signs = [
            np.sign((a[0] - b[0]) * (a[1] - b[1])) for a, b in pairs if a[1] != b[1]
        ]
        expected.append(
            (user, *map(signs.count, (1, -1, 0)), (1 + float(np.mean(signs))) / 2)
        )
    actual = order_agreement.order_agreement(
        create_local_table(spark, rows, RATINGS_SCHEMA), FactorModel(1, users, items)
    )
    assert_same_rows(actual, expected)


def test_connected_components_handles_long_chains(spark, monkeypatch):
    monkeypatch.setattr(contraction, "LINKS_PER_BATCH", 5)
    rows = [(step // 2, (step + 1) // 2, 1.0) for step in range(600) if step != 400]
    assert_same_rows(
        connected_components(create_local_table(spark, rows, RATINGS_SCHEMA)),
        brute_force.find_connected_components(rows),
    )


def test_assigns_one_cluster_per_distinct_vector_when_fewer_than_k(spark):
    rows = [
        (5, [0.0, 1.0]),
        (4, [-0.0, 1.0]),
        (3, [1e-30, 1.0]),
        (9, [2.0, 2.0]),
        (1, [2.0, 2.0]),
    ]
    clusters = cluster_vectors(
        create_local_table(spark, rows, FACTORS_SCHEMA), rank=2, k=16
    )
    assert_same_rows(
        clusters, [(1, 0, 0.0), (9, 0, 0.0), (3, 1, 0.0), (4, 2, 0.0), (5, 2, 0.0)]
    )


def test_merge_is_idempotent_and_ignores_stale_events(spark, tmp_path):
    def make_ratings(id_column, rows):
        rows = [(*row[:4], row[4] and datetime(2024, 1, row[4])) for row in rows]
        return create_local_table(
            spark, rows, f"{id_column} bigint, {RATINGS_SCHEMA}, rated_at timestamp_ntz"
        )

    current = CurrentRatings(spark, str(tmp_path))
    current.rebuild(
        make_ratings(
            "rating_id", [(8, 1, 1, 1.0, 5), (9, 2, 1, 1.0, 5), (7, 3, 1, 1.0, None)]
        )
    )
    feed = make_ratings(
        "event_id",
        [(1, 1, 1, 2.0, 5), (2, 2, 1, 2.0, 4), (3, 3, 1, 2.0, None), (4, 4, 1, 2.0, 2)],
    )
    for events in (
        feed,
        feed,
        make_ratings("event_id", [(5, 4, 1, 3.0, 1), (6, 1, 1, 3.0, None)]),
    ):
        current.merge(events)
        expected = [(1, 2.0, True), (2, 1.0, True), (3, 2.0, True), (4, 2.0, False)]
        assert_same_rows(current.read().select("user_id", "score", "in_log"), expected)
