"""Tests for joining user and item vectors to pairs partitioned into grid cells."""

import pytest

from tastegrid.jobs import get_job_registry
from tastegrid.model import FactorModel
from tastegrid.plans import cells, units
from tastegrid.plans.cells import join_vectors
from tastegrid.plans.joins import join_users_and_items
from tests.support import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_cell_join_matches_plain_join_with_hot_null_and_unknown_ids(
    spark, many_hot_keys, how
):
    pairs = spark.range(600).selectExpr(
        "id",
        "if(id % 3 = 0, 7, nullif(id % 41 - 5, 2)) user_id",
        "int(nullif(id % 23, 3)) item_id",
    )
    users, items = (
        spark.range(-3, n).selectExpr("id", "array(id) features") for n in (30, 20)
    )
    actual = join_vectors(pairs, users, items, 1, how)
    expected = join_users_and_items(pairs, users, items, how)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected.collect())


@pytest.mark.parametrize(
    "name",
    [
        "objective_gradient",
        "training_objective",
        "prediction_calibration",
        "approx_error_quantiles",
        "worst_fit_items",
        "user_order_agreement",
        "model_rmse",
    ],
)
def test_ratings_are_not_shuffled_with_vectors(
    spark, supplied, no_broadcast, capsys, name
):
    get_job_registry()[name](spark, supplied.path).explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    joined_columns = ("user_id", "item_id", "features")
    assert shuffles and not [
        node for node in shuffles if all(name in node for name in joined_columns)
    ]


def test_single_precision_vectors_need_fewer_cells(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(units, "UNIT_BYTES", 130 * 100 * 8)
    monkeypatch.setattr(cells, "cores", lambda _: 1)
    pairs = spark.range(2000).selectExpr("id % 200 user_id", "id DIV 10 item_id")
    n_cells = {}
    for dtype in ("float", "double"):
        vectors = spark.range(200).selectExpr(
            "id", f"array_repeat({dtype}(id), 100) features"
        )
        joined = FactorModel(100, vectors, vectors).with_vectors(pairs)
        matched = joined.filter(
            "user_features[99] = user_id AND item_features[99] = item_id"
        )
        assert matched.count() == 2000
        n_cells[dtype] = joined.rdd.getNumPartitions()
    assert n_cells == {"float": 4, "double": 12}
