"""Tests for skew-resistant joins, row numbering, work units and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tastegrid.jobs import assessment, get_job_registry
from tastegrid.kernels.batches import group_totals, run_sums, rebatch
from tastegrid.model import FactorModel
from tastegrid.plans import joins
from tastegrid.plans.numbering import with_row_number
from tastegrid.plans.scratch import SHUFFLE_CLEANUP_CONF, Scratch, get_shared_dir
from tastegrid.plans.session import session_defaults
from tastegrid.plans.units import cogroup_by_unit, compute_num_shards
from tests.support import assert_same_rows


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return facts and an item lookup. A third of facts share a hot key; a third have null keys."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    item_id_expr = (
        "CASE id % 3 WHEN 0 THEN 5000000000 WHEN 1 THEN id % 1000 END AS item_id"
    )
    facts = spark.range(0, 60_000, 1, 3).selectExpr("id AS user_id", item_id_expr)
    items = spark.range(900).selectExpr(
        "if(id = 0, 5000000000, id) AS item_id", "2 * id AS value"
    )
    return facts, items


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, no_broadcast, how):
    facts, items = skewed
    salted = joins.lookup_join(facts, items, "item_id", how, joins.HotKeys(facts))
    unsalted = facts.join(items, "item_id", how)
    assert salted.columns == unsalted.columns
    actual, expected = (
        df.toArrow().sort_by("user_id").to_pydict() for df in (salted, unsalted)
    )
    assert actual == expected


def test_salted_join_distributes_hot_and_null_keys_evenly(spark, skewed, no_broadcast):
    facts, items = skewed
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = joins.lookup_join(
            facts, items, "item_id", "left", joins.HotKeys(facts)
        )
        sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and max(sizes) < 0.2 * sum(sizes)


def test_narrowed_model_keeps_only_factors_for_requested_pairs(spark):
    factors = spark.range(2_000_000).selectExpr("id", "array(double(id)) AS features")
    pairs = spark.range(-1, 5).selectExpr("id AS user_id", "7 + pmod(id, 2) AS item_id")
    model = FactorModel(1, factors, factors).narrowed_to(pairs)
    assert (model.users.count(), model.items.count()) == (5, 2)
    expected = [(user, 7 + user % 2, user * (7.0 + user % 2)) for user in range(5)]
    assert_same_rows(model.predict(pairs), expected)
    assert_same_rows(model.predict(pairs, keep_cold=True), [*expected, (-1, 8, None)])


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 7))
def test_group_totals_are_independent_of_batch_boundaries(keys, batch_size):
    def sum_groups(batch, bounds):
        return run_sums(batch["at"].to_numpy(), bounds)

    rows = pa.record_batch(
        {"key": pa.array(keys, pa.int64()), "at": np.arange(len(keys))}
    )
    actual = [
        (first_row["key"], first_row["at"], total)
        for first_rows, totals in group_totals(
            rebatch([rows], batch_size), sum_groups, "key"
        )
        for first_row, total in zip(first_rows.to_pylist(), totals, strict=True)
    ]
    indices_by_key = {
        key: [i for i, row_key in enumerate(keys) if row_key == key] for key in keys
    }
    assert actual == [
        (key, indices[0], sum(indices)) for key, indices in indices_by_key.items()
    ]


def test_row_number_matches_window_function_when_group_spans_partitions(spark):
    df = spark.range(0, 300_000, 1, 5).selectExpr(
        "id",
        "if(id % 3 = 0, 7, id % 11) AS team",
        "nullif(xxhash64(id) % 50000, 0) AS points",
    )
    order = [F.desc_nulls_last("points"), F.col("id")]
    numbered_df = with_row_number(df, ["team"], order, "place")
    assert len(numbered_df.inputFiles()) > 1
    comparison_df = numbered_df.withColumn(
        "true", F.row_number().over(Window.partitionBy("team").orderBy(*order))
    )
    assert (
        comparison_df.filter("place = `true`").count()
        == comparison_df.count()
        == 300_000
    )


def test_cogroup_by_unit_passes_all_resident_rows_and_sorted_streamed_rows(spark):
    def summarize(resident, streamed):
        sort_keys = [key for batch in streamed for key in batch["turn"].to_pylist()]
        row = {
            "unit": resident["unit"][0].as_py(),
            "held": resident.num_rows,
            "turns": sort_keys,
        }
        schema = {"unit": pa.int64(), "held": pa.int64(), "turns": pa.list_(pa.int64())}
        yield pa.RecordBatch.from_pylist([row], pa.schema(schema))

    resident = spark.range(97 * 4).selectExpr("id % 4 AS unit", "array(id) AS payload")
    streamed = spark.range(1000).selectExpr("1 + id % 4 AS unit", "-id AS turn")
    schema = "unit bigint, held bigint, turns array<bigint>"
    expected = [
        (0, 97, []),
        *((unit, 97, sorted(range(1 - unit, -1000, -4))) for unit in (1, 2, 3)),
    ]
    assert_same_rows(
        cogroup_by_unit(resident, streamed, summarize, schema, 2, ["turn"]), expected
    )


@pytest.mark.parametrize("n_items", [10, 999, 1000, 10**9])
def test_shards_do_not_exceed_capacity(n_items):
    n_shards = compute_num_shards(10**10, 10**8, n_items, capacity=1000)
    assert 10**8 / n_shards + min(n_items, 10**10 / n_shards) <= 1000


def test_scratch_space_cleans_up_after_failure(spark):
    def list_shared_files():
        return {
            path for path in Path(get_shared_dir(spark)).rglob("*") if path.is_file()
        }

    initial_files = list_shared_files()
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        assert scratch.table(spark.range(10)).count() == 10
        assert list_shared_files() > initial_files
        raise ZeroDivisionError
    assert list_shared_files() == initial_files


def test_scratch_space_temporarily_enables_shuffle_cleanup_unless_overridden(spark):
    (conf_key,) = SHUFFLE_CLEANUP_CONF
    with Scratch(spark):
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"
    with session_defaults(spark, {conf_key: "false"}), Scratch(spark):
        assert spark.conf.get(conf_key) == "false"


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    "name",
    ["model_rmse", "rating_residuals", "objective_gradient", "predict_with_fallback"],
)
def test_scoring_plan_has_no_python_udf_forced_broadcast_or_cross_join(
    spark, supplied, no_broadcast, capsys, name
):
    plan = get_query_plan(get_job_registry()[name](spark, supplied.path), capsys)
    assert not [
        op for op in ("Python", "Arrow", "Broadcast", "Cartesian") if op in plan
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, supplied, no_broadcast, capsys
):
    plan = get_query_plan(
        assessment.prediction_calibration(spark, supplied.path), capsys
    )
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,score:float>" in plan
    assert "IsNotNull(score)" in plan
