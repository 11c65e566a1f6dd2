"""Tests for shuffles and broadcasts when fitting the bias baseline."""

from tastegrid.jobs.inputs import InputTables
from tastegrid.plans.scratch import Scratch
from tastegrid.training import biases
from tests import brute_force
from tests.support import assert_same_rows


def test_large_bias_tables_are_shuffled_instead_of_broadcast(
    spark, supplied, no_broadcast, monkeypatch, capsys
):
    ratings = InputTables(spark, supplied.path).ratings
    write_table = Scratch.table

    def explain_and_write(scratch, df, *columns):
        df.explain()
        return write_table(scratch, df, *columns)

    # Either side is small enough to broadcast once, but not on every iteration.
    n_users = ratings.select("user_id").distinct().count()
    monkeypatch.setattr(biases, "MAX_BROADCAST_IDS", 2 * n_users)
    monkeypatch.setattr(Scratch, "table", explain_and_write)
    assert_same_rows(
        biases.fit_biases(ratings), brute_force.compute_biases(supplied.ratings, 10)
    )
    last_plan = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    assert "Broadcast" not in last_plan and last_plan.count("ENSURE_REQUIREMENTS") == 1
