"""Test that job results are unchanged with broadcasts disabled and most keys treated as hot."""

import pytest

from tests.support import SQL_DEFINITIONS, assert_same_rows, run_job


@pytest.mark.parametrize(
    "name",
    [
        "baseline_rmse_comparison",
        "block_workload",
        "error_by_activity",
        "gradient_step",
        "model_rmse",
        "predict_with_fallback",
        "ratings_with_counts",
        "rerank_request_candidates",
    ],
)
def test_salting_preserves_results(spark, supplied, many_hot_keys, tmp_path, name):
    result = run_job(spark, name, supplied, tmp_path)
    assert result.columns == supplied.columns(SQL_DEFINITIONS[name])
    assert_same_rows(result.rows, supplied.sql(SQL_DEFINITIONS[name]))
