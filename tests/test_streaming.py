"""Tests that streaming results are unaffected by redelivery, arrival order and crashes."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tastegrid.jobs import backfills
from tastegrid.jobs.inputs import InputTables
from tastegrid.kernels.adaptation import adapt_users
from tastegrid.kernels.batches import rebatch, to_matrix, to_vectors
from tastegrid.plans.scratch import get_shared_dir
from tastegrid.sources.lines import read_lines
from tastegrid.streaming.base import with_watermark
from tastegrid.streaming.ingest import LatestRatings, RatingCounts, TextIngest
from tastegrid.streaming.learning import OnlineTraining, UserAdaptation
from tastegrid.streaming.replay import TableArchive, replay
from tastegrid.streaming.serving import DailyError, PairScoring, PredictionFeedback
from tests import brute_force
from tests.support import assert_same_rows


def crash_before_commit(job, *streams):
    """Simulate a crash after a micro-batch is written but before it is committed."""
    write_batch = job.write_batch

    def write_and_crash(batch, batch_id):
        write_batch(batch, batch_id)
        raise RuntimeError("made-up crash")

    job.write_batch = write_and_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.start(*streams).awaitTermination()


def run_with_crash_recovery(make_job, folder, *stream_batches):
    """Run a job on two batches per stream, crashing once so that the second is reprocessed."""
    archives = {
        f"{folder}/in{i}": TableArchive(first, "")
        for i, (first, _) in enumerate(stream_batches)
    }
    for batch_index in (0, 1):
        for (input_dir, archive), batches in zip(archives.items(), stream_batches):
            archive.deliver(batches[batch_index], input_dir)
        streams = [archive.follow(input_dir) for input_dir, archive in archives.items()]
        if batch_index:
            crash_before_commit(make_job(), *streams)
        make_job().start(*streams).awaitTermination()
    return make_job().read()


@pytest.fixture
def inputs(spark, supplied):
    return InputTables(spark, supplied.path)


@pytest.fixture
def scrambled_feed(inputs):
    """Return two overlapping batches: a pseudorandom half of the events, then the full feed."""
    feed = inputs.table("rating_feed")
    return feed.filter("hash(event_id) > 0"), feed


def test_rating_counts(spark, supplied, inputs, scrambled_feed, tmp_path):
    result = run_with_crash_recovery(
        lambda: RatingCounts(spark, str(tmp_path), inputs.ratings),
        tmp_path,
        scrambled_feed,
    )
    assert_same_rows(result, supplied.sql(backfills.STREAM_RATING_COUNTS_SQL))


def test_latest_ratings(spark, supplied, scrambled_feed, tmp_path):
    result = run_with_crash_recovery(
        lambda: LatestRatings(spark, str(tmp_path)), tmp_path, scrambled_feed
    )
    assert_same_rows(result, supplied.sql(backfills.STREAM_LATEST_RATINGS_SQL))


def test_daily_error(spark, supplied, inputs, scrambled_feed, tmp_path):
    result = run_with_crash_recovery(
        lambda: DailyError(spark, str(tmp_path), inputs.model), tmp_path, scrambled_feed
    )
    assert_same_rows(result, supplied.sql(backfills.STREAM_DAILY_RMSE_SQL))


def test_feedback_matches_requests_logged_weeks_late(
    spark, supplied, inputs, scrambled_feed, tmp_path
):
    requests = TableArchive(inputs.table("score_pairs"), "pair_id")
    reversed_batches = [
        requests.portion(requests.cuts(2), batch_index) for batch_index in (1, 0)
    ]
    result = run_with_crash_recovery(
        lambda: PredictionFeedback(spark, str(tmp_path), inputs.model),
        tmp_path,
        reversed_batches,
        scrambled_feed,
    )
    assert_same_rows(result, supplied.sql(backfills.STREAM_PREDICTION_FEEDBACK_SQL))


def test_watermark_bounds_state_without_changing_results(
    spark, supplied, inputs, tmp_path
):
    job = PredictionFeedback(spark, str(tmp_path), inputs.model)
    requests = inputs.table("score_pairs")
    feed = inputs.table("rating_feed")
    for request_batch in (requests, requests.limit(0)):
        streams = []
        for df, time_column in ((request_batch, "requested_at"), (feed, "received_at")):
            archive = TableArchive(df, time_column)
            input_dir = f"{tmp_path}/{time_column}"
            archive.deliver(df, input_dir)
            streams.append(
                with_watermark(archive.follow(input_dir), time_column, "3 days")
            )
        query = job.start(*streams)
        query.awaitTermination()
    assert_same_rows(job.read(), supplied.sql(backfills.STREAM_PREDICTION_FEEDBACK_SQL))
    join_state_rows, dedup_state_rows = (
        op.numRowsTotal for op in query.lastProgress.stateOperators
    )
    assert dedup_state_rows < feed.count() / 4
    # Without state eviction, the join would keep every request and each event under two day keys.
    assert join_state_rows < (2 * feed.count() + requests.count()) / 3


def test_user_adaptation(spark, inputs, tmp_path):
    archive = TableArchive(inputs.table("rating_feed"), "event_id")
    expected = replay(UserAdaptation(spark, f"{tmp_path}/once", inputs.model), archive)
    overlapping_batches = archive.portion(archive.cuts(3), 0), archive.rows
    result = run_with_crash_recovery(
        lambda: UserAdaptation(spark, str(tmp_path), inputs.model),
        tmp_path,
        overlapping_batches,
    )
    assert_same_rows(result, expected.collect())


def test_interrupted_backfill_completes_on_rerun(spark, supplied, inputs, tmp_path):
    class CrashAfterWriteArchive(TableArchive):
        def deliver(self, batch, folder):
            super().deliver(batch, folder)
            if (tmp_path / "checkpoint").exists():
                raise RuntimeError("made-up crash")

    job = PairScoring(spark, str(tmp_path), inputs.model)
    requests = inputs.table("score_pairs")
    with pytest.raises(RuntimeError, match="made-up crash"):
        replay(job, CrashAfterWriteArchive(requests, "pair_id"))
    assert 0 < job.read().count() < requests.count()
    for _ in range(2):
        predictions = replay(job, TableArchive(requests, "pair_id"))
        assert_same_rows(predictions, supplied.sql(backfills.STREAM_PREDICT_PAIRS_SQL))


def test_online_training(spark, supplied, inputs, scrambled_feed, tmp_path):
    result = run_with_crash_recovery(
        lambda: OnlineTraining(spark, str(tmp_path), inputs.model),
        tmp_path,
        scrambled_feed,
    )
    expected = dict.fromkeys(supplied.vectors, 0) | brute_force.count_ratings_by_id(
        supplied.events
    )
    assert_same_rows(
        result.drop("features"), [(*key, count) for key, count in expected.items()]
    )
    assert OnlineTraining(spark, str(tmp_path), inputs.model).latest_model().is_sound()


def test_backfill_limits_batch_size_and_cleans_up_scratch_tables(
    spark, supplied, inputs, tmp_path
):
    shared_dir = Path(get_shared_dir(spark))
    feed = inputs.table("rating_feed")
    initial_paths = set(shared_dir.iterdir())
    batch_rows = feed.count() // 4 + 1
    job = OnlineTraining(spark, str(tmp_path), inputs.model)
    result = replay(job, TableArchive(feed, "event_id"), batch_rows=batch_rows)
    expected = dict.fromkeys(supplied.vectors, 0) | brute_force.count_ratings_by_id(
        supplied.events
    )
    assert_same_rows(
        result.drop("features"), [(*key, count) for key, count in expected.items()]
    )
    assert job.versions.latest() == 3 and set(shared_dir.iterdir()) == initial_paths
    n_events = [
        job.read(i).selectExpr("sum(n_updates) / 2").first()[0] for i in range(5)
    ]
    assert np.diff(n_events).max() <= 1.02 * batch_rows


@pytest.mark.parametrize("length", [1.0, 8.0])
def test_batched_updates_match_sequential_updates_with_hot_user(length):
    rng = np.random.default_rng(0)
    users = np.repeat(range(40), [3000, *range(1, 40)])
    features = rng.normal(size=(len(users), 5))
    scores = rng.uniform(0, 5, len(users))
    features *= length / np.linalg.norm(features, axis=1, keepdims=True)
    data = {
        "user_id": users,
        "n_updates": users,
        "score": scores,
        "features": to_vectors(features),
    }
    result = pa.concat_batches(
        list(adapt_users(0.01, 0.02, rebatch([pa.record_batch(data)], 1700)))
    )
    for user, actual in enumerate(to_matrix(result["features"])):
        state_index, *event_indices = np.flatnonzero(users == user)
        expected = features[state_index]
        for step, i in enumerate(event_indices, user + 1):
            expected, _ = brute_force.update(
                expected, features[i], scores[i], 0.01, 0.02 / step, 0
            )
        np.testing.assert_allclose(actual, expected, atol=1e-11)


def test_text_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "first.tsv").write_text("1\t2\t3\n1\t2\t3\n\n")
    lines = read_lines(spark.readStream, str(input_dir))
    TextIngest(spark, str(tmp_path)).start(lines).awaitTermination()
    (input_dir / "second.tsv").write_text("4\t5\t0.5\n4\t5\n")
    crash_before_commit(TextIngest(spark, str(tmp_path)), lines)

    job = TextIngest(spark, str(tmp_path))
    job.start(lines).awaitTermination()
    assert_same_rows(job.read(), [("first.tsv", 2, 1, 6.0), ("second.tsv", 1, 1, 0.5)])
    assert_same_rows(
        job.quarantine.read(),
        [("first.tsv", "", "short"), ("second.tsv", "4\t5", "short")],
    )


def test_feedback_without_watermark_uses_no_state_store(
    spark, supplied, inputs, tmp_path
):
    job = PredictionFeedback(spark, str(tmp_path), inputs.model)
    streams = []
    for name in ("score_pairs", "rating_feed"):
        archive = TableArchive(inputs.table(name), "")
        input_dir = f"{tmp_path}/{name}"
        archive.deliver(archive.rows, input_dir)
        streams.append(archive.follow(input_dir))
    query = job.start(*streams)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert_same_rows(job.read(), supplied.sql(backfills.STREAM_PREDICTION_FEEDBACK_SQL))
