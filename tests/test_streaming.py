"""Tests that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from factorframe.jobs import inputs_sql, matrix, streams, streams_sql
from factorframe.jobs.inputs import load_stored_model
from factorframe.plans.workspace import small_table
from factorframe.sources.batch_folders import BatchFolders
from factorframe.sources.tables import stream_table
from factorframe.streaming.job import StreamJob
from factorframe.streaming.learning import MonthlyTrainer, OnlineRowTrainer
from factorframe.streaming.ratings import CellFileIngest, DegreeTracker, RatingIngest
from factorframe.streaming.serving import (
    ErrorMonitor,
    FeedbackMatcher,
    RequestScorer,
    ServedModel,
    union_requests_and_ratings,
)
from factorframe.training.grid import TrainingGrid
from factorframe.training.settings import Settings
from tests.support.frames import Stopped, inject_failure_at_call
from tests.support.tables import Tables, as_tuples, assert_same_rows, write_rows


@pytest.fixture(autouse=True)
def frequent_totals(monkeypatch):
    """Lower the compaction interval so that even a three-batch stream writes totals and reads them back."""
    monkeypatch.setattr(StreamJob, "fold_every", 2)


def inject_failure_after_batch(monkeypatch, job_class: type[StreamJob]) -> list[int]:
    """Fail a job once its second batch is processed but not committed. Return a live list of processed batch IDs."""
    batch_ids = []
    original_process = job_class.process

    def process_then_fail(job, batch_df, batch_id):
        original_process(job, batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise Stopped

    monkeypatch.setattr(job_class, "process", process_then_fail)
    return batch_ids


@pytest.fixture
def scrambled(spark, awkward, tmp_path):
    """Return a function that streams a table in three random batches, separating duplicates and consecutive events."""

    def create_stream(table_name):
        rows = awkward.rows(f"SELECT * FROM {table_name}")
        random.Random(table_name).shuffle(rows)
        for batch_id in range(3):
            path = tmp_path / "feed" / f"{table_name}.parquet" / f"{batch_id}.parquet"
            write_rows(path, table_name, rows[batch_id::3])
            os.utime(path, (batch_id + 1, batch_id + 1))
        return stream_table(
            spark, str(tmp_path / "feed"), table_name, bytes_per_batch=1
        )

    return create_stream


@pytest.fixture
def with_a_stop(spark, tmp_path, monkeypatch):
    """Return a function that fails a job just before its second batch commits, then restarts it to completion."""

    def run_with_restart(job_class: type[StreamJob], events_df, *args) -> StreamJob:
        batch_ids = inject_failure_after_batch(monkeypatch, job_class)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job_class(spark, str(tmp_path / "job"), *args).catch_up(events_df)
        job = job_class(spark, str(tmp_path / "job"), *args)
        job.catch_up(events_df)
        assert batch_ids == [0, 1, 1, 2]
        return job

    return run_with_restart


@pytest.fixture
def model(spark, awkward):
    return load_stored_model(spark, awkward.path)


def test_rating_ingest(awkward, scrambled, with_a_stop):
    job = with_a_stop(RatingIngest, scrambled("ratings"))
    assert_same_rows(
        job.result().drop("rated_at", "received_at"),
        awkward.arrow(streams_sql.STREAM_INGEST_RATINGS),
    )
    assert_same_rows(
        job.quarantine.read().select("route").distinct(), [("bad_id",), ("bad_rating",)]
    )


def test_degree_tracker(awkward, scrambled, with_a_stop):
    job = with_a_stop(DegreeTracker, scrambled("ratings"))
    assert_same_rows(job.result(), awkward.arrow(streams_sql.STREAM_DEGREES))
    shape_sql = f"WITH {inputs_sql.EVENTS} SELECT count(*), max(row_id), max(col_id) FROM events"
    assert_same_rows(job.shape.read(), awkward.arrow(shape_sql))


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (ErrorMonitor, "ratings", streams_sql.STREAM_WINDOWED_ERROR),
        (ServedModel, "factor_updates", streams_sql.STREAM_MERGE_FACTOR_UPDATES),
        (RequestScorer, "cell_requests", streams_sql.STREAM_SCORE_REQUESTS),
    ],
    ids=["error_monitor", "served_model", "request_scorer"],
)
def test_serving_job(awkward, model, scrambled, with_a_stop, kind, table, sql):
    assert_same_rows(
        with_a_stop(kind, scrambled(table), model).result(), awkward.arrow(sql)
    )


def test_feedback_matcher(awkward, model, scrambled, with_a_stop):
    events_df = union_requests_and_ratings(
        scrambled("cell_requests"), scrambled("ratings")
    )
    expected = awkward.arrow(streams_sql.STREAM_REQUEST_FEEDBACK)
    assert 0 < expected["rating_id"].null_count < expected.num_rows
    assert_same_rows(with_a_stop(FeedbackMatcher, events_df, model).result(), expected)


def test_failure_between_table_writes_causes_no_data_loss_or_duplicates(
    spark, awkward, tmp_path, monkeypatch
):
    inject_failure_at_call(monkeypatch, BatchFolders, "add", 3)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        streams.stream_files_to_cells(spark, awkward.path, str(tmp_path))
    cells_df = streams.stream_files_to_cells(spark, awkward.path, str(tmp_path))
    assert_same_rows(cells_df, awkward.arrow(streams_sql.STREAM_FILES_TO_CELLS))
    malformed_sql = (
        "SELECT line, status FROM classified WHERE status NOT IN ('ok', 'blank')"
    )
    quarantined_df = (
        CellFileIngest(spark, str(tmp_path)).quarantine.read().select("line", "reason")
    )
    assert_same_rows(
        quarantined_df, awkward.arrow(f"WITH {inputs_sql.PARSED_LINES} {malformed_sql}")
    )


def test_online_training_applies_ratings_exactly_once(
    spark, awkward, tmp_path, monkeypatch
):
    single_batch_rows = as_tuples(
        streams.stream_online_row_steps(spark, awkward.path, batches=1)
    )
    inject_failure_after_batch(monkeypatch, OnlineRowTrainer)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        streams.stream_online_row_steps(spark, awkward.path, str(tmp_path), batches=4)
    assert_same_rows(
        streams.stream_online_row_steps(spark, awkward.path, str(tmp_path), batches=4),
        single_batch_rows,
    )


def test_restart_does_not_retrain_completed_months(
    spark, awkward, tmp_path, monkeypatch
):
    single_batch_rows = as_tuples(
        streams.stream_continuous_training(spark, awkward.path, batches=1)
    )
    train_calls = inject_failure_at_call(monkeypatch, TrainingGrid, "train", 2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        streams.stream_continuous_training(
            spark, awkward.path, str(tmp_path), batches=4
        )
    assert_same_rows(
        streams.stream_continuous_training(
            spark, awkward.path, str(tmp_path), batches=4
        ),
        single_batch_rows,
    )
    assert [call[3].start for call in train_calls] == [0, 1, 1, 2]
    assert len(list(tmp_path.glob("models/*/_COMPLETE"))) == 3


def test_training_includes_late_ratings_for_published_months(
    spark, awkward, model, scrambled, tmp_path
):
    job = MonthlyTrainer(spark, str(tmp_path / "job"), model, Settings())
    job.catch_up(scrambled("ratings"))
    job.publish_open_month()
    assert_same_rows(
        job.result(), streams.stream_continuous_training(spark, awkward.path, batches=1)
    )


@pytest.mark.parametrize(
    ("job", "epochs"),
    [
        (streams.stream_files_to_cells, []),
        (streams.stream_online_row_steps, []),
        (streams.stream_continuous_training, [0, 1, 1, 2]),
        (matrix.upsert_rating_cells, []),
    ],
)
def test_incremental_run_matches_full_refresh(
    spark, awkward, tmp_path, monkeypatch, job, epochs
):
    initial_filters = {
        "ratings": "received_at < TIMESTAMPTZ '2024-02-15 00:00:00Z'",
        "rating_lines": "line_id % 2 = 0",
    }
    table_names = [*initial_filters, "row_factors", "col_factors"]
    initial_tables = Tables.write(
        tmp_path / "part",
        {
            n: awkward.rows(f"FROM {n} WHERE {initial_filters.get(n, True)}")
            for n in table_names
        },
    )
    full_refresh_rows = as_tuples(job(spark, awkward.path))
    out_dir = str(tmp_path / "out")
    train_calls = inject_failure_at_call(monkeypatch, TrainingGrid, "train", 0)
    assert set(as_tuples(job(spark, initial_tables.path, out_dir))) - set(
        full_refresh_rows
    )
    for _ in range(2):
        assert_same_rows(job(spark, awkward.path, out_dir), full_refresh_rows)
    assert [
        call[3].start for call in train_calls
    ] == epochs, "only the month that has grown is trained again"


def test_batch_reprocesses_only_affected_cells_and_days(
    spark, model, tmp_path, monkeypatch
):
    def create_events_df(*rows):
        schema = "row_id bigint, col_id bigint, micros bigint, request_id bigint, rating_id bigint, rating double"
        return small_table(spark, rows, schema)

    micros_per_day = 86_400_000_000
    job = FeedbackMatcher(spark, str(tmp_path), model)
    requests = [
        (row, 0, day * micros_per_day, 100 * row + day, None, None)
        for row in range(3)
        for day in (0, 30, 60)
    ]
    job.process(create_events_df(*requests), 0)
    feedback_calls = inject_failure_at_call(
        monkeypatch, FeedbackMatcher, "_with_feedback", 0
    )
    job.process(
        create_events_df(
            (0, 0, 5, None, 1, 4.0), (1, 0, 61 * micros_per_day, None, 2, 4.0)
        ),
        1,
    )
    assert_same_rows(feedback_calls[0][1].select("request_id").dropna(), [(0,), (160,)])
    assert_same_rows(
        job.result().select("request_id", "rating_id").dropna(), [(0, 1), (160, 2)]
    )


def test_ratings_for_unrequested_cells_are_stored_but_skip_matching(
    spark, model, tmp_path, monkeypatch
):
    schema = "row_id bigint, col_id bigint, micros bigint, request_id bigint, rating_id bigint, rating double"
    job = FeedbackMatcher(spark, str(tmp_path), model)
    feedback_calls = inject_failure_at_call(
        monkeypatch, FeedbackMatcher, "_with_feedback", 0
    )
    ratings = [(row, 0, 9, None, row, 4.0) for row in range(20)]
    job.process(small_table(spark, [*ratings, (3, 0, 5, 1, None, None)], schema), 0)
    assert_same_rows(feedback_calls[0][1].select("row_id"), [(3,), (3,)])
    job.process(small_table(spark, [(7, 0, 5, 2, None, None)], schema), 1)
    assert_same_rows(job.result().select("request_id", "rating_id"), [(1, 3), (2, 7)])
