"""Test streaming jobs with out-of-order input and a failure between batch write and commit."""

import os
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from formcast.ml.catalog import load_network, load_scaler
from formcast.ml.network import Network
from formcast.plans import (
    cleaning_sql,
    feed_sql,
    form_sql,
    matchups_sql,
    scoring_sql,
    season,
)
from formcast.plans.streams import stream_retrain_network
from formcast.sources.keyed_table import KeyedTable
from formcast.sources.tables import table_path
from formcast.streaming.feed import GameStatus
from formcast.streaming.forecasts import ScalerDrift, TeamForecasts, WeeklyErrors
from formcast.streaming.form import LatestPlayerLines, TeamForm
from formcast.streaming.lines import CleanLines, FixtureTotals
from formcast.streaming.retraining import Retraining
from tests.compare import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql_to_pandas,
    to_pandas,
)

OLD_MTIME = datetime(2020, 1, 1).timestamp()
EXPECTED_SQL = {
    FixtureTotals: matchups_sql.FIXTURES,
    TeamForm: form_sql.TEAM_FORM_WITH_COUNTS,
    LatestPlayerLines: form_sql.LATEST_DISTINCT_LINES,
    GameStatus: feed_sql.GAME_STATUS,
    TeamForecasts: scoring_sql.DAILY_TEAM_FORECASTS,
    WeeklyErrors: scoring_sql.WEEKLY_FORECAST_ERRORS,
    ScalerDrift: scoring_sql.SCALER_DRIFT,
}


def build(kind, spark, data_dir, job_dir):
    if kind is ScalerDrift:
        return kind(spark, job_dir, load_scaler(spark, data_dir, "player_deep"))
    if kind in (TeamForecasts, Retraining):
        return kind(spark, job_dir, load_network(spark, data_dir, "player_compact"))
    return kind(spark, job_dir)


def land_half(job, data_dir, split_index: int) -> str:
    """Write one of two random halves of each input table to the inbox, backdating the second."""
    for table_name in job.inputs:
        table = pq.read_table(table_path(data_dir, table_name))
        row_indices = np.random.default_rng(0).permutation(len(table))[split_index::2]
        file_path = Path(job.folder, "inbox", table_name, f"{split_index}.parquet")
        file_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table.take(row_indices), file_path)
        if split_index:
            os.utime(file_path, (OLD_MTIME, OLD_MTIME))
    return f"{job.folder}/inbox"


def run_with_restart(job, data_dir, monkeypatch) -> None:
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise RuntimeError("stopped before the commit")

    job.run(land_half(job, data_dir, 0))
    inbox_dir = land_half(job, data_dir, 1)
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patcher.setattr(KeyedTable, "upsert", upsert_then_fail)
        job.run(inbox_dir)
    job.run(inbox_dir)


@pytest.mark.parametrize("kind", EXPECTED_SQL, ids=lambda kind: kind.__name__)
def test_output_is_exactly_once_after_restart(
    spark, odd_tables, folder, monkeypatch, kind
):
    job = build(kind, spark, odd_tables, folder)
    run_with_restart(job, odd_tables, monkeypatch)
    assert_matches_sql(job.result(), EXPECTED_SQL[kind], odd_tables)
    assert not spark.streams.active
    if kind is GameStatus:
        health = run_sql_to_pandas(feed_sql.RESPONSE_HEALTH, odd_tables)
        invalid_count = health.n_responses[
            health.outcome.isin(["failed", "corrupt"])
        ].sum()
        assert spark.read.parquet(f"{folder}/quarantine").count() == invalid_count


def test_cleaning_resumes_after_corrupt_input_file(spark, odd_tables, folder):
    job = CleanLines(spark, folder, season.YEAR)
    inbox_dir = land_half(job, odd_tables, 0)
    job.run(inbox_dir)
    Path(inbox_dir, "box_scores", "1.parquet").write_text(
        "made up for the test: not Parquet"
    )
    with pytest.raises(StreamingQueryException):
        job.run(inbox_dir)
    job.run(land_half(job, odd_tables, 1))
    assert_matches_sql(job.result(), cleaning_sql.CLEAN_LINES, odd_tables)


@pytest.mark.background
def test_retraining_publishes_exactly_when_loss_improves(spark, medium_tables):
    batches = to_pandas(stream_retrain_network(spark, medium_tables)).sort_values(
        "batch_no"
    )
    line_ids = run_sql_to_pandas(
        "SELECT DISTINCT line_id FROM box_scores", medium_tables
    )
    assert len(batches) > 1 and (batches.n_train + batches.n_test).sum() == len(
        line_ids
    )
    assert list(batches.published) == list(
        batches.candidate_loss < batches.published_loss
    )
    assert batches.candidate_loss.iloc[-1] < batches.published_loss.iloc[0]


def test_restarted_retraining_matches_uninterrupted_run(
    spark, odd_tables, folder, monkeypatch
):
    restarted_job, baseline_job = (
        build(Retraining, spark, odd_tables, f"{folder}/{name}") for name in "ab"
    )
    run_with_restart(restarted_job, odd_tables, monkeypatch)
    for split_index in (0, 1):
        baseline_job.run(land_half(baseline_job, odd_tables, split_index))
    assert collect_sorted_rows(restarted_job.result()) == collect_sorted_rows(
        baseline_job.result()
    )
    actual, expected = (
        Network.current(spark, f"{job.folder}/model")
        for job in (restarted_job, baseline_job)
    )
    np.testing.assert_array_equal(actual.parameters, expected.parameters)
