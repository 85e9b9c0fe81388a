"""Tests for epochs that average across tasks in each sync round. All rows are synthetic."""

import pickle
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from formcast.ml import exchange
from formcast.ml.scaler import Scaler
from formcast.ml.training import Progress, Settings, run_epoch
from formcast.operators.sampling import with_holdout
from formcast.sources import storage

SETTINGS = Settings(hidden=(8, 4), dropout=0.1, sync_steps=2, batch_size=8)


def make_blocks(spark, n_rows, settings):
    x = np.random.default_rng(1).normal(size=n_rows)
    df = spark.createDataFrame(
        pa.table({"id": np.arange(n_rows), "x": x, "label": x * x})
    )
    return settings.blocks(
        with_holdout(df, ["id"]), Scaler(["x"], [0.0], [1.0]), "label", ["id"]
    )


def run_first_epochs(blocks, *configs):
    return run_epoch(
        blocks,
        [(Progress.fresh(blocks, config).learner, config) for config in configs],
        1,
    )


def test_multi_round_epoch_runs_as_one_job_and_removes_temp_files(spark):
    blocks = make_blocks(spark, 900, SETTINGS)
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    run_first_epochs(blocks, SETTINGS)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        run_first_epochs(blocks, SETTINGS)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        blocks.turns == 6 and len(sc.statusTracker().getJobIdsForGroup(job_group)) == 1
    )
    _, root = storage.resolve_arrow_path(
        storage.qualify_path(spark, storage.get_shared_root(spark))
    )
    assert not list(Path(root).glob("exchange-*"))


def test_all_reduce_cleans_up_partial_sums_and_ignores_failed_attempts(
    tmp_path, monkeypatch
):
    context = SimpleNamespace(barrier=Barrier(3, timeout=60).wait)
    monkeypatch.setattr(
        exchange, "BarrierTaskContext", SimpleNamespace(get=lambda: context)
    )
    monkeypatch.setattr(exchange, "_SWEEP_BYTES", 20)

    def run_task(task_id, n_rounds):
        all_reduce = exchange.AllReduce(f"file:{tmp_path}", task_id, 3)
        return [
            all_reduce.total({task_id: [np.float64(task_id * i)]}, 3)[0]
            for i in range(n_rounds)
        ]

    with ThreadPoolExecutor(3) as pool:
        for n_rounds in (2, 10):
            assert (
                list(pool.map(run_task, range(3), [n_rounds] * 3))
                == [[*range(0, 3 * n_rounds, 3)]] * 3
            )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["10-0", "10-1", "10-2"]
