import json
from pathlib import Path

import pytest

from formcast import cli
from formcast.ml.network import Network
from formcast.schemas import PLAYER_INPUTS
from formcast.sources.tables import table_path


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> str:
        cli.main(command_line.split(), spark)
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_raw_box_scores_to_forecast(spark, run, odd_tables, folder):
    source = table_path(odd_tables, "box_scores")
    snapshots = f"{folder}/box_scores"
    audit = json.loads(
        run(f"clean-box-scores {source} {folder} --junk Result Home/Away")
    )
    assert audit["columns_removed"] == "line_id,result,venue"
    audit = json.loads(run(f"clean-box-scores {source} {folder}"))
    assert 0 < audit["rows_out"] < audit["rows_read"]
    assert "total_points" in run(f"training-table {snapshots} {folder}/matchups")
    assert "home_b" in run(
        f"refit-scaler {snapshots} {folder}/scaler --as-of 2025-04-15"
    )
    assert "mean_residual" in run(
        f"train-players {snapshots} {folder}/run --max-epochs 2"
    )
    assert Network.current(spark, f"{folder}/run/model").scaler.features == list(
        PLAYER_INPUTS
    )
    output = run(
        f"forecast {snapshots} {folder}/run/model --teams BOS,A-B --league north"
    )
    assert output.count("north") == 2 and "predicted_points" in output
    assert "team_predicted_pts" in run(f"roster-forecast {source} {folder}/run/model")


def test_train_matchups_requires_label_column_in_training_table(
    run, small_tables, folder
):
    command = f"train-matchups {table_path(small_tables, 'box_scores')} {folder} --max-epochs 1"
    assert "mean_residual" in run(f"{command} --label total_points")
    with pytest.raises(SystemExit, match="lacks totals"):
        run(f"{command} --label totals")


def test_models_are_compared_published_and_used_for_prediction(
    run, small_tables, folder
):
    source = table_path(small_tables, "box_scores")
    model_args = "--models linear network --max-epochs 1"
    assert "network" in run(f"leaderboard {source} {model_args}")
    leaderboard = json.loads(run(f"publish-models {source} {folder} {model_args}"))
    assert [row["model_name"] for row in leaderboard] == ["linear", "network"]
    assert "prediction" in run(f"predict-totals {source} {folder} --model network")
    assert (
        run(f"cross-validate {source} --models linear --folds 2").count("linear") == 3
    )
    with pytest.raises(SystemExit, match="unknown model 'oracle'"):
        run(f"leaderboard {source} --models oracle")


def test_table_commands_respect_order_and_as_of_options(run, tmp_path, folder):
    source = tmp_path / "season.csv"
    source.write_text("Date,Player,Team,PTS\n2024-11-01,Ana,BOS,9\n2024-11-03,Bo,BOS,4")
    output = run(f"scoring-table {source} {folder}/table --order player:desc")
    assert output.index("Bo") < output.index("Ana")
    output = run(f"form-by-time {source} {folder}/form --as-of 2024-11-01T00:00:01")
    assert "Ana" in output and "Bo" not in output
    assert "6.5" in run(f"describe-table {folder}/table")
    assert json.loads(run(f"clean-inferred {source} {folder}"))["rows_out"] == 2


def test_training_table_builds_from_merged_lines(run, small_tables, folder):
    run(f"merge-lines {table_path(small_tables, 'box_scores')} {folder}")
    assert "total_points" in run(f"training-table {folder}/lines {folder}/matchups")


def test_query_writes_results_to_output_directory(spark, run, small_tables, folder):
    run(f"query form.available_teams {small_tables} --output {folder}")
    assert "n_players" in spark.read.parquet(folder).columns


def test_backfill_is_idempotent_and_does_not_write_to_shared_inbox(
    run, small_tables, folder
):
    command = f"stream games {folder}/inbox {folder} --history {small_tables}"
    first_output = run(command)
    assert not list(Path(folder, "inbox").rglob("*.parquet"))
    assert "Final" in first_output and sorted(run(command).splitlines()) == sorted(
        first_output.splitlines()
    )


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(run, capsys, command):
    with pytest.raises(SystemExit, match="0"):
        run(f"{command.__name__.replace('_', '-')} --help")
    assert command.__doc__.split()[0] in capsys.readouterr().out
