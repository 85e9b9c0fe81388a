"""Command-line interface: ``python -m formcast <command>``.

Each command is a function below. Its positional parameters become arguments, its keyword-only
parameters become options, and its docstring becomes the help text.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from pkgutil import resolve_name
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from formcast.features import players
from formcast.features.forecasts import forecast_rosters, forecast_teams
from formcast.features.matchups import (
    TIMED_MATCHUP_KEYS,
    timed_form_table,
    timed_training_table,
    with_label,
)
from formcast.features.rules import Rules
from formcast.functions.dates import ISO_TIME_FORMATS
from formcast.ml.comparison import with_prediction
from formcast.ml.intervals import DEFAULT_COVERAGE_PERCENT, compute_coverage
from formcast.ml.network import ModelError, Network
from formcast.ml.releases import Releases
from formcast.ml.search import Halving
from formcast.ml.training import COMPACT_SETTINGS, DEEP_SETTINGS, MAX_EPOCHS, Settings
from formcast.operators.distributions import calibration, describe
from formcast.operators.ranking import SortKey
from formcast.operators.sampling import SEED
from formcast.plans import (
    baselines,
    cleaning,
    daily,
    exports,
    feed,
    intervals,
    matchups,
    networks,
    selection,
    updates,
)
from formcast.plans.scoring import run_bundling
from formcast.plans.season import YEAR
from formcast.schemas import (
    MATCHUP_KEY,
    MATCHUP_INPUTS,
    MissingColumnsError,
    numeric_columns,
)
from formcast.session import build_session
from formcast.sources.box_csv import HeaderError
from formcast.sources.exports import read_exports
from formcast.sources.feed import read_responses
from formcast.sources.keyed_table import KeyedTable
from formcast.sources.tables import read_box_scores, read_table
from formcast.streaming.backfill import backfill
from formcast.streaming.feed import GameStatus
from formcast.streaming.forecasts import ScalerDrift, TeamForecasts, WeeklyErrors
from formcast.streaming.form import LatestPlayerLines, TeamForm
from formcast.streaming.lines import CleanLines, FixtureTotals
from formcast.streaming.retraining import Retraining

MAX_DISPLAY_ROWS = 40


def clean_box_scores(
    spark,
    source,
    root,
    *,
    year: int = YEAR,
    run_date: date | None = None,
    date_formats: Sequence[str] = (),
    junk: Sequence[str] = (),
):
    """Clean box scores, write a daily snapshot to ROOT/box_scores, and print audit metrics.

    --date-formats lists Spark patterns to accept besides yyyy-MM-dd. --junk lists columns to drop.
    """
    snapshot_date = run_date or date.today()
    return cleaning.run_box_cleaning(
        spark, source, root, year, snapshot_date, date_formats, junk
    )


def clean_feed(
    spark, source, root, *, run_date: date | None = None, all_fields: bool = False
):
    """Clean feed responses, write a daily snapshot to ROOT/games, and print audit metrics.

    With --all-fields, deduplication also compares undeclared fields.
    """
    return feed.run_feed_cleaning(
        spark, source, root, run_date or date.today(), all_fields
    )


def discover_fields(
    spark, source, folder, *, declared: Sequence[str] = feed.DECLARED_FIELDS
):
    """Write distinct feed records with all fields to FOLDER/records, and list the fields found."""
    fields_df = feed.run_field_discovery(
        read_responses(spark, source), folder, declared
    )
    return fields_df.orderBy("declared", "path", "json_type")


def clean_exports(spark, source, folder, *, year: int = YEAR):
    """Clean CSV exports and write one snapshot per dataset and day."""
    return exports.run_export_cleaning(
        read_exports(spark, source), folder, year
    ).listing()


def clean_by_rules(
    spark,
    source,
    folder,
    *,
    year: int = YEAR,
    date_formats: Sequence[str] = Rules.date_formats,
    junk: Sequence[str] = Rules.junk,
):
    """Apply cleaning rules to each CSV export, write to FOLDER/rows, and print audit metrics."""
    rules = Rules(year, date_formats, junk)
    return exports.run_cleaning_by_rules(read_exports(spark, source), folder, rules)


def clean_inferred(spark, source, folder, *, year: int = YEAR):
    """Clean CSV files using schema inference, write to FOLDER/cells, and print audit metrics."""
    return exports.run_inferred_cleaning(read_exports(spark, source), folder, year)


def merge_lines(spark, source, folder):
    """Upsert late-arriving and corrected lines into FOLDER/lines."""
    return updates.upsert_lines(read_box_scores(spark, source), folder).last_written()


def merge_feed(spark, source, folder):
    """Upsert the latest record for each game into FOLDER/games."""
    return feed.upsert_responses(read_responses(spark, source), folder).last_written()


def training_table(spark, source, target):
    """Build and write the training table for all matchups."""
    return matchups.run_training_table(spark, source, target)


def refresh_training_table(spark, source, folder, *, batch_no: int):
    """Incrementally update the training table in FOLDER/matchups with a numbered batch of lines."""
    lines = read_box_scores(spark, source)
    return updates.refresh_training_table(lines, folder, batch_no).last_written()


def recent_form(
    spark, source, target, *, as_of: date | None = None, strict: bool = False
):
    """Build and write matchup features from each player's last ten games."""
    table = KeyedTable(spark, target, MATCHUP_KEY)
    table.replace(
        matchups.build_validated_recent_form(
            read_box_scores(spark, source), as_of, strict
        )
    )
    return table.read()


def form_by_time(
    spark,
    source,
    target,
    *,
    time_column: str = "game_date",
    time_formats: Sequence[str] = ISO_TIME_FORMATS,
    as_of: datetime | None = None,
    newest_first: bool = False,
):
    """Build and write each player's form and time between lines, at timestamp granularity."""
    table = KeyedTable(spark, target, ["line_id"])
    lines = read_box_scores(spark, source)
    table.replace(
        players.form_by_time(lines, time_column, as_of, time_formats, newest_first)
    )
    return table.read()


def matchups_by_time(
    spark,
    source,
    target,
    *,
    time_column: str = "game_date",
    time_formats: Sequence[str] = ISO_TIME_FORMATS,
    as_of: datetime | None = None,
    period_minutes: int = 0,
    whole_history: bool = False,
):
    """Build and write recent-form matchups by exact timestamp or by --period-minutes bucket.

    With --whole-history, build the full training table, including stats and total points.
    """
    table = KeyedTable(spark, target, TIMED_MATCHUP_KEYS)
    lines = read_box_scores(spark, source)
    period = timedelta(minutes=period_minutes) or None
    build_table = timed_training_table if whole_history else timed_form_table
    table.replace(build_table(lines, time_column, as_of, time_formats, period))
    return table.read()


def scoring_table(
    spark, source, target, *, year: int = YEAR, order: Sequence[str] = ("pts:desc",)
):
    """Build and write player season totals, numbered by sort keys such as league:desc player."""
    table = KeyedTable(spark, target, ["row_no"])
    sort_keys = list(map(SortKey.parse, order))
    table.replace(
        players.scoring_table(read_box_scores(spark, source), year, sort_keys)
    )
    return table.read().orderBy("row_no")


def describe_table(spark, source):
    """Show the mean, spread and exact box plot statistics for each numeric column of a table."""
    df = read_box_scores(spark, source)
    return describe(df, numeric_columns(df))


def _build_settings(
    spark, preset: Settings, max_epochs: int, replicas: int | None = None
) -> Settings:
    settings = preset.for_session(spark)
    return replace(
        settings, max_epochs=max_epochs, replicas=replicas or settings.replicas
    )


def _select_models(spark, names: Sequence[str], max_epochs: int) -> dict:
    candidates = selection.candidate_models(
        _build_settings(spark, COMPACT_SETTINGS, max_epochs)
    )
    if unknown := set(names) - set(candidates):
        raise SystemExit(
            f"unknown model {min(unknown)!r}; choose from {', '.join(candidates)}"
        )
    return {name: candidates[name] for name in names}


def leaderboard(
    spark,
    source,
    *,
    models: Sequence[str] = tuple(baselines.BASELINES),
    test_from: date | None = None,
    max_epochs: int = MAX_EPOCHS,
):
    """Compare total-points models on a random 80/20 split, or backtest them from --test-from.

    --models accepts any of linear, forest, boosted and network.
    """
    lines = read_box_scores(spark, source)
    estimators = _select_models(spark, models, max_epochs)
    if test_from:
        return baselines.compare_as_forecasts(lines, test_from, estimators)
    return baselines.rank_models(lines, estimators)


def publish_models(
    spark,
    source,
    folder,
    *,
    models: Sequence[str] = (*baselines.BASELINES, "network"),
    max_epochs: int = MAX_EPOCHS,
):
    """Compare total-points models, save them all to FOLDER, and print the leaderboard."""
    lines = read_box_scores(spark, source)
    selection.run_model_selection(
        lines, folder, _select_models(spark, models, max_epochs)
    )
    return Releases(spark, folder).leaderboard()


def predict_totals(spark, source, folder, *, model: str | None = None):
    """Score every matchup with a model published to FOLDER, defaulting to the best model."""
    features_df = baselines.model_rows(read_box_scores(spark, source))
    scored_df = with_prediction(
        features_df, Releases(spark, folder).load(model), "prediction"
    )
    return scored_df.drop(*MATCHUP_INPUTS)


def cross_validate(
    spark,
    source,
    *,
    models: Sequence[str] = ("linear", "network"),
    folds: int = selection.FOLDS,
    seed: int = SEED,
    max_epochs: int = MAX_EPOCHS,
):
    """Cross-validate total-points models and show per-fold and mean errors."""
    lines = read_box_scores(spark, source)
    estimators = _select_models(spark, models, max_epochs)
    return selection.cross_validate(lines, estimators, folds, seed).errors


def tune_network(
    spark,
    source,
    folder,
    *,
    rates: Sequence[float] = selection.TUNING_RATES,
    folds: int = selection.TUNING_FOLDS,
    max_epochs: int = MAX_EPOCHS,
):
    """Cross-validate the total-points network over learning rates; publish the best to FOLDER."""
    lines = read_box_scores(spark, source)
    settings = _build_settings(spark, COMPACT_SETTINGS, max_epochs)
    return selection.run_network_tuning(lines, folder, rates, folds, settings)


def forecast_intervals(
    spark,
    source,
    folder,
    *,
    test_from: date,
    model: str = "linear",
    percent: int = DEFAULT_COVERAGE_PERCENT,
    max_epochs: int = MAX_EPOCHS,
):
    """Publish a model with prediction intervals to FOLDER; show test-set coverage per league."""
    lines = read_box_scores(spark, source)
    estimator = _select_models(spark, [model], max_epochs)[model]
    forecasts_df = intervals.run_interval_forecasts(
        lines, folder, estimator, test_from, percent
    )
    return compute_coverage(forecasts_df, baselines.LABEL, ["league"]).orderBy("league")


def train_players(
    spark, source, folder, *, max_epochs: int = MAX_EPOCHS, replicas: int | None = None
):
    """Train the deep player network, save it to FOLDER/model, and show test-set calibration."""
    settings = _build_settings(spark, DEEP_SETTINGS, max_epochs, replicas)
    scored_df = networks.run_player_training(
        read_box_scores(spark, source), folder, settings
    )
    return calibration(scored_df.filter("is_test"), "pts", "prediction").orderBy(
        "bin_no"
    )


def train_matchups(
    spark,
    source,
    folder,
    *,
    label: str,
    as_of: date | None = None,
    max_epochs: int = MAX_EPOCHS,
    replicas: int | None = None,
):
    """Train the compact network on recent form, save it to FOLDER/model, and show test calibration.

    The label is a numeric column of the training table, such as total_points.
    """
    lines = read_box_scores(spark, source)
    labeled_df = with_label(
        matchups.build_validated_recent_form(lines, as_of), lines, label
    )
    settings = _build_settings(spark, COMPACT_SETTINGS, max_epochs, replicas)
    scored_df = networks.run_matchup_training(labeled_df, label, folder, settings)
    return calibration(scored_df.filter("is_test"), "label", "prediction").orderBy(
        "bin_no"
    )


def refit_scaler(spark, source, folder, *, as_of: date | None = None):
    """Refit and save the scaler for the recent-form matchup features."""
    features_df = matchups.build_validated_recent_form(
        read_box_scores(spark, source), as_of
    )
    return networks.run_scaler_fit(features_df, MATCHUP_INPUTS, folder)


def fine_tune(spark, source, model, folder, *, steps: int = networks.TUNING_STEPS):
    """Fine-tune a saved player network on all lines and save the result to FOLDER/model."""
    lines = read_box_scores(spark, source)
    return networks.run_fine_tuning(lines, Network.current(spark, model), folder, steps)


def search_settings(spark, source, folder, *, halving: bool = False):
    """Grid-search the player network's hyperparameters and save the best model to FOLDER/model.

    --halving enables successive halving: the top third advances after 4, 12 and 36 epochs.
    """
    lines = read_box_scores(spark, source)
    grid = networks.search_grid(spark)
    return networks.run_settings_search(
        lines, folder, grid, Halving() if halving else None
    )


def bundle_models(spark, data_dir, root):
    """Bundle each valid pair of a saved scaler and network into one model under ROOT."""
    artifact_dfs = [
        read_table(spark, data_dir, name)
        for name in ("saved_scalers", "saved_networks")
    ]
    return run_bundling(*artifact_dfs, root)


def forecast(spark, source, model, *, teams: str, league: str | None = None):
    """Sum a saved player network's predictions for each team in the comma-separated --teams."""
    lines = read_box_scores(spark, source)
    return forecast_teams(
        lines, teams.split(","), Network.current(spark, model), league
    )


def roster_forecast(spark, source, model, *, as_of: date | None = None):
    """Forecast each team's next game from its roster's last ten lines, using a saved network."""
    return forecast_rosters(
        read_box_scores(spark, source), Network.current(spark, model), as_of
    )


def run_day(
    spark,
    source,
    requests,
    folder,
    *,
    year: int = YEAR,
    run_date: date | None = None,
    date_formats: Sequence[str] = (),
    junk: Sequence[str] = (),
    max_epochs: int = MAX_EPOCHS,
    replicas: int | None = None,
):
    """Clean, train and process forecast requests, skipping stages that have already completed."""
    snapshot_date = run_date or date.today()
    settings = _build_settings(spark, DEEP_SETTINGS, max_epochs, replicas)
    return daily.run_day(
        spark,
        source,
        requests,
        folder,
        year,
        snapshot_date,
        settings,
        date_formats,
        junk,
    )


def run_exports_day(
    spark,
    source,
    folder,
    *,
    year: int = YEAR,
    run_date: date | None = None,
    date_formats: Sequence[str] = Rules.date_formats,
    junk: Sequence[str] = Rules.junk,
    max_epochs: int = MAX_EPOCHS,
    replicas: int | None = None,
):
    """Clean each dataset's latest export, train on the combined data, and forecast every team."""
    snapshot_date = run_date or date.today()
    settings = _build_settings(spark, DEEP_SETTINGS, max_epochs, replicas)
    exports_df = read_exports(spark, source)
    rules = Rules(year, date_formats, junk)
    return daily.run_day_from_exports(
        exports_df, folder, snapshot_date, rules, settings
    )


def stream(
    spark,
    job,
    inbox,
    folder,
    *,
    interval: str | None = None,
    history: str | None = None,
    model: str | None = None,
    year: int = YEAR,
):
    """Run a streaming job: clean, fixtures, form, latest, games, errors, score, drift or retrain.

    The job stops after processing all available data unless --interval is set. --history first
    backfills from the tables in a data directory. The score, drift and retrain jobs need --model.
    """

    def load_network() -> Network:
        if model is None:
            raise SystemExit(f"the {job} job needs --model")
        return Network.current(spark, model)

    job_factories = {
        "clean": lambda: CleanLines(spark, folder, year),
        "fixtures": lambda: FixtureTotals(spark, folder),
        "form": lambda: TeamForm(spark, folder),
        "latest": lambda: LatestPlayerLines(spark, folder),
        "games": lambda: GameStatus(spark, folder),
        "errors": lambda: WeeklyErrors(spark, folder),
        "score": lambda: TeamForecasts(spark, folder, load_network()),
        "drift": lambda: ScalerDrift(spark, folder, load_network().scaler),
        "retrain": lambda: Retraining(spark, folder, load_network()),
    }
    if job not in job_factories:
        raise SystemExit(f"unknown job {job!r}; choose from {', '.join(job_factories)}")
    streaming_job = job_factories[job]()
    if history:
        backfill(streaming_job, history, inbox)
    streaming_job.run(inbox, interval)
    return streaming_job.result()


def query(spark, name, data_dir, *, output: str | None = None):
    """Run a query such as profiles.null_profile, optionally writing to a new Parquet directory."""
    result_df = resolve_name(f"formcast.plans.{name}")(spark, data_dir)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


COMMANDS = (
    clean_box_scores,
    clean_feed,
    discover_fields,
    clean_exports,
    clean_by_rules,
    clean_inferred,
    merge_lines,
    merge_feed,
    training_table,
    refresh_training_table,
    recent_form,
    form_by_time,
    matchups_by_time,
    scoring_table,
    describe_table,
    leaderboard,
    publish_models,
    predict_totals,
    cross_validate,
    tune_network,
    forecast_intervals,
    train_players,
    train_matchups,
    refit_scaler,
    fine_tune,
    search_settings,
    bundle_models,
    forecast,
    roster_forecast,
    run_day,
    run_exports_day,
    stream,
    query,
)


def _add_command(subparsers, command: Callable) -> None:
    help_text = inspect.getdoc(command)
    name = command.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=help_text.splitlines()[0], description=help_text
    )
    parser.set_defaults(run=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, metavar=parameter.name.upper())
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            parser.add_argument(
                option,
                type=(
                    arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
                ),
                nargs="+" if get_origin(parameter.annotation) is Sequence else None,
                default=parameter.default,
                required=parameter.default is parameter.empty,
            )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="formcast", description="Form and forecasts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        _add_command(subparsers, command)
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formcast").setLevel(logging.INFO)
    try:
        result = args.pop("run")(spark or build_session(), **args)
    except (FileNotFoundError, HeaderError, MissingColumnsError, ModelError) as exc:
        raise SystemExit(f"formcast: {exc}") from exc
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS)
    else:
        print(json.dumps(result, indent=2))
