from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from formcast.plans.matchups import holdout_split
from formcast.plans.matchups_sql import PREGAME_TABLE, TRAINING_TABLE
from formcast.schemas import MATCHUP_KEY, MATCHUP_INPUTS
from tests.compare import run_sql_to_pandas, to_pandas

INPUTS = list(MATCHUP_INPUTS)
KEY = list(MATCHUP_KEY)


def fit_least_squares(features, labels) -> np.ndarray:
    """Return the intercept and minimum-norm coefficients of an SVD-based least-squares fit."""
    features = np.asarray(features, float)
    labels = np.asarray(labels, float)
    centred = (features - features[0]) - (features - features[0]).mean(0)
    coefficients = np.linalg.lstsq(centred, labels - labels.mean(), rcond=1e-10)[0]
    return np.append(labels.mean() - features.mean(0) @ coefficients, coefficients)


def linear_residuals(train: pd.DataFrame, test: pd.DataFrame) -> pd.Series:
    intercept, *coefficients = fit_least_squares(train[INPUTS], train.total_points)
    return test[INPUTS] @ coefficients + intercept - test.total_points


def errors(residuals, labels) -> tuple[float, float, float]:
    mse = float(np.mean(residuals**2))
    return float(np.mean(np.abs(residuals))), mse**0.5, float(1 - mse / np.var(labels))


@cache
def split_rows(spark, medium_tables) -> pd.DataFrame:
    split_pdf = to_pandas(holdout_split(spark, medium_tables))
    training_pdf = run_sql_to_pandas(TRAINING_TABLE, medium_tables)
    assert len(split_pdf) == len(training_pdf)
    return training_pdf.merge(
        split_pdf, on=[*KEY, "total_points"], validate="one_to_one"
    )


@pytest.fixture(scope="module")
def bumpy(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, 3000)
    y = rng.integers(0, 2, 3000)
    label = 10 * np.sin(x) * (1 + y) + rng.normal(size=3000)
    columns = {"x": x, "y": y, "label": label, "is_test": rng.random(3000) < 0.2}
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.background
def test_split_holds_out_20_percent(spark, medium_tables):
    matchups = split_rows(spark, medium_tables)
    assert abs(matchups.is_test.sum() - 0.2 * len(matchups)) <= 2 * len(matchups) ** 0.5
