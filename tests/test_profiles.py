import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from formcast.operators.quantiles import exact_quantiles
from formcast.plans.matchups_sql import TRAINING_TABLE
from tests.compare import to_pandas
from tests.made_up import write_tables


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.background
@pytest.mark.parametrize("bins", [16, 1024])
def test_quantiles_are_exact_for_any_distribution(spark, bins):
    rng = np.random.default_rng(1)
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    cases = {
        "smooth": rng.normal(100, 10, 30_001),
        "skewed": rng.lognormal(0, 2, 5000),
        "outliers": np.append(rng.random(999), [-1e308, 1e308]),
        "mostly equal": np.append(np.full(9000, 0.1), rng.random(1000)),
        "neighbours": 1 + np.arange(200) * np.finfo(float).eps,
        "tiny": np.array([-0.0, 0.0, 5e-324, 1e-323, 1e-323]),
        "single": np.array([7.0]),
    }
    pdf = pd.concat(
        pd.DataFrame({"case": case, "x": x, "count": 1}) for case, x in cases.items()
    )
    actual = dict(
        exact_quantiles(make_df(spark, **pdf), ["case"], probabilities, bins).collect()
    )
    for case, values in cases.items():
        np.testing.assert_allclose(
            actual[case], np.quantile(values, probabilities), rtol=1e-15
        )
