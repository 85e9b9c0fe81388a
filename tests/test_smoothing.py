import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lit
from formcast.operators import smoothing
from tests.compare import to_pandas

SPANS = (1, 2, 5, 10, 40)


def make_series_df(spark, series: dict[str, np.ndarray]):
    series_pdf = pd.concat(
        pd.DataFrame({"key": key, "step": np.arange(len(values)), "x": values})
        for key, values in series.items()
    )
    shuffled = pa.Table.from_pandas(
        series_pdf.sample(frac=1, random_state=0), preserve_index=False
    )
    return spark.createDataFrame(shuffled)


@pytest.mark.parametrize(
    ("smooth", "adjust"),
    [(smoothing.with_weighted_means, True), (smoothing.with_recursive_means, False)],
)
def test_ema_matches_pandas_on_series_long_enough_to_overflow(spark, smooth, adjust):
    rng = np.random.default_rng(1)
    series = {
        "long": rng.integers(-50, 200, 9000).astype(float),
        "single": np.array([3.0]),
        "outlier first": np.append(1e15, rng.uniform(80, 120, 1500)),
        "constant": np.full(5000, 7.1),
    }
    actual = to_pandas(
        smooth(make_series_df(spark, series), ["key"], ["step"], "x", SPANS)
    )
    for key, group in actual.sort_values("step").groupby("key"):
        for span in SPANS:
            expected = pd.Series(series[key]).ewm(span=span, adjust=adjust).mean()
            np.testing.assert_allclose(
                group[f"x_ema_{span}"], expected, rtol=1e-11, atol=1e-10
            )
    assert (actual[actual.key == "constant"].filter(like="ema") == 7.1).all(axis=None)


def test_short_series_ema_decays_across_nulls(spark):
    rng = np.random.default_rng(2)
    series = {
        str(key): np.where(rng.random(10) < 0.4, np.nan, rng.integers(0, 40, 10))
        for key in range(40)
    }
    series["all null"] = np.full(3, np.nan)
    ema = smoothing.short_series_ema("x", Window.partitionBy("key").orderBy("step"), 5)
    actual = to_pandas(make_series_df(spark, series).withColumn("mean", ema))
    for key, group in actual.sort_values("step").groupby("key"):
        expected = pd.Series(series[key]).ewm(span=5, adjust=False).mean()
        np.testing.assert_allclose(group["mean"], expected, rtol=1e-12)


def test_rejects_span_below_one(spark):
    df = spark.range(3).withColumn("key", lit(1))
    with pytest.raises(ValueError, match="at least 1"):
        smoothing.with_weighted_means(df, ["key"], ["id"], "id", [0])
