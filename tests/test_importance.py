import pyarrow as pa

from formcast.ml.importance import compute_ablation_errors
from formcast.ml.network import Network
from formcast.ml.scaler import Scaler
from tests.compare import assert_rows_equal


def test_ablation_scores_all_variants_without_exploding_rows(spark, capsys):
    df = spark.createDataFrame(
        pa.table({"a": [3, None], "b": [2.0, 4.0], "label": [1, None]})
    )
    network = Network(
        Scaler(["a", "b"], [1.0, 2.0], [1.0, 2.0]), (2, 1), [1.0, 10.0, 0.0]
    )
    errors_df = compute_ablation_errors(df.repartition(3), network, "label")
    errors_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert_rows_equal(
        errors_df, [("a", 2, 41.0, 50.5, 9.5), ("b", 2, 41.0, 1.0, -40.0)]
    )
    assert compute_ablation_errors(df.limit(0), network, "label").isEmpty()
