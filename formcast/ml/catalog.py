"""Load, validate and bundle scalers and networks stored in two tables keyed by model name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_join,
    array_prepend,
    array_size,
    col,
    concat,
    flatten,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from formcast.functions.names import safe_folder_name
from formcast.ml.network import ModelError, Network
from formcast.ml.scaler import Scaler
from formcast.schemas import (
    MATCHUP_INPUTS,
    PLAYER_INPUTS,
    SAVED_NETWORKS,
    SAVED_SCALERS,
)
from formcast.sources import model_files
from formcast.sources.tables import read_table

_BUNDLE_SCHEMA = StructType([*SAVED_SCALERS, SAVED_NETWORKS["layers"]]).add(
    "layer_sizes", ArrayType(IntegerType())
)


def _read_model_record(
    spark: SparkSession, data_dir: str, table: str, name: str
) -> dict:
    rows = read_table(spark, data_dir, table).filter(col("model_name") == name).take(1)
    if not rows:
        raise ModelError(f"{table} has no model named {name!r}")
    return rows[0].asDict()


def load_scaler(spark: SparkSession, data_dir: str, name: str) -> Scaler:
    return Scaler.from_record(
        _read_model_record(spark, data_dir, "saved_scalers", name)
    )


def load_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    scaler_record = _read_model_record(spark, data_dir, "saved_scalers", name)
    return Network.from_record(
        scaler_record | _read_model_record(spark, data_dir, "saved_networks", name)
    )


def validate_models(scalers: DataFrame, networks: DataFrame) -> DataFrame:
    """Full-outer-join scalers and networks, adding ``layer_sizes`` and a validation ``verdict``."""
    output_sizes = transform("layers", lambda layer: array_size(layer["biases"]))
    input_sizes = transform(
        "layers", lambda layer: array_size(get(layer["weights"], 0))
    )
    layer_sizes = array_prepend(output_sizes, array_size("features"))

    def all_features_in(allowed: tuple[str, ...]) -> Column:
        return array_size(array_except("features", lit(list(allowed)))) == 0

    verdict = (
        when(col("features").isNull(), "no_scaler")
        .when(col("layers").isNull(), "no_network")
        .when(layer_sizes != array_append(input_sizes, 1), "bad_shape")
        .when(all_features_in(PLAYER_INPUTS) | all_features_in(MATCHUP_INPUTS), "ok")
        .otherwise("unknown_features")
    )
    models_df = scalers.join(networks, "model_name", "full")
    return models_df.withColumns({"layer_sizes": layer_sizes, "verdict": verdict})


def write_bundles(models_df: DataFrame, root: str) -> None:
    """Write each valid model to a partition of a new ``root``, readable by ``Network.current``."""
    valid_df = models_df.filter(col("verdict") == "ok").select(*_BUNDLE_SCHEMA.names)
    partition_cols = {
        "model": safe_folder_name(col("model_name")),
        model_files.VERSION_COLUMN: lit(1),
    }
    valid_df.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
        root
    )


def describe_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Read the written models back and summarize their features, shape and parameter checksums."""

    def l1_norm(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + F.abs(x))

    parameters = concat(flatten(flatten("layers.weights")), flatten("layers.biases"))
    bundles_df = spark.read.schema(_BUNDLE_SCHEMA).parquet(root)
    return bundles_df.select(
        "model_name",
        array_join("features", ",").alias("feature_list"),
        array_join(col("layer_sizes").cast("array<string>"), "-").alias("layer_sizes"),
        array_size(parameters).cast("long").alias("n_parameters"),
        l1_norm(parameters).alias("parameter_mass"),
        l1_norm(concat("means", "scales")).alias("scaler_mass"),
    )
