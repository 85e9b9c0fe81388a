"""Input table schemas and the column groups shared across jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLOAT_ARRAY = ArrayType(FloatType())


def build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    return StructType([schema[name] for name in names])


BOX_SCORES = build_schema(
    line_id=_LONG,
    league=_TEXT,
    game_id=_LONG,
    game_date=_TEXT,
    player=_TEXT,
    team=_TEXT,
    result=_TEXT,
    venue=_TEXT,
    pts=_LONG,
    ast=_LONG,
    trb=_LONG,
    tov=_LONG,
    fg_pct=_DOUBLE,
    tp_pct=_DOUBLE,
    ft_pct=_DOUBLE,
    plus_minus=_LONG,
    mp=_DOUBLE,
    fga=_LONG,
    tpa=_LONG,
    fta=_LONG,
    received_at=_TIME,
)
BOX_EXPORTS = build_schema(
    export_id=_LONG, dataset=_TEXT, exported_at=_TIME, csv_text=_TEXT
)
FEED_RESPONSES = build_schema(
    response_id=_LONG, fetched_at=_TIME, http_status=_INT, body=_TEXT
)
FORECAST_REQUESTS = build_schema(request_id=_LONG, league=_TEXT, teams=ArrayType(_TEXT))
FORECAST_LOG = build_schema(
    forecast_id=_LONG,
    model_name=_TEXT,
    league=_TEXT,
    team=_TEXT,
    game_date=_DATE,
    predicted_pts=_DOUBLE,
    issued_at=_TIME,
)
LOSS_HISTORY = build_schema(
    entry_id=_LONG, run_id=_LONG, epoch=_INT, train_loss=_DOUBLE, val_loss=_DOUBLE
)
SAVED_SCALERS = build_schema(
    model_name=_TEXT,
    features=ArrayType(_TEXT),
    means=ArrayType(_DOUBLE),
    scales=ArrayType(_DOUBLE),
)
SAVED_NETWORKS = build_schema(
    model_name=_TEXT,
    layers=ArrayType(
        build_schema(weights=ArrayType(_FLOAT_ARRAY), biases=_FLOAT_ARRAY)
    ),
)

TABLES = {
    "box_scores": BOX_SCORES,
    "box_exports": BOX_EXPORTS,
    "feed_responses": FEED_RESPONSES,
    "forecast_requests": FORECAST_REQUESTS,
    "forecast_log": FORECAST_LOG,
    "loss_history": LOSS_HISTORY,
    "saved_scalers": SAVED_SCALERS,
    "saved_networks": SAVED_NETWORKS,
}

# Headers of the source box-score CSV files, mapped to column names.
INDEX_HEADER = "Unnamed: 0"
CSV_HEADERS = {
    "Date": "game_date",
    "Player": "player",
    "Team": "team",
    "Result": "result",
    "Home/Away": "venue",
    "PTS": "pts",
    "AST": "ast",
    "TRB": "trb",
    "TOV": "tov",
    "FG%": "fg_pct",
    "3P%": "tp_pct",
    "FT%": "ft_pct",
    "+/-": "plus_minus",
}

# Composite keys, with columns ordered from coarsest to finest grain.
TEAM_KEY = ("league", "team")
TEAM_DAY_KEY = ("league", "team", "game_date")
PLAYER_GAME_KEY = (*TEAM_DAY_KEY, "player")
GAME_KEY = ("league", "game_id", "game_date")
MATCHUP_KEY = ("league", "game_date", "team_a", "team_b")
FIXTURE_KEY = (*GAME_KEY, "team_a", "team_b")

# Numeric box-score columns. Team aggregates average the percentages and sum the other stats.
ID_COLUMNS = ("line_id", "game_id", "export_id", "row_index")
PERCENTAGE_COLUMNS = ("fg_pct", "tp_pct", "ft_pct")
TEAM_STATS = ("pts", "ast", "trb", "tov", *PERCENTAGE_COLUMNS, "plus_minus")
PLAYER_STATS = (*TEAM_STATS, "mp", "fga", "tpa", "fta")
PLAYER_INPUTS = tuple(name for name in PLAYER_STATS if name != "pts")

# EMA spans for scoring form, in games, and the matchup model features in their fixed order.
EMA_SPANS = (5, 10)
FORM_COLUMNS = tuple(f"pts_ema_{span}" for span in EMA_SPANS)
MATCHUP_INPUTS = (
    "pts_ema_5_a",
    "pts_ema_10_a",
    "pts_ema_5_b",
    "pts_ema_10_b",
    "days_rest_a",
    "days_rest_b",
    "home_a",
    "home_b",
)


class MissingColumnsError(ValueError):
    """Raised when an input DataFrame is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], required_by: str) -> None:
    available_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in available_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"the input lacks {', '.join(missing_cols)}, needed by {required_by}"
        )


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    excluded_cols = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded_cols
    ]
