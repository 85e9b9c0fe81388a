"""Game feed transformations and reconciliation against box scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, greatest, least, split, when

from formcast.features import teams
from formcast.features.matchups import LEAGUE_DAY_KEYS
from formcast.functions.dates import parse_date
from formcast.functions.flags import flag
from formcast.operators.pairing import SIDES, join_to_both_sides
from formcast.operators.ranking import latest_per_key
from formcast.operators.reuse import share_shuffle
from formcast.schemas import MATCHUP_KEY, MATCHUP_INPUTS
from formcast.sources.feed import RECENCY_COLUMNS

STORED_COLUMNS = (
    "game_id",
    "league",
    "game_date",
    "season",
    "status",
    "home_team",
    "visitor_team",
    "score",
    *RECENCY_COLUMNS,
)
_SCORE_PATTERN = r"\A[0-9]{1,9}-[0-9]{1,9}\z"


def filter_identified_games(records: DataFrame) -> DataFrame:
    """Return feed records with a non-null ``game_id``, adding the parsed ``game_date``."""
    parsed_df = records.withColumn("game_date", parse_date(col("date_text")))
    return parsed_df.filter(col("game_id").isNotNull()).select(*STORED_COLUMNS)


def get_latest_games(records: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each game."""
    return latest_per_key(
        filter_identified_games(records), ["game_id"], RECENCY_COLUMNS
    )


def build_upcoming_features(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the eight model features for upcoming games; a team with no history gets nulls."""
    home = col("home_team")
    visitor = col("visitor_team")
    upcoming_df = share_shuffle(
        games.filter((col("status") == "Pre") & (home != visitor))
        .dropna(subset=list(LEAGUE_DAY_KEYS))
        .withColumns(
            {"team_a": least(home, visitor), "team_b": greatest(home, visitor)}
        )
        .withColumns(
            {f"home_{side}": flag(col(f"team_{side}") == home) for side in SIDES}
        )
    )
    team_days_df = upcoming_df.select(
        *LEAGUE_DAY_KEYS, explode(array(home, visitor)).alias("team")
    )
    form_df = teams.join_form_as_of(team_days_df, teams.aggregate_daily_points(lines))
    features_df = join_to_both_sides(upcoming_df, form_df, LEAGUE_DAY_KEYS, "team")
    return features_df.select("game_id", *MATCHUP_KEY, *MATCHUP_INPUTS)


def reconcile_scores(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each final feed score with the box-score totals and report a ``verdict``."""
    score = split(when(col("score").rlike(_SCORE_PATTERN), col("score")), "-").cast(
        "array<bigint>"
    )
    final_games_df = games.filter(col("status") == "Final").withColumns(
        {"team_a": col("home_team"), "team_b": col("visitor_team"), "score": score}
    )
    feed_home = col("score")[0]
    feed_visitor = col("score")[1]
    box_home = col("pts_a")
    box_visitor = col("pts_b")
    match_status = (
        when(col("score").isNull(), "no_score")
        .when(box_home.isNull() | box_visitor.isNull(), "no_lines")
        .when((feed_home == box_home) & (feed_visitor == box_visitor), "match")
        .otherwise("mismatch")
    )
    return join_to_both_sides(
        final_games_df, teams.aggregate_daily_points(lines), LEAGUE_DAY_KEYS, "team"
    ).select(
        "game_id",
        *LEAGUE_DAY_KEYS,
        "home_team",
        "visitor_team",
        feed_home.alias("feed_home_pts"),
        feed_visitor.alias("feed_visitor_pts"),
        box_home.alias("box_home_pts"),
        box_visitor.alias("box_visitor_pts"),
        match_status.alias("verdict"),
    )
