"""Streaming jobs that clean box score lines and aggregate game totals."""

from pyspark.sql import DataFrame, SparkSession

from formcast.features import matchups
from formcast.features.cleaning import fill_zeros, since_year
from formcast.operators.skew import deduplicate_stream_by_id
from formcast.schemas import BOX_SCORES, FIXTURE_KEY, GAME_KEY
from formcast.sources.keyed_table import Layout
from formcast.streaming.job import StreamJob, foreach_update_batch


class CleanLines(StreamJob):
    """Deduplicate, clean and append the season's lines, however late a duplicate arrives."""

    inputs = {"box_scores": BOX_SCORES.names}

    def __init__(self, spark: SparkSession, folder: str, year: int):
        super().__init__(spark, folder)
        self.year = year

    def sinks(self, lines: DataFrame):
        cleaned_df = fill_zeros(
            deduplicate_stream_by_id(since_year(lines, self.year), "line_id")
        )
        return {"lines": self.append_to("lines", cleaned_df)}

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/lines")


class FixtureTotals(StreamJob):
    """Upsert a game's totals once two teams have data, and again whenever a team's points change."""

    inputs = {"box_scores": (*GAME_KEY, "team", "pts")}

    def sinks(self, lines: DataFrame):
        return {
            "fixtures": foreach_update_batch(
                matchups.aggregate_game_sides(lines), self._update
            )
        }

    def _update(self, changed_sides: DataFrame) -> None:
        sides_table = self.table(
            "sides", (*GAME_KEY, "team"), Layout(["game_id"], "game_date")
        )
        sides_table.upsert(changed_sides)
        changed_games = matchups.pair_game_sides(sides_table.touched_groups(GAME_KEY))
        self.table("fixtures", FIXTURE_KEY, Layout(["game_id"])).upsert(changed_games)

    def result(self) -> DataFrame:
        return self.table("fixtures", FIXTURE_KEY).read()
