"""Streaming jobs that incrementally update team and player form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from formcast.features import players, teams
from formcast.features.lines import filter_valid_lines
from formcast.schemas import FORM_COLUMNS, TEAM_KEY, TEAM_DAY_KEY
from formcast.sources.keyed_table import Layout
from formcast.streaming.job import StreamJob, foreach_update_batch


class TeamForm(StreamJob):
    """Maintain daily points, form and rest days per team.

    A late-arriving line triggers an update of its game date and all later dates.
    """

    inputs = {"box_scores": (*TEAM_DAY_KEY, "result", "pts")}

    def sinks(self, lines: DataFrame):
        daily_sums = teams.aggregate_daily_sums(lines).select(
            *TEAM_DAY_KEY, "n_lines", "n_wins", "pts"
        )
        return {"form": foreach_update_batch(daily_sums, self._update)}

    def _update(self, changed_days: DataFrame) -> None:
        days_table = self.table("days", TEAM_DAY_KEY, Layout(TEAM_KEY))
        days_table.upsert(changed_days)
        earliest_changes = (
            days_table.last_written()
            .groupBy(*TEAM_KEY)
            .agg(F.min("game_date").alias("since"))
        )
        form_df = teams.with_form(days_table.touched_groups(TEAM_KEY)).join(
            earliest_changes, list(TEAM_KEY)
        )
        updates_df = form_df.filter(col("game_date") >= col("since")).drop(
            "since", "n_wins"
        )
        self.table("form", TEAM_DAY_KEY, Layout(TEAM_KEY)).upsert(updates_df)

    def result(self) -> DataFrame:
        form_df = self.table("form", TEAM_DAY_KEY).read()
        return form_df.select(
            *TEAM_DAY_KEY, "n_lines", "pts", *FORM_COLUMNS, "days_rest", "home"
        )


class LatestPlayerLines(StreamJob):
    """Maintain each player's ten most recent distinct lines, regardless of arrival order.

    The stored lines are the only state needed, because a line evicted from the latest ten can
    never re-enter. A player's row count never decreases, so an upsert replaces all of their rows.
    """

    inputs = {"box_scores": ("player", "line_id", *TEAM_DAY_KEY, "pts")}
    keys = ("player", "recency")

    def sinks(self, lines: DataFrame):
        return {
            "latest": foreach_update_batch(
                filter_valid_lines(lines, "player"), self._update
            )
        }

    def _update(self, batch_df: DataFrame) -> None:
        latest_table = self.table("latest", self.keys, Layout(["player"]))
        candidates = batch_df
        if latest_table.exists():
            candidates = (
                latest_table.lookup(batch_df, ["player"])
                .drop("recency")
                .unionByName(batch_df)
            )
        latest_table.upsert(players.keep_latest(candidates.distinct()))

    def result(self) -> DataFrame:
        latest_df = self.table("latest", self.keys).read()
        return latest_df.select(*self.keys, "line_id", *TEAM_DAY_KEY, "pts")
