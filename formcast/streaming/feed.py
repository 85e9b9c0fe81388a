"""Streaming job that tracks game status from the games feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from formcast.schemas import FEED_RESPONSES
from formcast.sources import feed
from formcast.sources.keyed_table import Layout
from formcast.streaming.job import StreamJob, foreach_update_batch


class GameStatus(StreamJob):
    """Maintains each game's latest status and score. Invalid responses go to ``folder/quarantine``."""

    inputs = {"feed_responses": FEED_RESPONSES.names}

    def sinks(self, responses_df: DataFrame):
        parsed_df = feed.parse_responses(responses_df)
        fetched_at = col("fetched_at")
        games_df = (
            feed.records(parsed_df)
            .filter(col("game_id").isNotNull())
            .groupBy("game_id")
            .agg(
                count("*").alias("n_records"),
                F.min(fetched_at).alias("first_fetched_at"),
                F.max(fetched_at).alias("last_fetched_at"),
                F.min(when(col("status") == "Final", fetched_at)).alias(
                    "first_final_at"
                ),
                F.max(struct(*feed.RECENCY_COLUMNS, "status", "score")).alias("newest"),
            )
            .select("*", "newest.status", "newest.score")
            .drop("newest")
        )
        games_table = self.table("games", ["game_id"], Layout(["game_id"]))
        return {
            "games": foreach_update_batch(games_df, games_table.upsert),
            "quarantine": self.append_to(
                "quarantine", feed.get_invalid_responses(parsed_df)
            ),
        }

    def result(self) -> DataFrame:
        return self.table("games", ["game_id"]).read()
