import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from formcast.features.matchups import TRAINING_COLUMNS
from formcast.plans import updates
from formcast.plans.feed import upsert_responses
from formcast.plans.feed_sql import CURRENT_GAMES, RECORDS
from formcast.plans.matchups_sql import TRAINING_TABLE
from formcast.plans.updates_sql import CURRENT_LINES, MISSING_KEY_LINES
from formcast.sources.keyed_table import KeyedTable
from formcast.sources.tables import box_scores, read_table
from tests.compare import assert_matches_sql


def split_into_random_batches(df, key, num_batches):
    """Split the DataFrame into batches by key hash, independent of arrival order."""
    return [
        df.filter(pmod(F.hash(key), lit(num_batches)) == bucket)
        for bucket in range(num_batches)
    ]


def test_upsert_lines_is_order_independent_and_idempotent(spark, odd_tables, folder):
    first_df, second_df = split_into_random_batches(
        box_scores(spark, odd_tables), "line_id", 2
    )
    for batch_df in (first_df, second_df, first_df):
        table = updates.upsert_lines(batch_df, folder)
    assert_matches_sql(table.read(), CURRENT_LINES, odd_tables)
    quarantine = KeyedTable.open(spark, f"{folder}/quarantine")
    assert_matches_sql(quarantine.read(), MISSING_KEY_LINES, odd_tables)


def test_upsert_responses_is_order_independent_and_idempotent(
    spark, odd_tables, folder
):
    responses_df = read_table(spark, odd_tables, "feed_responses")
    first_df, second_df = split_into_random_batches(responses_df, "response_id", 2)
    for batch_df in (first_df, second_df, first_df):
        table = upsert_responses(batch_df, folder)
    assert_matches_sql(table.read().drop("record_no"), CURRENT_GAMES, odd_tables)
    quarantine = KeyedTable.open(spark, f"{folder}/quarantine")
    assert_matches_sql(
        quarantine.read(), f"FROM ({RECORDS}) WHERE game_id IS NULL", odd_tables
    )


def test_refresh_recovers_from_failure_and_is_idempotent(
    spark, odd_tables, folder, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    first_df, second_df, third_df = split_into_random_batches(
        box_scores(spark, odd_tables), "line_id", 3
    )
    updates.refresh_training_table(first_df, folder, 0)
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(updates.matchups, "pair_team_days", raise_interrupted)
        updates.refresh_training_table(second_df, folder, 1)
    with pytest.raises(ValueError, match="batch 1"):
        updates.refresh_training_table(third_df, folder, 2)
    for batch_df, batch_no in (
        (second_df, 1),
        (third_df, 2),
        (third_df, 2),
        (first_df, 0),
    ):
        table = updates.refresh_training_table(batch_df, folder, batch_no)
    assert_matches_sql(
        table.read().select(*TRAINING_COLUMNS), TRAINING_TABLE, odd_tables
    )
