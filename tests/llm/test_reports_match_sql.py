import duckdb
import pytest

from formcast.llm import queries, queries_sql
from tests.llm.made_up import sort_rows

EXPECTED_SQL = {
    queries.benchmark_contamination: queries_sql.CONTAMINATION,
    queries.archived_pages: queries_sql.PAGE_RECORDS,
    queries.nearest_embeddings: queries_sql.LARGEST_INNER_PRODUCTS,
    queries.deduplicated_lines: queries_sql.KEPT_LINES,
}


def assert_matches_sql(actual_df, sql, tables_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages", "embeddings", "conversations"):
            conn.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        assert actual_df.columns == expected.columns
        assert sort_rows(actual_df.collect()) == sort_rows(expected.fetchall())


@pytest.mark.background
@pytest.mark.parametrize("report", EXPECTED_SQL, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, medium_tables, report):
    assert_matches_sql(
        report(spark, medium_tables), EXPECTED_SQL[report], medium_tables
    )
