"""Helpers for comparing DataFrames against DuckDB query results and expected rows."""

import math

import duckdb
import pandas as pd
import pyarrow as pa

from formcast.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _sort_key(row: tuple):
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_floats, [
        round(cell, 6) for cell in row if isinstance(cell, float) and cell == cell
    ]


def collect_sorted_rows(table) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table, sorted deterministically by value."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _cells_equal(found, expected) -> bool:
    if isinstance(found, float) and expected is not None:
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows_equal(df, expected: list[tuple]) -> None:
    actual = collect_sorted_rows(df)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert len(row) == len(expected_row) and all(
            map(_cells_equal, row, expected_row)
        ), (row, expected_row)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_sorted_rows(expected))
