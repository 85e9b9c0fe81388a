"""Test text parsing against Python's parsers on generated and deliberately corrupted input."""

import csv
import io
import re
import tempfile
from datetime import date, datetime

import pyarrow as pa
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from formcast.functions.dates import parse_date

few_large_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def fixed_size_lists(element_strategy):
    return st.lists(element_strategy, min_size=120, max_size=120)


def evaluate_expression(spark, texts, column_fn):
    result_df = spark.createDataFrame(pa.table({"text": texts})).select(
        column_fn(col("text"))
    )
    return result_df.toArrow().column(0).to_pylist()


def reference_parse_cells(line: str) -> list[str] | None:
    records = list(csv.reader([line, "next line"]))
    return records[0] if len(records) == 2 else None


def reference_parse_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.A)
            else None
        )
    except ValueError:
        return None


@few_large_examples
@given(
    fixed_size_lists(
        st.tuples(st.dates(), st.integers(0, 10), st.text("0123 -+T\n", max_size=2))
    )
)
def test_parse_date_matches_python_reference(spark, mutations):
    texts = [
        str(day)[:pos] + replacement + str(day)[pos + 1 :]
        for day, pos, replacement in mutations
    ]
    assert evaluate_expression(spark, texts, parse_date) == [
        reference_parse_date(text) for text in texts
    ]


edge_case_texts = st.text(
    'a ,"\\#\r\n\t\x00\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}é', max_size=5
)
timestamps = st.datetimes(datetime(1990, 1, 1), datetime(2040, 1, 1))
