"""Tests for applying verdicts that exceed the broadcast limit, forced here by a very low limit."""

import pytest
from pyspark.sql.functions import col

from formcast.llm.decontamination import decontaminate
from formcast.llm.simhash import SimHash
from formcast.llm.verdicts import BROADCAST_BYTES_KEY, apply_verdicts
from formcast.llm.warc import WarcArchive
from formcast.operators.reuse import materialize_to_parquet
from formcast.sources.storage import new_scratch_path
from tests.llm.made_up import sort_rows, frame, make_edge_case_documents, prose

ROWS = [
    *make_edge_case_documents(),
    *((i, prose(i % 20, 30)) for i in range(60)),
    *[(7, prose(7, 30))] * 9,
]


def session_with_limit(spark, limit_bytes):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, limit_bytes)
    return session


def without_quotes(docs):
    benchmark_items = [(i, prose(i, 20)) for i in range(15)]
    return decontaminate(
        docs, frame(docs.sparkSession, benchmark_items, "item_id long, text string")
    )


def archived(docs):
    pages = docs.select(col("doc_id").alias("page_id"), "score", "text")
    archive_path = new_scratch_path(docs.sparkSession, "warc")
    archive = WarcArchive.write(pages.toDF("page_id", "url", "html"), archive_path)
    return archive.read_at(archive.index()).select(
        "page_id", "record_id", "refers_to", "payload"
    )


@pytest.mark.background
def test_large_verdict_set_is_applied_in_batches_without_shuffling_documents(spark):
    session = session_with_limit(spark, 8000)
    plans = []
    docs = materialize_to_parquet(
        session.range(200, numPartitions=20).toDF("doc_id"), "documents"
    )

    def drop_flagged(batch_df, verdicts):
        filtered_df = batch_df.join(verdicts, "doc_id", "left_anti")
        plans.append(filtered_df._jdf.queryExecution().executedPlan().toString())
        return filtered_df

    result_df = apply_verdicts(
        docs, session.range(50, 400).toDF("doc_id"), drop_flagged
    )
    assert sorted(row.doc_id for row in result_df.collect()) == list(range(50))
    batch_plans = [plan for plan in plans if "file_path" in plan]
    assert len(batch_plans) > 5 and len(batch_plans) == len(plans) - 1
    assert all(
        "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
        for plan in batch_plans
    )


@pytest.mark.background
@pytest.mark.parametrize(
    "operator",
    [SimHash().deduplicate, without_quotes, archived],
    ids=["near copies", "quotes", "archive"],
)
def test_operator_output_is_independent_of_broadcast_limit(spark, operator):
    actual, expected = (
        operator(
            materialize_to_parquet(frame(session, ROWS).repartition(12), "documents")
        )
        for session in (session_with_limit(spark, 3000), spark)
    )
    assert actual.dtypes == expected.dtypes
    assert operator is archived or any(
        "/settled/" in file for file in actual.inputFiles()
    )
    assert sort_rows(actual.collect()) == sort_rows(expected.collect())


@pytest.mark.background
@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_apply_verdicts_handles_in_memory_documents(spark, rows):
    session = session_with_limit(spark, 1000)

    def drop_flagged(batch_df, verdicts):
        return batch_df.join(verdicts, "doc_id", "left_anti").select("doc_id", "text")

    result_df = apply_verdicts(
        frame(session, rows), session.range(30).toDF("doc_id"), drop_flagged
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        row for row in rows if row[0] not in range(30)
    )
