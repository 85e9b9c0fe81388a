import pyarrow as pa
import pytest

import corpus_pipeline
from formcast.operators.skew import broadcast_if_small
from tests.llm.made_up import (
    SYLLABLES,
    sort_rows,
    frame,
    junk,
    make_edge_case_documents,
    prose,
    write_tables,
)

LANG_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = list(SYLLABLES)
CLEAN_DOCS = [
    (i, prose(i, 2000 if i < 3 else 90, lang), lang)
    for i, lang in enumerate(LANGUAGES * 30)
]
JUNK_DOCS = [
    (i, junk(i, 90, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(100, 130)
]
BENCHMARK_ITEM = prose("item", 25)
INJECTED_DOCS = [
    (200, None, "aa"),
    (201, "0123 4567 89", None),
    (202, CLEAN_DOCS[5][1], None),
    (203, CLEAN_DOCS[0][1] + " mi", "aa"),
    (204, f"{prose(204, 40)} {BENCHMARK_ITEM} {prose(-204, 40)}", "aa"),
]


def planted_tables(tmp_path_factory):
    labels = [(row[0], int(row in CLEAN_DOCS)) for row in CLEAN_DOCS + JUNK_DOCS]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=pa.table(
            list(zip(*CLEAN_DOCS, *JUNK_DOCS, *INJECTED_DOCS)),
            ["doc_id", "text", "lang"],
        ),
        labels=pa.table(list(zip(*labels)), ["doc_id", "quality"]),
        benchmark=pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
    )


@pytest.mark.background
def test_pipeline_packs_exactly_the_clean_documents(spark, tmp_path_factory):
    packed_df = corpus_pipeline.run(spark, planted_tables(tmp_path_factory)).filter(
        "piece = 0"
    )
    assert sorted(row.doc_id for row in packed_df.collect()) == [
        row[0] for row in CLEAN_DOCS
    ]


@pytest.mark.background
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_preserves_clean_rows_mixed_with_edge_cases(
    spark, tmp_path_factory, name
):
    docs = frame(
        spark,
        [
            *CLEAN_DOCS,
            *JUNK_DOCS,
            *((*row, None) for row in make_edge_case_documents()),
        ],
        LANG_DOCUMENTS_SCHEMA,
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, planted_tables(tmp_path_factory)
    )
    assert filtered_df.dtypes == docs.dtypes
    assert sort_rows(filtered_df.filter("doc_id < 90").collect()) == sort_rows(
        docs.filter("doc_id < 90").collect()
    )
    assert set(filtered_df.collect()) <= set(docs.collect())


@pytest.mark.background
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, tmp_path_factory, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        stage(
            spark,
            frame(spark, [], LANG_DOCUMENTS_SCHEMA),
            planted_tables(tmp_path_factory),
        ).collect()
        == []
    )


@pytest.mark.background
@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_uses_broadcast_join_only_within_size_limit(spark, limit, join):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), limit), "id", "left_anti"
    )
    assert len(joined_df.collect()) == 90
    assert join in joined_df._jdf.queryExecution().executedPlan().toString()
