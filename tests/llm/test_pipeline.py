"""End-to-end tests for the corpus pipeline, using synthetic documents with one case per stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    sha256_hex,
    create_documents_df,
    edge_case_documents,
    random_text,
    table,
)
from tests.llm.test_toxicity import toxic_text
from tests.support import assert_same_rows, collect_rows

CLEAN_ROWS = [(n, random_text(n, 60)) for n in range(120)]
TOXIC_ROWS = [(n, f"{random_text(n, 60)} {toxic_text(n)}") for n in range(200, 240)]
BENCHMARK_ITEM = random_text(300, 20)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows_to_drop = [
        (-1, CLEAN_ROWS[0][1]),
        (401, CLEAN_ROWS[1][1].upper()),
        (402, f"{random_text(402, 30)} {BENCHMARK_ITEM}"),
        (403, f"{toxic_text(403)} {random_text(403, 30)}"),
    ]
    labels = [(n, 0) for n, _ in CLEAN_ROWS] + [(n, 1) for n, _ in TOXIC_ROWS]
    tables = {
        "documents": create_documents_df(
            spark, CLEAN_ROWS + TOXIC_ROWS + rows_to_drop + edge_case_documents()
        ),
        "labels": table(spark, "doc_id long, toxic int", labels),
        "benchmark": table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_pipeline_filters_at_each_stage_and_tokenizes_clean_documents(spark, folder):
    edge_cases = edge_case_documents()
    # Deduplication keeps one blank text and, from each duplicate pair, the row with the larger id.
    expected_rows = [
        *CLEAN_ROWS,
        edge_cases[1],
        *edge_cases[3:7],
        *edge_cases[8:10],
        edge_cases[12],
    ]
    actual = collect_rows(
        corpus_pipeline.run_pipeline(spark, folder), "doc_id", "decoded_sha256"
    )
    assert_same_rows(
        actual, [(doc_id, sha256_hex(text)) for doc_id, text in expected_rows]
    )


def test_all_stages_accept_empty_input_and_filters_preserve_schema(spark, folder):
    docs_df = create_documents_df(spark, [])
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes and result_df.isEmpty()
    assert tokenize(spark, docs_df, folder).isEmpty()
