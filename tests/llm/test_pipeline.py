"""End-to-end pipeline tests on a synthetic corpus with known defects and a made-up toxic term."""

from __future__ import annotations

import pytest

import corpus_pipeline
from renown.sources.scratch import materialize
from renown.sources.tables import table_path
from tests.llm.corpus import documents, make_df, make_edge_case_documents, generate_text
from tests.support import assert_rows_equal

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(80)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 30)} grumpo {generate_text(-n, 30)} grumpo")
    for n in range(80, 110)
]
# Deduplication drops the copy of the contaminated text, then decontamination drops the original.
CONTAMINATED_DOCS = [(200, f"{generate_text(200, 90)} {BENCHMARK_ITEM}")]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[5][1].upper()),
    (301, CONTAMINATED_DOCS[0][1]),
    (950, generate_text(904, 70_000) + " more"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": documents(
            spark,
            CLEAN_DOCS
            + TOXIC_DOCS
            + CONTAMINATED_DOCS
            + DUPLICATE_DOCS
            + make_edge_case_documents(),
        ),
        "labels": make_df(
            spark, "doc_id bigint, toxic int", [(n, n // 80) for n in range(100)]
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(table_path(path, table_name))
    return path


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs_df = spark.read.parquet(table_path(folder, "documents"))
    dropped_ids_by_stage = [
        set(dict(TOXIC_DOCS)),
        {*dict(DUPLICATE_DOCS), 901, 902},
        set(dict(CONTAMINATED_DOCS)),
    ]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(filtered_df.collect()) == {
            row for row in docs_df.collect() if row.doc_id not in ids
        }
        docs_df = filtered_df


def test_retained_documents_are_packed_exactly_once(spark, folder):
    packed_docs_df = (
        corpus_pipeline.run(spark, folder).filter("start = 0").select("doc_id")
    )
    assert_rows_equal(
        packed_docs_df,
        [(doc_id,) for doc_id in [*range(80), 900, 903, 904, 905, None, None]],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).isEmpty(), name


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_retains_document_with_invalid_utf8(spark, folder, name, stage):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(x'6f6b20ff20c3') AS text")
    assert stage(spark, docs_df, folder).count() == 1, name
