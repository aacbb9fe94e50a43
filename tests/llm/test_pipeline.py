"""Test the pipeline end to end on a synthetic corpus with one defect for each stage."""

import pytest

import corpus_pipeline
from crustline.llm.jobs import read_texts
from crustline.llm.packing import END_OF_TEXT_ID
from crustline.llm.quality_classifier import RuleEnsemble
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows, create_df

QUESTION = generate_text(9000, 15)
FOOTER = "Thank you for reading our little paper"
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(60)}
JUNK_DOCS = {
    doc_id: generate_text(doc_id).replace(" ", "$$$ ") for doc_id in range(100, 130)
}
DEFECTIVE_DOCS = {
    200: "Too short.",
    201: "round and round it goes " * 20,
    202: CLEAN_DOCS[1],
    203: f"{CLEAN_DOCS[2]} Amen.",
    204: f"{generate_text(204)}\n{QUESTION}",
    205: QUESTION,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        {n: f"{text}\n{FOOTER}" for n, text in CLEAN_DOCS.items()}
        | JUNK_DOCS
        | DEFECTIVE_DOCS
    )
    tables = {
        "documents": (
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
            [(n, text, None, "paper", len(text)) for n, text in texts.items()],
        ),
        "labels": (
            "doc_id bigint, quality int",
            [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | JUNK_DOCS],
        ),
        "benchmark": ("item_id bigint, text string", [(1, QUESTION)]),
    }
    for name, (schema, rows) in tables.items():
        create_df(spark, schema, rows).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_output_batches_contain_only_clean_text(spark, data_dir):
    expected = CLEAN_DOCS | {204: f"{generate_text(204)}\n."}
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "ids"),
        [
            (doc_id, [*reference_token_ids(text), END_OF_TEXT_ID])
            for doc_id, text in expected.items()
        ],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(
    spark, data_dir, monkeypatch, name, stage
):
    monkeypatch.setattr(
        corpus_pipeline, "quality_model", lambda *_: RuleEnsemble(0.0, {})
    )
    edge_case_df = create_documents_df(
        spark, EDGE_CASE_ROWS, "source", "key", "score", "kept", "overlap", "lane"
    )
    result_df = stage(spark, edge_case_df, data_dir)
    assert {None, -5, -8, -9, -10} <= {
        row.doc_id for row in result_df.select("doc_id").collect()
    }
    assert result_df.dtypes == edge_case_df.dtypes or name == "packing"
    assert stage(spark, read_texts(spark, data_dir).limit(0), data_dir).collect() == []
