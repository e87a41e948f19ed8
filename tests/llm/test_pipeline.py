"""The whole pipeline on planted cases. The insults and credentials are made up for the test."""

import pytest

import corpus_pipeline
from tallygrove.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_rows_equal, simulate_executor_loss

pytestmark = pytest.mark.slow

BENCHMARK_PASSAGE = generate_text(77, 25)
CLEAN_DOCS = [(i, generate_text(i, 150)) for i in range(100, 200)]
TOXIC_DOCS = [
    (i, f"{generate_text(i, 60)} nitwit {generate_text(-i - 999, 60)}")
    for i in range(200, 220)
]
LABELS = [(i, int(i >= 200)) for i, _ in (CLEAN_DOCS + TOXIC_DOCS)[::2]] + [(101, None)]
ORIGINAL_DOC = (300, generate_text(300, 3000))
DUPLICATE_DOCS = [(301, ORIGINAL_DOC[1]), (302, ORIGINAL_DOC[1] + " and more")]
CONTAMINATED_DOC = (400, f"{generate_text(400, 50)} {BENCHMARK_PASSAGE}")
CREDENTIALS_TEMPLATE = f"{generate_text(500, 50)} password={{}} user={{}}"


def write_tables(spark, data_dir, rows):
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(spark, LABELS, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = create_small_dataframe(
        spark, [(1, BENCHMARK_PASSAGE)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_pipeline_applies_all_stages_despite_executor_loss(
    spark, tmp_path, monkeypatch
):
    credentials_doc = (500, CREDENTIALS_TEMPLATE.format("hunter22", "ann"))
    redacted_text = CREDENTIALS_TEMPLATE.format(*["[REDACTED]"] * 2)
    write_tables(
        spark,
        tmp_path,
        [
            *EDGE_CASE_ROWS,
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            ORIGINAL_DOC,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            credentials_doc,
        ],
    )
    # Deduplication keeps one of the texts with no words and one copy of document 6's first text.
    retained_edge_cases = [
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (1, 2, 6, 8, 11)
    ]
    retained_df = create_documents_df(
        spark, [*retained_edge_cases, *CLEAN_DOCS, ORIGINAL_DOC, (500, redacted_text)]
    )
    expected = corpus_pipeline.pack(spark, retained_df, str(tmp_path)).collect()

    original_checkpoint = type(retained_df).checkpoint
    pack_inputs = []

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    def capture_and_pack(spark, docs_df, data_dir):
        pack_inputs.append(docs_df)
        return corpus_pipeline.pack(spark, docs_df, data_dir)

    monkeypatch.setattr(type(retained_df), "checkpoint", checkpoint_with_executor_loss)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*corpus_pipeline.STAGES[:-1], ("last", capture_and_pack)],
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), expected)
    assert pack_inputs[0].dtypes == retained_df.dtypes
    assert_rows_equal(pack_inputs[0], retained_df.collect())


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
