"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from searchtide.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from searchtide.llm.tokenization import decode, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    benchmark,
    collect_by_id,
    documents,
    labels,
    generate_text,
)
from tests.support import collect_row_multiset


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(60)}
    texts = {
        doc_id: f"{text}\nAll rights reserved" for doc_id, text in clean_texts.items()
    }
    texts |= {
        doc_id: generate_text(doc_id, 50).upper().replace(" ", "!! ")
        for doc_id in range(101, 121)
    }
    texts |= {
        200: clean_texts[7],
        201: f"{clean_texts[8]} edited",
        202: "All rights reserved",
    }
    texts |= {300: f"{generate_text(300, 60)} {generate_text('exam', 12)}"}
    texts |= {400 + site: generate_text("mirrored", 80) for site in range(12)}
    label_rows = [(doc_id, int(doc_id < 100), 0) for doc_id in range(0, 121, 2)]
    tables = {
        "documents": documents(
            spark, [(n, text, "en", str(n % 12)) for n, text in texts.items()]
        ),
        "labels": labels(spark, label_rows),
        "benchmark": benchmark(spark, [(1, generate_text("exam", 30))]),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    assert collect_by_id(
        decode(encoded_df, load_tokenizer()), "text"
    ) == clean_texts | {0: texts[0], 400: texts[400]}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, corpus_dir, name, stage
):
    colliding_columns = dict.fromkeys(
        ["kept", "n_hit", "n_removed_lines", "token_ids"], lit("own")
    )
    sample_df = read_corpus_table(spark, corpus_dir, "documents").filter(
        col("doc_id") >= 0
    )
    docs_df = sample_df.union(documents(spark, EDGE_CASE_ROWS)).withColumns(
        colliding_columns
    )

    result, empty_result = (
        stage(spark, df, corpus_dir) for df in (docs_df, docs_df.limit(0))
    )

    output_ids = collect_row_multiset(result, "doc_id")
    assert (
        output_ids <= collect_row_multiset(docs_df, "doc_id")
        and output_ids.total() > 150
    )
    assert name == "quality_classifier" or {(-1,), (-2,), (-3,), (-5,), (None,)} <= set(
        output_ids
    )
    assert stage is corpus_pipeline.tokenize or result.columns == DOCUMENT_COLUMNS
    assert empty_result.dtypes == result.dtypes and not empty_result.collect()
