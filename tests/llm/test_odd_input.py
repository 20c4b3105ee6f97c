"""Contract tests for all operators: edge-case rows, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import col, lit

from searchtide.llm.decontamination import decontaminate
from searchtide.llm.jaccard_join import similarity_classes
from searchtide.llm.language_id import fit_language_model, identify_languages
from searchtide.llm.line_dedup import remove_boilerplate
from searchtide.llm.quality_classifier import fit_quality_model, grade_documents
from searchtide.llm.quality_rules import apply_rules
from searchtide.llm.sharding import assign_shards
from searchtide.llm.substring_dedup import remove_repeats
from searchtide.llm.tokenization import encode, load_tokenizer
from searchtide.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import EDGE_CASE_ROWS, benchmark, documents, labels
from tests.support import collect_row_multiset

SPAN_ROWS = [
    (-1, 0, 0),
    (-4, 1, 1),
    (-7, 1, None),
    (-7, None, 0),
    (None, 0, 1),
    (99, 0, 0),
]
BENCHMARK_ITEMS = [(1, None), (None, "ünï çödé"), (2, "")]

OPERATORS = {
    "n_tokens": lambda df: encode(df, load_tokenizer()),
    "score": lambda df: score_toxicity(
        df, fit_toxicity_model(df, labels(df.sparkSession, SPAN_ROWS))
    ),
    "n_removed_lines": remove_boilerplate,
    "n_hit": lambda df: decontaminate(df, benchmark(df.sparkSession, BENCHMARK_ITEMS)),
    "slot": lambda df: assign_shards(df, 4),
    "expected_grade": lambda df: grade_documents(
        df, fit_quality_model(df, labels(df.sparkSession, SPAN_ROWS), "quality")
    ),
    "lang_pred": lambda df: identify_languages(df, fit_language_model(df)),
    "kept": apply_rules,
    "n_removed": remove_repeats,
    "n_shingles": similarity_classes,
}

# Names that the operators use for temporary columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = """
    text_hash _text_hash _RECORD _found _key _size _class set_id _set_id size key label line site
    body start count a.b
""".split()


@pytest.mark.parametrize("result_column", OPERATORS)
def test_preserves_all_rows_and_passthrough_columns(spark, result_column):
    invalid_utf8_df = documents(spark, [(-8,)]).withColumn(
        "text", lit(b"a\xff \xe2").cast("string")
    )
    extra_columns = {
        name: lit("own") for name in [*PASSTHROUGH_COLUMNS, result_column.upper()]
    }
    docs_df = (
        documents(spark, EDGE_CASE_ROWS)
        .union(invalid_utf8_df)
        .withColumns(extra_columns)
    )

    result, empty_result = (
        OPERATORS[result_column](df) for df in (docs_df, docs_df.limit(0))
    )

    preserved_columns = [
        "doc_id",
        "lang",
        "source",
        *(f"`{name}`" for name in PASSTHROUGH_COLUMNS),
    ]
    is_computed = col(result_column).cast("string") != "own"
    assert collect_row_multiset(
        result, *preserved_columns, is_computed
    ) == collect_row_multiset(docs_df, *preserved_columns, lit(True))
    assert empty_result.dtypes == result.dtypes and not empty_result.collect()
