"""Tests that corpus jobs expressible in SQL exactly match their reference query in DuckDB."""

from importlib import resources

import duckdb
import pyarrow as pa
import pytest

from searchtide.llm import queries
from searchtide.llm.tables import SCHEMAS
from tests.support import assert_same_table

STATEMENTS = {
    "boilerplate_removal": queries.boilerplate_removal,
    "benchmark_overlap": queries.benchmark_overlap,
    "base_counts": queries.rule_verdicts,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, corpus_dir, name):
    reference_sql = (resources.files("searchtide.llm") / f"{name}.sql").read_text(
        "utf-8"
    )
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
        expected = pa.table(conn.sql(reference_sql))
    result = STATEMENTS[name](spark, corpus_dir)
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)
