"""Fixture for a data directory containing the smallest sample corpus plus edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ROWS, generate_text


@pytest.fixture(scope="session")
def corpus_dir(sample_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    extra_rows_by_table = {
        "documents": [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 10_000],
        "labels": [(None, 1, 1), (-2, None, None), (-7, 1, 0), (-7, 1, 0)],
        "benchmark": [
            (100, "ÇÖDÉ"),
            (101, "çödé, 🌊"),
            (101, generate_text("twice", 12)),
            (102, None),
        ],
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(sample_root / "sf0.001" / f"{name}.parquet")
        extra_records = [dict(zip(table.column_names, row)) for row in rows]
        table = pa.Table.from_pylist(table.to_pylist() + extra_records, table.schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
