"""Helpers for building test DataFrames and comparing results with each other or reference SQL."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from itertools import count

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchtide.plans.statements import get_job_sql
from searchtide.sources.inputs import SCHEMAS

_search_ids = count(1)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. ``schema`` is DDL or an input table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_dataframe(spark, schema, rows):
    """Build a Spark DataFrame from tuples or dicts using :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_row_multiset(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def august(day):
    return date(2023, 8, day)


def search(keyword, event_time, **fields):
    """Build a search log row with a unique ID. ``event_time`` is a timestamp or a date."""
    ts = (
        event_time
        if isinstance(event_time, datetime)
        else datetime.combine(event_time, time(12))
    )
    timestamps = {"ts": ts, "received_at": ts}
    return {"search_id": next(_search_ids), "keyword": keyword, **timestamps, **fields}


def make_history_rows(watchlist_id, start_date, *series):
    """Build date history rows from one sequence of daily scores per keyword slot."""
    return [
        (watchlist_id, str(start_date + timedelta(offset)), *scores)
        for offset, scores in enumerate(zip(*series))
    ]


def run_sql(data_dir, sql):
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_reference_sql(actual, job, data_dir):
    """Assert that an Arrow table matches the result of the job's reference SQL."""
    assert_same_table(actual, run_sql(data_dir, get_job_sql(job)))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [
        (field.name, _normalize_arrow_type(field.type)) for field in actual.schema
    ] == [(field.name, _normalize_arrow_type(field.type)) for field in expected.schema]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    (actual_keys, actual_floats), (expected_keys, expected_floats) = (
        _sort_and_split_columns(table, float_columns) for table in (actual, expected)
    )
    unexpected = list(Counter(actual_keys) - Counter(expected_keys))
    missing = list(Counter(expected_keys) - Counter(actual_keys))
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    assert not [
        pair for pair in zip(actual_floats, expected_floats) if not _is_close(*pair)
    ]


def get_physical_plan(df):
    """Return the physical plan as text. After an action on ``df``, this is the plan that ran."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    """Temporarily set Spark configs. On exit they revert to defaults, not to previous values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def _is_close(left, right):
    if left is None or right is None:
        return left is right
    return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)


def _normalize_arrow_type(arrow_type):
    return [arrow_type.value_type] if pa.types.is_list(arrow_type) else arrow_type


def _sort_and_split_columns(table, float_columns):
    keys = [
        repr(tuple(row.values()))
        for row in table.drop_columns(float_columns).to_pylist()
    ]
    sort_indices = sorted(range(len(keys)), key=keys.__getitem__)
    columns = [table[name].to_pylist() for name in float_columns]
    return keys, [column[index] for column in columns for index in sort_indices]
