"""Apply NumPy kernels to a DataFrame in blocks of a few megabytes.

A kernel takes Arrow columns and returns a sequence of columns in schema order. Blocks are sized
by the first input column, so a task's memory usage depends on the block size and its largest
row, regardless of the session's Arrow batch size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchtide.llm.frames import with_struct_fields
from searchtide.llm.kernels.arrays import is_run_start
from searchtide.operators.skew import repartition_by_keys

BLOCK_BYTES = 1 << 20

# Fixed per-row overhead, so that a block of empty rows is also bounded.
ROW_BYTES = 64

Kernel = Callable[..., Sequence[np.ndarray | pa.Array]]


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns, computed by ``kernel`` per row. Only ``inputs`` leave the JVM."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = [
            _build_record_batch(kernel(*block), arrow_schema)
            for block in _iter_blocks(columns, block_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter.
    return with_struct_fields(
        df, arrow_udf(apply_kernel, schema).asNondeterministic()(*inputs)
    )


def map_blocks(
    df: DataFrame, kernel: Kernel, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Map each block of rows to any number of output rows with the given ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _iter_blocks(batch.columns, block_bytes):
                yield _build_record_batch(kernel(*block), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame, key: str, kernel: Kernel, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like :func:`map_blocks`, with all rows of a ``key`` in one block. Groups must be bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_group(batches, key, block_bytes):
            yield _build_record_batch(kernel(*block.columns), arrow_schema)

    return (
        repartition_by_keys(df, key)
        .sortWithinPartitions(key)
        .mapInArrow(apply_kernel, schema)
    )


def _build_record_batch(
    columns: Sequence[np.ndarray | pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=schema.names).cast(schema)


def _find_block_starts(column: pa.Array, block_bytes: int) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    row_sizes = length_fn(column).fill_null(0).to_numpy() + ROW_BYTES
    return np.flatnonzero(
        is_run_start(np.cumsum(row_sizes, dtype="int64") // block_bytes)
    )


def _iter_blocks(
    columns: Sequence[pa.Array], block_bytes: int
) -> Iterator[list[pa.Array]]:
    starts = _find_block_starts(columns[0], block_bytes)
    for start, stop in zip(starts, [*starts[1:], None]):
        yield [column[start:stop] for column in columns]


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key``, splitting only at group boundaries."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = rows[key].to_numpy()
        starts = np.unique(
            keys.searchsorted(keys[_find_block_starts(rows.column(0), block_bytes)])
        )
        yield from (rows[start:stop] for start, stop in zip(starts, starts[1:]))
        pending = [rows[start:] for start in starts[-1:]]
    yield from pending
