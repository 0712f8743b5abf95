"""Apply vectorised functions to Spark partitions in chunks of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.llm.arrays import find_run_bounds

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_SIZE = 256 << 10

Columns = Sequence[pa.Array | np.ndarray | list]

_MIN_ROW_SIZE = 128

# Each task holds several off-heap copies of a batch, which is costly at Spark's default of 64 MB.
BATCH_BYTES = 2 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def pieces(
    rows: pa.RecordBatch, chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of about ``chunk_size`` bytes or list elements in the first column.

    Rows are never split, so a chunk may exceed the target by less than the size of its last row.
    """
    col = rows.column(0)
    sizes = (
        pc.list_value_length(col)
        if pa.types.is_list(col.type)
        else pc.binary_length(col)
    )
    sizes = np.maximum(sizes.fill_null(0).to_numpy(), _MIN_ROW_SIZE)
    for start, end in pairwise(
        find_run_bounds((np.cumsum(sizes) - sizes) // chunk_size)
    ):
        yield rows.slice(start, end - start)


def with_arrow_columns(
    rows: DataFrame,
    function: Callable[..., Columns],
    schema: str,
    inputs: Sequence[Column | str] = ("text",),
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``function`` to the ``inputs`` as Arrow arrays.

    All rows and columns are preserved, except that new columns replace any with the same name.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            for chunk in pieces(batch, piece_size):
                yield _to_record_batch(
                    function(*chunk.columns), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    result = F.arrow_udf(apply, spark_schema).asNondeterministic()(F.struct(*inputs))
    _ensure_batch_size_limit(rows)
    temp_col = f"result_{uuid.uuid4().hex}"
    new_cols = {name: F.col(temp_col)[name] for name in spark_schema.names}
    return rows.withColumn(temp_col, result).withColumns(new_cols).drop(temp_col)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the columns in ``schema`` as plain arrays."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    _ensure_batch_size_limit(rows)
    return rows.mapInArrow(
        lambda batches: (_to_record_batch(c, arrow_schema) for c in function(batches)),
        spark_schema,
    )


def map_chunks(
    rows: DataFrame, function: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply ``function`` to the columns of each chunk from ``pieces`` and return its output rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            function(*chunk.columns) for batch in batches for chunk in pieces(batch)
        )

    return map_batches(rows, apply, schema)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches so that no group is split. Input must be sorted by the numeric ``key``."""
    buffer: list[pa.RecordBatch] = []
    for chunk in (chunk for batch in batches for chunk in pieces(batch)):
        last_group_start = find_run_bounds(chunk[key].to_numpy())[-2]
        if last_group_start or (buffer and buffer[-1][key][0] != chunk[key][0]):
            yield pa.concat_batches([*buffer, chunk.slice(0, last_group_start)])
            buffer = []
        buffer.append(chunk.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _ensure_batch_size_limit(rows: DataFrame) -> None:
    """Set the session's Arrow batch size limit unless it is already configured.

    The setting is not restored, because Spark reads it only when the caller triggers an action.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)
