"""Run Python functions inside Spark tasks, processing Arrow batches in bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

_MAX_BATCH_BYTES = 4 << 20
_MAX_BATCH_ROWS = 256


def chunk_by_size(items: Iterable, size_func: Callable, limit: int) -> Iterator[list]:
    """Yield chunks of consecutive ``items``, ending each once its total size reaches ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_func(item)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_texts(
    text: Column,
    func_factory: Callable[[], Callable[[list[bytes]], Iterable]],
    result_type: str,
) -> Column:
    """Map each text to a value of ``result_type`` using an Arrow UDF.

    Each task calls ``func_factory`` once to create a function that maps a list of texts to their
    values. Texts are passed as UTF-8 bytes, with nulls replaced by empty bytes.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            chunks = chunk_by_size(
                _iter_values(batch.fill_null(b"")), len, _MAX_BATCH_BYTES
            )
            arrays = [pa.array(list(func(chunk)), arrow_type) for chunk in chunks]
            yield pa.chunked_array(arrays, arrow_type).combine_chunks()

    return arrow_udf(map_batches, spark_type)(text.cast("binary"))


def map_partition_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
    rows_at_once: int = _MAX_BATCH_ROWS,
) -> DataFrame:
    """Apply ``func`` to each partition, passing its rows in order as an iterator of tuples."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                *[_iter_values(column, rows_at_once) for column in batch.columns]
            )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(iter_rows(batches)))
        while chunk := list(islice(results, rows_at_once)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _iter_values(column: pa.Array, chunk_size: int = _MAX_BATCH_ROWS) -> Iterator:
    for start in range(0, len(column), chunk_size):
        yield from column.slice(start, chunk_size).to_pylist()
