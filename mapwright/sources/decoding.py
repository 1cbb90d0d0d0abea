"""Run a file decoder on the executors, streaming its output back in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 256
INPUTS_PER_BATCH = 64


def decode_rows(
    rows: DataFrame, decode: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """The rows that ``decode`` yields when called with each row's columns; absent ones are null."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (row for batch in batches for row in batch.to_pylist())
        outputs = (decoded for row in inputs for decoded in decode(**row))
        while group := list(islice(outputs, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(group, arrow_schema)

    return rows.mapInArrow(decode_batches, struct)


def decode_columns(
    rows: DataFrame, decode: Callable[[list[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """``decode_rows`` for a decoder that takes several rows at once and yields whole columns."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (row for batch in batches for row in batch.to_pylist())
        while group := list(islice(inputs, INPUTS_PER_BATCH)):
            for columns in decode(group):
                if count := max(map(len, columns.values())):
                    nulls = {
                        field.name: pa.nulls(count, field.type)
                        for field in arrow_schema
                    }
                    yield pa.RecordBatch.from_pydict(nulls | columns, arrow_schema)

    return rows.mapInArrow(decode_batches, struct)
