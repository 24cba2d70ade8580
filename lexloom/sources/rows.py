"""Apply a lightweight Python parser to DataFrame rows on the executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lexloom.runtime.session import limit_arrow_batches

# Keep Arrow batches small because each parsed row is a whole document.
_ROWS_PER_BATCH = 256


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Apply `func` to each partition and return the rows it yields. Omitted fields are null."""
    limit_arrow_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(chain.from_iterable(batch.to_pylist() for batch in batches))
        for batch_rows in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(convert_batches, schema)


def flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Apply `func` to each row and flatten the results."""
    return map_partitions(
        df, lambda partition: chain.from_iterable(map(func, partition)), schema
    )
