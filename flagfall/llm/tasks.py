"""Helpers for running Python functions in Spark tasks on size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless already configured. Spark's default is suited to small rows."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def with_batch_udf_column(
    df: DataFrame,
    name: str,
    data_type: str,
    func_factory: Callable[[], Callable[..., pa.Array]],
    *inputs: Column
) -> DataFrame:
    """Add or replace a column using an Arrow UDF. Each task calls ``func_factory`` once to get its batch function."""
    limit_arrow_batch_size(df.sparkSession)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = None
        for batch in batches:
            batch_func = batch_func or func_factory()
            yield batch_func(*batch.flatten())

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into every expression that uses it.
    return df.withColumn(
        name, arrow_udf(compute, data_type).asNondeterministic()(struct(*inputs))
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order and as tuples, through ``func``, which yields the output rows."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(values.to_pylist() for values in batch.columns))
        )
        for chunk in _iter_bounded_chunks(func(rows)):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def _iter_bounded_chunks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, estimated_bytes = [], 0
    for row in rows:
        chunk.append(row)
        estimated_bytes += sum(
            32 + len(value) if isinstance(value, (bytes, str)) else 32 for value in row
        )
        if estimated_bytes >= BATCH_BYTES:
            yield chunk
            chunk, estimated_bytes = [], 0
    if chunk:
        yield chunk
