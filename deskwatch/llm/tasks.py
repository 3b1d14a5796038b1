"""Helpers for running Python functions in Spark tasks on size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20

Columns = Mapping[str, object]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. Only single-row batches exceed ``batch_bytes``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        )
        for columns in func(chunks):
            yield from pa.Table.from_pydict(columns, arrow_schema).to_batches()
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return its output columns as a DataFrame."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each column as a positional argument."""
    column_names = StructType.fromDDL(schema).names

    def process_batch(batch: pa.RecordBatch) -> Columns:
        input_rows = zip(*batch.to_pydict().values())
        return as_columns(
            [output_row for row in input_rows for output_row in func(*row)],
            column_names,
        )

    return map_batches(df, process_batch, schema)


def as_columns(rows: list[tuple], column_names: list[str]) -> Columns:
    return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value, even if the value's class is not importable."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: batch.num_rows // 2], max_bytes)
        yield from _split_batch(batch[batch.num_rows // 2 :], max_bytes)
    elif batch.num_rows:
        yield batch
