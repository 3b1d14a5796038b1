"""Helpers for counting the rows that a job reads."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.sources.day_table import DatePartitionedTable


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``counter`` each time a row is read."""

    def increment_counter() -> bool:
        counter.add(1)
        return True

    return df.filter(F.udf(increment_counter, "boolean").asNondeterministic()())


@contextmanager
def rows_read_from(table: DatePartitionedTable) -> Iterator[Accumulator]:
    """Count the rows read from ``table`` within the block, without predicate pushdown."""
    original_read = DatePartitionedTable.read
    counter = table.folder.spark.sparkContext.accumulator(0)

    def read_with_counter(self: DatePartitionedTable, days=None) -> DataFrame:
        return (
            with_read_counter(original_read(self, days), counter)
            if self is table
            else original_read(self, days)
        )

    with patch.object(DatePartitionedTable, "read", read_with_counter):
        yield counter
