"""Helpers for recording the row counts of join inputs."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def sizes_joined_on(*keys: str | list[str]) -> Iterator[list[int]]:
    """Record the left and right row counts of each join on one of ``keys`` within the block."""
    original_join, row_counts = DataFrame.join, []

    def join_with_counts(
        left_df: DataFrame, right_df: DataFrame, on=None, how=None
    ) -> DataFrame:
        if isinstance(on, str | list) and on in keys:
            row_counts.extend([left_df.count(), right_df.count()])
        return original_join(left_df, right_df, on, how)

    with patch.object(DataFrame, "join", join_with_counts):
        yield row_counts
