"""Skew-tolerant join helpers for data where a single key may hold a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repartition_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to potentially skewed data.

    Spark would otherwise run the join in the aggregate's final stage, where adaptive query
    execution (AQE) neither knows the aggregate's size nor splits skewed partitions. An extra
    shuffle of just the aggregate lets AQE broadcast it if it is small, or split the hot key if not.
    """
    return agg_df.hint("rebalance")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this needs no single task per group."""
    return df.join(
        repartition_for_skew_join(df.groupBy(*keys).agg(*agg_exprs)), list(keys)
    )


def semi_join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys exist in ``right_df``. Both sides may have many duplicate keys."""
    return left_df.join(
        repartition_for_skew_join(right_df.select(*keys).distinct()),
        list(keys),
        "left_semi",
    )


def left_join_on_nullable(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Left join on a nullable key. Null keys bypass the shuffle so they don't skew one partition."""
    joined_df = left_df.filter(F.col(key).isNotNull()).join(right_df, key, "left")
    return joined_df.unionByName(
        left_df.filter(F.col(key).isNull()), allowMissingColumns=True
    )
