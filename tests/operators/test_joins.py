"""Test that joins too large to broadcast still split a hot key across tasks."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.operators.hot_groups import MIN_SLICE_ROWS_SETTING
from deskwatch.operators.joins import with_group_aggregates, semi_join_on_keys
from deskwatch.operators.salting import salted_join
from tests.support.compare import collect_column, values

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    return spark.range(NUM_ROWS, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("x")
    )


def count_rows_per_task(df: DataFrame) -> list[int]:
    by_partition = df.groupBy(F.spark_partition_id())
    return collect_column(
        by_partition.agg(F.count_if(F.col("x") != 0).alias("rows")), "rows"
    )


def test_with_group_aggregates_splits_hot_key(skewed):
    partition_sizes = count_rows_per_task(
        with_group_aggregates(skewed, ["key"], F.count("*").alias("size"))
    )
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < NUM_ROWS / 6


def test_semi_join_splits_hot_key(skewed):
    partition_sizes = count_rows_per_task(semi_join_on_keys(skewed, skewed, ["key"]))
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < NUM_ROWS / 6


@pytest.mark.parametrize("hot_key", [-1, None])
def test_salted_join_splits_hot_key_without_aqe(spark, skewed, configure, hot_key):
    configure("spark.sql.adaptive.enabled", "false")
    configure(MIN_SLICE_ROWS_SETTING, 1_000)
    left_df = skewed.replace({-1: hot_key}, subset=["key"])
    right_df = spark.range(-1, 500).toDF("key")
    partition_sizes = count_rows_per_task(
        salted_join(left_df, right_df, ["key"], "x", "left")
    )
    assert sum(partition_sizes) == NUM_ROWS
    assert len(partition_sizes) == 32
    assert max(partition_sizes) < NUM_ROWS / 12


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, sliced, how):
    left_keys = (
        [("hot", 1)] * 40
        + [("unmatched", 1)] * 9
        + [(None, 1)] * 9
        + [("cold", 1), ("hot", 2)]
    )
    left_df = spark.createDataFrame(
        [(n // 2, *key) for n, key in enumerate(left_keys)], ["x", "a", "b"]
    )
    right_rows = [
        ("hot", 1, 1),
        ("hot", 1, 2),
        ("cold", 1, 3),
        (None, 1, 4),
        ("absent", 1, 5),
    ]
    right_df = spark.createDataFrame(right_rows, ["a", "b", "y"])
    salted_df = salted_join(left_df, right_df, ["a", "b"], "x", how)
    expected_df = left_df.join(right_df, ["a", "b"], how)
    assert salted_df.columns == expected_df.columns
    assert values(salted_df) == values(expected_df)


def test_salted_join_rejects_join_type_that_duplicates_unmatched_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "x", "full")
