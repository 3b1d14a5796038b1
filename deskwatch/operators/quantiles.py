"""Exact percentiles of groups that are too large to sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.operators.ordered import with_running_sums
from deskwatch.sources.scratch import materialize

# Each bucket is about 2% wide, so the full bigint range needs at most 4,400 buckets.
_BUCKETS_PER_LOG_UNIT = 50


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of an integer column per group.

    Percentile p is the value at rank ceil(p * n / 100) among the group's n non-null values. A
    log-scale histogram locates the bucket containing each target rank, so only the values in those
    buckets are shuffled and sorted.
    """
    value = F.col(value_col)
    magnitude = F.floor(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucket = F.when(value < 0, -magnitude).otherwise(magnitude).alias("bucket")
    bucketed_df = df.filter(value.isNotNull()).select(*keys, value_col, bucket)
    bucket_key = [*keys, "bucket"]

    group_window = Window.partitionBy(*keys)
    histogram = bucketed_df.groupBy(*bucket_key).count()
    histogram = histogram.withColumns(
        {
            "total": F.sum("count").over(group_window),
            "below": F.sum("count").over(group_window.orderBy("bucket"))
            - F.col("count"),
        }
    )
    ranks_in_bucket = {
        name: F.call_function("div", F.col("total") * percentile + 99, F.lit(100))
        - F.col("below")
        for name, percentile in percentiles.items()
    }
    has_target_rank = F.exists(
        F.array(*ranks_in_bucket.values()), lambda rank: rank.between(1, F.col("count"))
    )
    target_buckets = materialize(histogram.filter(has_target_rank).drop("count"))

    candidates = (
        bucketed_df.join(target_buckets, bucket_key)
        .groupBy(*target_buckets.columns, value_col)
        .count()
    )
    ranked_df = with_running_sums(
        materialize(candidates), bucket_key, [value_col], {"upto": F.col("count")}
    )
    return ranked_df.groupBy(*keys).agg(
        *(
            F.min(F.when(F.col("upto") >= rank, value)).alias(name)
            for name, rank in ranks_in_bucket.items()
        )
    )
