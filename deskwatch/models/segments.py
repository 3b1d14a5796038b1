"""Cluster traders by trading style, so that limits can be set per segment instead of per trader."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import coalesce_zero, signed_quantity
from deskwatch.schemas import POSITION_KEY
from deskwatch.session import shuffle_partitions
from deskwatch.sources.scratch import materialize

DEFAULT_NUM_SEGMENTS = 4
STYLE_FEATURES = ["pace", "ticket", "one_sidedness"]

# Floating-point summation order varies between runs. Rounding keeps that noise out of the clustering.
_STYLE_DECIMALS = 8


def trading_style_features(trades: DataFrame) -> DataFrame:
    """Compute three trading style features per trader.

    ``pace`` is the log of trades per active day, ``ticket`` the mean log of trade value, and
    ``one_sidedness`` the share of traded units still open at end of day.
    """
    positions = trades.groupBy(*POSITION_KEY).agg(
        F.count("*").alias("trades"),
        F.sum(F.log1p(F.abs("trade_value"))).alias("log_values"),
        F.abs(F.sum(signed_quantity())).alias("open_units"),
        F.sum(F.abs(signed_quantity())).alias("units"),
    )
    return positions.groupBy("trader_id").agg(
        F.log(F.sum("trades") / F.count_distinct("trade_date")).alias("pace"),
        (F.sum("log_values") / F.sum("trades")).alias("ticket"),
        coalesce_zero(F.try_divide(F.sum("open_units"), F.sum("units"))).alias(
            "one_sidedness"
        ),
    )


def segment_traders(
    trades: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each trader's style features and ``segment``, using k-means on standardised features."""
    # Seeded k-means initialisation depends on row order, so make that order deterministic.
    num_partitions = shuffle_partitions(trades.sparkSession)
    features_df = materialize(trading_style_features(trades))
    sorted_df = features_df.repartition(
        num_partitions, "trader_id"
    ).sortWithinPartitions("trader_id")

    features = [F.round(name, _STYLE_DECIMALS) for name in STYLE_FEATURES]
    stddevs = features_df.agg(
        *(F.round(F.stddev_pop(x), _STYLE_DECIMALS) for x in features)
    ).first()
    # Distances do not depend on the means, so the features need scaling but not centring.
    scaled_features = [
        feature / stddev for feature, stddev in zip(features, stddevs) if stddev
    ]
    if not scaled_features:
        return features_df.withColumn("segment", F.lit(0))
    assembled_df = sorted_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    )
    return kmeans.fit(assembled_df).transform(assembled_df).drop("features")
