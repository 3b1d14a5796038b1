"""Stratified random sampling of trades for manual audit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.operators.desks import with_desk_or_unknown
from deskwatch.schemas import TRADER_DAY_KEY

SAMPLES_PER_STRATUM = 5

_STRATUM_KEY = ["trade_date", "desk"]


def audit_sample(
    trades: DataFrame,
    traders: DataFrame,
    breach_log: DataFrame,
    sample_size: int = SAMPLES_PER_STRATUM,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` trades per day and desk, excluding those in the breach log.

    Trades are ranked by a seeded hash of their id, so the sample does not depend on row order.
    Spark keeps only ``sample_size`` rows per stratum and task before the shuffle, so a large
    stratum does not cause skew.
    """
    flagged = breach_log.select("trade_id").distinct()
    unflagged = trades.select("trade_id", *TRADER_DAY_KEY).join(
        flagged, "trade_id", "left_anti"
    )

    def sample_by(df: DataFrame, keys: list[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(
            F.xxhash64(F.lit(seed), "trade_id"), "trade_id"
        )
        return df.withColumn("pick", F.row_number().over(window)).filter(
            F.col("pick") <= sample_size
        )

    # A desk's sample is a subset of its traders' samples, so only those rows need the desk lookup.
    sampled = sample_by(
        with_desk_or_unknown(sample_by(unflagged, TRADER_DAY_KEY), traders),
        _STRATUM_KEY,
    )
    stratum_sizes = (
        with_desk_or_unknown(unflagged.groupBy(*TRADER_DAY_KEY).count(), traders)
        .groupBy(*_STRATUM_KEY)
        .agg(F.sum("count").alias("stratum_size"))
    )
    return sampled.join(stratum_sizes, _STRATUM_KEY).select(
        *_STRATUM_KEY, "pick", "trade_id", "stratum_size"
    )
