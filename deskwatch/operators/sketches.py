"""Approximate aggregates using mergeable sketches, whose size does not grow with trade count."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.clock import month_of
from deskwatch.operators.rules import compute_measures
from deskwatch.schemas import HOLDING_KEY

CALIBRATION_PER_MILLES = (500, 900, 990, 999)
HEAVY_HITTER_SHARE = Decimal("0.002")

# A quantile's relative rank error is at most 1 / accuracy.
_CALIBRATION_ACCURACY = 5_000
_TRADE_VALUE_ACCURACY = 500
_TRADE_VALUE_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# 2**13 registers: at most 8 KiB per sketch, for a standard error of about 1%.
_HLL_LG_CONFIG_K = 13


def calibrate_limits(
    trades: DataFrame, per_milles: Sequence[int] = CALIBRATION_PER_MILLES
) -> DataFrame:
    """Suggest limits for each rule at the given approximate per-mille quantiles of its measures."""
    quantiles = [per_mille / 1000 for per_mille in per_milles]
    estimates = F.percentile_approx("breach_value", quantiles, _CALIBRATION_ACCURACY)
    rule_stats = (
        compute_measures(trades)
        .groupBy("breach_type")
        .agg(F.count("*").alias("measure_count"), estimates.alias("limits"))
    )
    by_per_mille = F.explode(F.map_from_arrays(F.lit(list(per_milles)), "limits"))
    exploded = rule_stats.select(
        "*", by_per_mille.alias("per_mille", "suggested_limit")
    )
    return exploded.select(
        "breach_type", "per_mille", "measure_count", "suggested_limit"
    )


def estimate_trade_value_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 trade value per month and symbol."""
    quantiles = list(_TRADE_VALUE_QUANTILES.values())
    estimates = F.percentile_approx("trade_value", quantiles, _TRADE_VALUE_ACCURACY)
    return trades.groupBy(month_of("trade_date").alias("month"), "symbol").agg(
        F.count("*").alias("trade_count"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(_TRADE_VALUE_QUANTILES)
        ),
    )


def build_daily_trader_sketches(trades: DataFrame) -> DataFrame:
    """Count trades and build a HyperLogLog sketch of trader ids per day and symbol."""
    # Hash the ids first, because the sketch ignores empty strings.
    trader_sketch = F.hll_sketch_agg(F.xxhash64("trader_id"), _HLL_LG_CONFIG_K)
    return trades.groupBy("trade_date", "symbol").agg(
        F.count("*").alias("trade_count"), trader_sketch.alias("traders")
    )


def estimate_active_traders(daily_sketches: DataFrame) -> DataFrame:
    """Roll daily sketches up to weekly and monthly trade and distinct trader counts per symbol."""
    period_starts = F.create_map(
        F.lit("week"),
        F.trunc("trade_date", "week"),
        F.lit("month"),
        month_of("trade_date"),
    )
    return (
        daily_sketches.select(
            "*", F.explode(period_starts).alias("period", "period_start")
        )
        .groupBy("period", "period_start", "symbol")
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.hll_sketch_estimate(F.hll_union_agg("traders")).alias("active_traders"),
        )
    )


def find_heavy_hitter_pairs(
    trades: DataFrame, min_share: Decimal = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the (trader, symbol) pairs that account for at least ``min_share`` of all trades.

    A frequent-items sketch yields at most 2 / min_share candidates, with no false negatives. A
    second pass counts them and puts all other pairs in one group, so very little data is shuffled.
    """
    pairs = trades.select(F.struct(*HOLDING_KEY).alias("pair"))
    frequent_items = pairs.freqItems(["pair"], support=float(min_share) / 2)
    candidates = frequent_items.select(F.explode("pair_freqItems").alias("candidate"))
    counts = (
        pairs.join(F.broadcast(candidates), F.col("pair") == F.col("candidate"), "left")
        .groupBy("candidate")
        .agg(F.count("*").alias("estimated_trades"))
    )
    with_total = counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("counts"),
        F.sum("estimated_trades").alias("total_trades"),
    ).select(F.inline("counts"), "total_trades")
    is_heavy_hitter = F.col("estimated_trades") >= F.col("total_trades") * min_share
    heavy_hitters = with_total.filter(F.col("candidate").isNotNull() & is_heavy_hitter)
    return heavy_hitters.select("candidate.*", "estimated_trades", "total_trades")
