"""Detect days on which a trader deviated from their baseline without breaching a limit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.clock import HOUR, time_of_day
from deskwatch.limits import DEFAULT_LIMITS, Limits
from deskwatch.operators.desks import with_desk_or_unknown
from deskwatch.operators.joins import with_group_aggregates
from deskwatch.operators.ordered import with_row_number
from deskwatch.operators.rules import find_breaches
from deskwatch.schemas import HOLDING_KEY, POSITION_KEY, TRADER_DAY_KEY
from deskwatch.sources.scratch import materialize

MIN_SCORE = 3.5

# Lower bound on each feature's standard deviation; smaller variation is treated as noise.
_MIN_STDDEV_BY_FEATURE = {"size": 0.1, "pace": 0.1, "symbols": 0.05, "hours": 0.25}
# Weight of the desk prior in a trader's baseline, measured in days of the trader's own history.
_DESK_PRIOR_DAYS = 3


def daily_behavior_features(trades: DataFrame) -> DataFrame:
    """Compute four behavioral features per trader and day.

    ``size`` is the mean log trade value, ``pace`` the log of the trade count and ``hours`` the mean
    trade time of day. ``symbols`` is the mean symbol novelty: 1 for a symbol the trader traded on
    no other day, and near 0 for one they trade regularly.
    """
    positions = trades.groupBy(*POSITION_KEY).agg(
        F.count("*").alias("trades"),
        F.sum(F.log1p(F.abs("trade_value"))).alias("size"),
        F.sum(time_of_day("trade_ts") / HOUR).alias("hours"),
    )
    days_traded = F.count("*").over(Window.partitionBy(*HOLDING_KEY))
    means = (
        (F.sum(name) / F.sum("trades")).alias(name)
        for name in ("size", "symbols", "hours")
    )
    return (
        positions.withColumn("symbols", F.col("trades") / days_traded)
        .groupBy(*TRADER_DAY_KEY)
        .agg(
            F.sum("trades").alias("trade_count"),
            F.log(F.sum("trades")).alias("pace"),
            *means,
        )
    )


def _z_score(feature: str, min_stddev: float) -> Column:
    """Compute a day's z-score against the trader's leave-one-out baseline."""
    value = F.col(feature)
    trader_window = Window.partitionBy("trader_id")
    total_weight = F.count("*").over(trader_window) - 1 + _DESK_PRIOR_DAYS

    def smoothed_mean(expr: Column, prior_col: str) -> Column:
        return (
            F.sum(expr).over(trader_window) - expr + _DESK_PRIOR_DAYS * F.col(prior_col)
        ) / total_weight

    mean = smoothed_mean(value, f"{feature}_mean")
    variance = smoothed_mean(value * value, f"{feature}_square") - mean * mean
    return F.round(
        (value - mean) / F.sqrt(F.greatest(variance, F.lit(min_stddev**2))), 4
    )


def detect_anomalous_days(
    trades: DataFrame,
    traders: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return trader-days with no breach and a ``score`` of at least ``min_score``, ranked per desk.

    Each ``<feature>_z`` is the day's z-score against the trader's baseline. ``score`` is the L2 norm
    of the z-scores, and ``main_reason`` names the feature with the largest absolute z-score. For
    traders with little history, the baseline is dominated by the desk prior.
    """
    daily_features = materialize(
        with_desk_or_unknown(daily_behavior_features(trades), traders)
    )
    desk_priors = (
        *(
            F.avg(feature).alias(f"{feature}_mean")
            for feature in _MIN_STDDEV_BY_FEATURE
        ),
        *(
            F.avg(F.pow(feature, 2)).alias(f"{feature}_square")
            for feature in _MIN_STDDEV_BY_FEATURE
        ),
    )
    z_scores = {
        f"{feature}_z": _z_score(feature, min_stddev)
        for feature, min_stddev in _MIN_STDDEV_BY_FEATURE.items()
    }
    abs_z_scores = (
        F.struct(F.abs(f"{feature}_z"), F.lit(feature).alias("habit"))
        for feature in _MIN_STDDEV_BY_FEATURE
    )
    scored = (
        with_group_aggregates(daily_features, ["desk"], *desk_priors)
        .withColumns(z_scores)
        .withColumn(
            "score", F.round(F.sqrt(sum(F.pow(name, 2) for name in z_scores)), 4)
        )
        .withColumn("main_reason", F.greatest(*abs_z_scores)["habit"])
        .select(
            *TRADER_DAY_KEY, "desk", "trade_count", *z_scores, "score", "main_reason"
        )
    )
    anomalies = scored.filter(F.col("score") >= min_score).join(
        find_breaches(trades, limits).select(*TRADER_DAY_KEY).distinct(),
        TRADER_DAY_KEY,
        "left_anti",
    )
    with_sort_key = materialize(anomalies).withColumn("usualness", -F.col("score"))
    ranked = with_row_number(
        with_sort_key, ["desk"], ["usualness", *TRADER_DAY_KEY], "desk_rank"
    )
    return ranked.drop("usualness")
