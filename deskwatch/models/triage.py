"""Prioritise the review queue by the probability that each logged breach is upheld."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_buy, coalesce_zero
from deskwatch.functions.clock import (
    HOUR,
    SESSION_CLOSE,
    SESSION_OPEN,
    day_of,
    time_of_day,
)
from deskwatch.limits import RULES
from deskwatch.models.linear import fit_logistic_regression
from deskwatch.operators.joins import left_join_on_nullable
from deskwatch.operators.reviews import get_latest_verdicts
from deskwatch.sources.scratch import materialize

_MAX_LOG_EXCESS = 3.0
_SESSION_EDGE = 3 * HOUR // 2


def _build_features() -> list[Column]:
    """Build features from the limit excess, breach type, and trade side, size and time of day."""
    excess_ratio = F.try_divide(
        F.col("breach_value").cast("double"), F.col("threshold").cast("double")
    )
    breach_type = F.lower(F.trim("breach_type"))
    trade_time = time_of_day("trade_ts")
    features = [
        F.least(F.log(F.greatest(excess_ratio, F.lit(1.0))), F.lit(_MAX_LOG_EXCESS)),
        excess_ratio.isNull(),
        F.col("threshold") == 0,
        *(breach_type == rule for rule in RULES),
        F.col("trade_ts").isNull(),
        ~is_buy(),
        F.log10(F.abs("trade_value") + 1) - 6,
        trade_time < SESSION_OPEN + _SESSION_EDGE,
        trade_time >= SESSION_CLOSE - _SESSION_EDGE,
    ]
    return [coalesce_zero(feature.cast("double")) for feature in features]


def score_breaches(
    breach_log: DataFrame, reviews: DataFrame, trades: DataFrame, first_scored_day: date
) -> DataFrame:
    """Train on log entries flagged before ``first_scored_day`` and score those flagged on or after it.

    The verdicts of scored entries are returned as ``label`` but never affect a score.
    """
    trade_details = trades.select("trade_id", "trade_type", "trade_value", "trade_ts")
    labels = get_latest_verdicts(reviews).select(
        "breach_id", F.col("upheld").alias("label")
    )
    entries = left_join_on_nullable(
        breach_log.dropna(subset="flagged_at"), trade_details, "trade_id"
    )
    entries = materialize(entries.join(labels, "breach_id", "left"))
    is_train = day_of("flagged_at") < first_scored_day
    score = fit_logistic_regression(
        entries.filter(is_train).dropna(subset="label"), _build_features(), "label"
    )
    return entries.filter(~is_train).select("breach_id", score.alias("score"), "label")
