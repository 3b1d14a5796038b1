"""Morning watch list: each trader's probability of breaching a limit if they trade that day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskwatch.functions.amounts import coalesce_zero
from deskwatch.limits import DEFAULT_LIMITS, Limits
from deskwatch.models.linear import fit_logistic_regression
from deskwatch.operators.limit_setting import (
    UTILISATION_COLUMNS,
    compute_limit_utilisation,
)
from deskwatch.schemas import TRADER_DAY_KEY
from deskwatch.sources.scratch import materialize

_RECENT_DAYS = 5
_MAX_UTILIZATION = 3.0


def _breach_log_odds(window: WindowSpec) -> Column:
    breach_count = F.count_if("breached").over(window)
    return F.log(
        (breach_count + 0.5) / (F.count("*").over(window) - breach_count + 0.5)
    )


def _build_features() -> dict[str, Column]:
    """Build all-time and recent history features per trader. Window frames exclude the current day."""
    trader_window = Window.partitionBy("trader_id").orderBy("trade_date")
    windows = {
        "ever": trader_window.rowsBetween(Window.unboundedPreceding, -1),
        "recently": trader_window.rowsBetween(-_RECENT_DAYS, -1),
    }
    features = {"is_new": (F.row_number().over(trader_window) == 1).cast("double")}
    for suffix, window in windows.items():
        features[f"breached_{suffix}"] = _breach_log_odds(window)
        for utilisation_col in UTILISATION_COLUMNS.values():
            clipped = F.least(
                F.greatest(utilisation_col, F.lit(0.0)), F.lit(_MAX_UTILIZATION)
            )
            features[f"{utilisation_col}_{suffix}"] = coalesce_zero(
                F.avg(F.sqrt(clipped)).over(window)
            )
    return features


def score_trader_days(
    trades: DataFrame, first_scored_day: date, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Train on trader-days before ``first_scored_day`` and score those on or after it."""
    features = _build_features()
    daily_df = compute_limit_utilisation(trades, limits).withColumn(
        "breached", F.col("status") == "breach"
    )
    features_df = materialize(
        daily_df.withColumns(features).select(*TRADER_DAY_KEY, "breached", *features)
    )
    is_train = F.col("trade_date") < first_scored_day
    score = fit_logistic_regression(
        features_df.filter(is_train), list(map(F.col, features)), "breached"
    )
    return features_df.filter(~is_train).select(
        *TRADER_DAY_KEY, score.alias("score"), "breached"
    )
