"""Forecast the trade count per symbol for the next trading day.

A symbol's daily trade count is modelled as the firm-wide total times the symbol's share. The total
has day-of-week seasonality. The share is computed over several trailing windows, and a linear
regression learns the weights used to blend them.
"""

from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import coalesce_zero
from deskwatch.models.linear import fit_blend
from deskwatch.operators.calendar import date_array_literal
from deskwatch.sources.scratch import materialize

_SHARE_SPANS = (3, 10, 60)
_TOTAL_SPAN = 60
# Prior weight, in days, used to shrink each weekday's median towards the overall median.
_WEEKDAY_PRIOR_DAYS = 2


def forecast_total_trades(day: date, daily_totals: Mapping[date, int]) -> float:
    """Forecast the firm-wide trade count for ``day`` from prior days, using holiday-robust medians."""
    prior_days = sorted(d for d in daily_totals if d < day)[-_TOTAL_SPAN:]
    if not prior_days:
        return 0.0
    overall_median = median(daily_totals[d] for d in prior_days)
    weekday_totals = [
        daily_totals[d] for d in prior_days if d.weekday() == day.weekday()
    ]
    if not weekday_totals:
        return float(overall_median)
    weight = len(weekday_totals) / (len(weekday_totals) + _WEEKDAY_PRIOR_DAYS)
    return weight * median(weekday_totals) + (1 - weight) * overall_median


def forecast_volumes(trades: DataFrame, first_forecast_day: date) -> DataFrame:
    """Forecast daily trade counts per symbol from ``first_forecast_day`` onwards.

    The model is trained on earlier days and only covers symbols seen in that period.
    """
    counts = materialize(trades.groupBy("trade_date", "symbol").count())
    daily_totals = dict(sorted(counts.groupBy("trade_date").sum("count").collect()))
    expected_totals = [forecast_total_trades(day, daily_totals) for day in daily_totals]
    calendar = F.arrays_zip(
        date_array_literal(list(daily_totals)).alias("trade_date"),
        F.lit(list(daily_totals.values())).cast("array<bigint>").alias("total"),
        F.lit(expected_totals).cast("array<double>").alias("expected"),
    )
    is_train = F.col("trade_date") < first_forecast_day
    symbol_days = (
        counts.filter(is_train)
        .select("symbol")
        .distinct()
        .select("symbol", F.inline(calendar))
        .join(counts, ["trade_date", "symbol"], "left")
        .withColumn("actual_trades", coalesce_zero("count"))
    )

    estimates = {}
    for lookback in _SHARE_SPANS:
        window = (
            Window.partitionBy("symbol")
            .orderBy("trade_date")
            .rowsBetween(-lookback, -1)
        )
        share = F.try_divide(
            F.sum("actual_trades").over(window), F.sum("total").over(window)
        )
        estimates[f"by_last_{lookback}"] = coalesce_zero(share * F.col("expected"))
    features_df = materialize(symbol_days.withColumns(estimates))

    train_df = features_df.filter(is_train & (F.col("expected") > 0))
    blend = fit_blend(train_df, list(map(F.col, estimates)), "actual_trades")
    forecast = F.greatest(blend, F.lit(0.0)).alias("forecast_trades")
    return features_df.filter(~is_train).select(
        "trade_date", "symbol", forecast, "actual_trades"
    )
