"""Sketch-based approximate queries and ML model scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskwatch.jobs.extracts import write_trader_summaries
from deskwatch.models import anomalies, forecast, propensity, segments, triage
from deskwatch.operators import sketches
from deskwatch.sources.inputs import read_table, read_trades
from deskwatch.sources.scratch import create_scratch_folder

# Training cutoff: models train on earlier dates and score from this date onward.
FIRST_SCORED_DAY = date(2024, 6, 1)


def approx_limit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper quantiles of the three risk measures to calibrate limits to an alert rate."""
    return sketches.calibrate_limits(read_trades(spark, data_dir))


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade value quantiles per month and symbol."""
    return sketches.estimate_trade_value_quantiles(read_trades(spark, data_dir))


def approx_active_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily summaries, then estimate distinct traders per symbol, week and month."""
    scratch_dir = create_scratch_folder(spark, "summaries")
    summary_table = write_trader_summaries(read_trades(spark, data_dir), scratch_dir)
    return sketches.estimate_active_traders(summary_table.read())


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (trader, symbol) pairs, i.e. the heavy hitters."""
    return sketches.find_heavy_hitter_pairs(read_trades(spark, data_dir))


def breach_triage_model(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the probability that each recent breach is upheld, to prioritise reviews."""
    breach_log = read_table(spark, data_dir, "breach_log")
    reviews = read_table(spark, data_dir, "breach_reviews")
    return triage.score_breaches(
        breach_log, reviews, read_trades(spark, data_dir), first_day
    )


def breach_propensity_model(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict each trader's daily breach probability from data available at the start of day."""
    return propensity.score_trader_days(read_trades(spark, data_dir), first_day)


def trader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster traders into four segments by trading style."""
    return segments.segment_traders(read_trades(spark, data_dir))


TRADING_STYLES_SQL = """
SELECT trader_id, ln(sum(trades) / count(DISTINCT day)) AS pace, sum(logs) / sum(trades) AS ticket,
       coalesce(sum(abs(net)) / nullif(sum(units), 0), 0) AS one_sidedness
FROM (
    SELECT trader_id, symbol, trade_ts::DATE AS day, count(*) AS trades,
           sum(ln(1 + abs(trade_value))) AS logs, sum(abs(quantity::BIGINT)) AS units,
           sum(if(trade_type = 'BUY', 1, -1) * quantity::BIGINT) AS net
    FROM trades GROUP BY ALL)
GROUP BY trader_id
"""


def symbol_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Forecast each symbol's trade count one trading day ahead, alongside the actual count."""
    return forecast.forecast_volumes(read_trades(spark, data_dir), first_day)


def unusual_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect breach-free trader-days with anomalous trade size, frequency, symbols or hours."""
    traders = read_table(spark, data_dir, "traders")
    return anomalies.detect_anomalous_days(read_trades(spark, data_dir), traders)
