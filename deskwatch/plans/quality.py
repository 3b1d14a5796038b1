"""Data quality checks on the trades table."""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.operators import quality
from deskwatch.sources.inputs import read_table, read_trades


def valuation_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose stored value differs from price times quantity."""
    return quality.valuation_mismatches(read_trades(spark, data_dir))


VALUATION_MISMATCHES_SQL = """
SELECT trade_id, trader_id, symbol, trade_value,
       (price * quantity::DECIMAL(20))::DECIMAL(38,2) AS expected_value,
       trade_value - expected_value AS difference,
       (trade_value > 5000000) <> (expected_value > 5000000) AS verdict_changes
FROM trades WHERE trade_value <> expected_value
"""


def price_band_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced outside their symbol's price band, or in unlisted symbols."""
    instruments = read_table(spark, data_dir, "instruments")
    return quality.price_band_outliers(read_trades(spark, data_dir), instruments)


PRICE_BAND_OUTLIERS_SQL = """
SELECT trade_id, trader_id, t.symbol, price, price_low, price_high,
       CASE WHEN i.symbol IS NULL THEN 'unlisted' WHEN price < price_low THEN 'below'
            WHEN price > price_high THEN 'above' END AS finding
FROM trades AS t LEFT JOIN instruments AS i ON i.symbol = t.symbol
WHERE finding IS NOT NULL
"""


def double_booked_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trades booked under new IDs, each with its original trade ID."""
    return quality.find_double_bookings(read_trades(spark, data_dir))


DOUBLE_BOOKINGS_SQL = """
SELECT trade_id, first(trade_id) OVER same_terms AS original_trade_id, trader_id, symbol,
       trade_value, count(*) OVER same_terms AS group_size
FROM trades
WINDOW same_terms AS (
    PARTITION BY symbol, trader_id, trade_type, quantity, price, trade_value, trade_ts
    ORDER BY created_at NULLS LAST, trade_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY trade_id <> original_trade_id
"""


def booking_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile booking latency per trade date, to determine when a day is safe to process."""
    return quality.compute_booking_delays(read_trades(spark, data_dir))


BOOKING_DELAYS_SQL = """
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS median_delay_us,
       delays[(99 * len(delays) + 99) // 100] AS p99_delay_us, delays[-1] AS max_delay_us
FROM (
    SELECT trade_ts::DATE AS trade_date, count(*) AS trade_count,
           count(*) FILTER (created_at IS NULL) AS undated_trades,
           count(*) FILTER (created_at::DATE > trade_ts::DATE) AS late_trades,
           list_sort(list(epoch_us(created_at) - epoch_us(trade_ts))
                     FILTER (created_at IS NOT NULL)) AS delays
    FROM trades GROUP BY ALL)
"""
