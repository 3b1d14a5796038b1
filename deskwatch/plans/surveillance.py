"""Trade surveillance queries for patterns that the three risk limits do not detect."""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.operators import rings, sampling, surveillance
from deskwatch.plans.sql_parts import DATED_TRADES_SQL
from deskwatch.sources.inputs import read_table, read_trades


def split_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find split orders: trades each within the exposure cap whose ten-minute total exceeds it."""
    return surveillance.find_split_orders(read_trades(spark, data_dir))


SPLIT_ORDERS_SQL = f"""
SELECT * FROM (
    SELECT trade_date, trader_id, symbol, trade_type, trade_ts AS peak_ts,
           sum(trade_value) OVER recent AS peak_value, count(*) OVER recent AS pieces
    FROM {DATED_TRADES_SQL} WHERE trade_value > 0 AND trade_value <= 5000000
    WINDOW recent AS (
        PARTITION BY trade_date, trader_id, symbol, trade_type ORDER BY epoch_us(trade_ts)
        RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW))
WHERE peak_value > 5000000
QUALIFY row_number() OVER (
    PARTITION BY trade_date, trader_id, symbol, trade_type ORDER BY peak_value DESC, peak_ts) = 1
"""


def trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each trader's trades into bursts separated by gaps of over five minutes."""
    return surveillance.trading_bursts(read_trades(spark, data_dir))


TRADING_BURSTS_SQL = """
WITH gaps AS (
    SELECT *, epoch_us(trade_ts) - lag(epoch_us(trade_ts)) OVER (
        PARTITION BY trader_id ORDER BY trade_ts) AS gap
    FROM trades),
bursts AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (
        PARTITION BY trader_id ORDER BY trade_ts) AS burst
    FROM gaps)
SELECT trader_id, min(trade_ts) AS start_ts, max(trade_ts) AS end_ts, count(*) AS trade_count,
       count(DISTINCT symbol) AS symbols, sum(abs(trade_value)) AS turnover
FROM bursts GROUP BY trader_id, burst
"""


def wash_trade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades reversed by the same trader within a minute, adding volume but no position."""
    return surveillance.find_wash_trades(read_trades(spark, data_dir))


WASH_TRADES_SQL = """
SELECT t.trade_id, c.trade_id AS counterpart_id, trader_id, symbol, quantity,
       epoch_us(t.trade_ts) - epoch_us(c.trade_ts) AS gap_us,
       (if(t.trade_type = 'SELL', 1, -1) * (t.price - c.price))::DECIMAL(16,2) AS price_gain
FROM trades AS t JOIN trades AS c USING (trader_id, symbol, quantity)
WHERE quantity > 0 AND [t.trade_type, c.trade_type] IN (['BUY', 'SELL'], ['SELL', 'BUY'])
  AND (c.trade_ts, c.trade_id) < (t.trade_ts, t.trade_id) AND gap_us <= 60000000
QUALIFY row_number() OVER (PARTITION BY t.trade_id ORDER BY c.trade_ts DESC, c.trade_id DESC) = 1
"""


def closing_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect marking the close: off-market closing trades that favour the trader's position."""
    return surveillance.find_marked_closes(read_trades(spark, data_dir))


MARKED_CLOSES_SQL = f"""
WITH fills AS (
    FROM {DATED_TRADES_SQL} WHERE price > 0 AND quantity > 0 AND trade_type IN ('BUY', 'SELL')),
closes AS (
    FROM fills QUALIFY row_number() OVER (
        PARTITION BY trade_date, symbol ORDER BY trade_ts DESC, trade_id DESC) = 1),
sides AS (
    SELECT trade_date, symbol, c.trader_id, c.trade_id,
           (sum(f.signed_quantity) FILTER (f.trader_id = c.trader_id))::BIGINT AS net_position,
           c.price AS close_price, sum(f.quantity) FILTER (f.trader_id <> c.trader_id) AS units,
           sum(f.price * f.quantity::BIGINT) FILTER (f.trader_id <> c.trader_id) AS paid
    FROM closes AS c JOIN fills AS f USING (trade_date, symbol) GROUP BY ALL)
SELECT * EXCLUDE (units, paid), paid::DOUBLE / units AS others_price
FROM sides
WHERE net_position > 0 AND close_price * units::BIGINT * 100 >= paid * 102
   OR net_position < 0 AND close_price * units::BIGINT * 100 <= paid * 98
"""


def off_hours_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trading outside market hours per trader and day."""
    return surveillance.off_hours_activity(read_trades(spark, data_dir))


OFF_HOURS_ACTIVITY_SQL = """
SELECT trade_ts::DATE AS trade_date, trader_id,
       count(*) FILTER (trade_ts::TIME < '09:15:00') AS before_open,
       count(*) FILTER (trade_ts::TIME > '15:30:00') AS after_close,
       sum(abs(trade_value)) FILTER (trade_ts::TIME NOT BETWEEN '09:15:00' AND '15:30:00')
           AS off_hours_value,
       count(*) AS trade_count
FROM trades GROUP BY ALL HAVING off_hours_value IS NOT NULL
"""


def crossing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of traders who repeatedly take opposite sides of matching trades."""
    return rings.find_crossing_rings(read_trades(spark, data_dir))


CROSSING_RINGS_SQL = """
WITH RECURSIVE links AS (
    SELECT a.trader_id, b.trader_id AS partner
    FROM trades AS a JOIN trades AS b USING (symbol, trade_ts, price, quantity)
    WHERE quantity > 0 AND a.trader_id <> b.trader_id
      AND [a.trade_type, b.trade_type] IN (['BUY', 'SELL'], ['SELL', 'BUY'])
    GROUP BY ALL HAVING count(DISTINCT trade_ts) >= 3),
reach (trader_id, reached) AS (
    SELECT DISTINCT trader_id, trader_id FROM links
    UNION
    SELECT reach.trader_id, partner FROM reach JOIN links ON links.trader_id = reached)
SELECT *
FROM (SELECT trader_id, min(reached) AS ring_id, count(*) AS ring_size FROM reach GROUP BY ALL)
JOIN (SELECT trader_id, count(*) AS partners FROM links GROUP BY ALL) USING (trader_id)
"""


def adaptive_turnover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a trader's turnover spikes above their own moving baseline."""
    return surveillance.compute_turnover_alerts(read_trades(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible stratified sample of five unflagged trades per day and desk."""
    breach_log = read_table(spark, data_dir, "breach_log")
    traders = read_table(spark, data_dir, "traders")
    return sampling.audit_sample(
        read_trades(spark, data_dir), traders, breach_log, seed=seed
    )
