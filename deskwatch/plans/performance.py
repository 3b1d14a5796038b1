"""Trading performance queries: desk and supervisor rollups, PnL over time, and valuation."""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.operators import management, valuation
from deskwatch.plans.sql_parts import DATED_TRADES_SQL
from deskwatch.sources.inputs import read_table, read_trades

_CLOSING_PRICES_SQL = """(
    SELECT trade_ts::DATE AS trade_date, symbol,
           last(price ORDER BY trade_ts, trade_id) AS close_price
    FROM trades WHERE price > 0 GROUP BY ALL)"""


def trader_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly trader scorecards: activity, PnL, logged breaches and rank within the desk."""
    breach_log = read_table(spark, data_dir, "breach_log")
    traders = read_table(spark, data_dir, "traders")
    return management.build_scorecards(
        read_trades(spark, data_dir), breach_log, traders
    )


TRADER_SCORECARD_SQL = f"""
WITH days AS (
    SELECT trade_date, trader_id, count(*) AS trades, sum(abs(trade_value)) AS traded,
           sum(cash) AS pnl
    FROM {DATED_TRADES_SQL} GROUP BY ALL),
months AS (
    SELECT date_trunc('month', trade_date)::DATE AS month, trader_id, desk, count(*) AS active_days,
           sum(trades)::BIGINT AS trade_count, sum(traded) AS turnover, sum(pnl) AS net_pnl,
           count(*) FILTER (pnl > 0) AS winning_days
    FROM days LEFT JOIN traders USING (trader_id) GROUP BY ALL),
logged AS (
    SELECT date_trunc('month', trade_ts)::DATE AS month, l.trader_id,
           count(DISTINCT [trade_id, breach_type]) AS findings
    FROM breach_log AS l JOIN trades USING (trade_id) GROUP BY ALL)
SELECT months.*, coalesce(findings, 0) AS breaches,
       (rank() OVER (PARTITION BY month, desk ORDER BY net_pnl DESC))::INT AS desk_rank
FROM months LEFT JOIN logged USING (month, trader_id)
"""


def pnl_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate PnL by month, desk and sector, with subtotals and a grand total."""
    traders = read_table(spark, data_dir, "traders")
    instruments = read_table(spark, data_dir, "instruments")
    return management.pnl_rollup(read_trades(spark, data_dir), traders, instruments)


PNL_ROLLUP_SQL = f"""
SELECT CASE grouping(month, desk, sector) WHEN 0 THEN 'sector' WHEN 1 THEN 'desk'
            WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, desk, sector,
       sum(if(trade_type = 'BUY', trade_value, 0)) AS total_bought,
       sum(if(trade_type = 'SELL', trade_value, 0)) AS total_sold,
       sum(cash) AS net_pnl, count(*) AS trade_count, count(DISTINCT trader_id) AS trader_count
FROM (
    SELECT t.*, date_trunc('month', trade_date)::DATE AS month,
           coalesce(desk, 'unknown') AS desk, coalesce(sector, 'unknown') AS sector
    FROM {DATED_TRADES_SQL} AS t
    LEFT JOIN traders USING (trader_id) LEFT JOIN instruments USING (symbol))
GROUP BY ROLLUP (month, desk, sector) HAVING trade_count > 0
"""


def pnl_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's daily cumulative PnL and drawdown from its running peak."""
    return management.compute_drawdowns(read_trades(spark, data_dir))


PNL_DRAWDOWN_SQL = f"""
SELECT *, greatest(0, max(cumulative_pnl) OVER (PARTITION BY trader_id ORDER BY trade_date))
              AS peak_pnl,
       peak_pnl - cumulative_pnl AS drawdown
FROM (
    SELECT trader_id, trade_date, sum(cash) AS day_pnl,
           sum(sum(cash)) OVER (PARTITION BY trader_id ORDER BY trade_date) AS cumulative_pnl
    FROM {DATED_TRADES_SQL} GROUP BY trader_id, trade_date)
"""


def supervisor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trade counts, PnL and logged breaches through all levels of the reporting hierarchy."""
    breach_log = read_table(spark, data_dir, "breach_log")
    traders = read_table(spark, data_dir, "traders")
    return management.compute_team_totals(
        traders, read_trades(spark, data_dir), breach_log
    )


SUPERVISOR_ROLLUP_SQL = f"""
WITH RECURSIVE teams (head, trader_id) AS (
    SELECT trader_id, trader_id FROM traders
    UNION
    SELECT head, below.trader_id
    FROM teams JOIN traders AS below ON supervisor_id = teams.trader_id)
SELECT head AS trader_id, count(*) AS team_size, coalesce(sum(trades), 0)::BIGINT AS trade_count,
       coalesce(sum(pnl), 0) AS net_pnl, coalesce(sum(entries), 0)::BIGINT AS breach_count
FROM teams
LEFT JOIN (SELECT trader_id, count(*) AS trades, sum(cash) AS pnl FROM {DATED_TRADES_SQL} GROUP BY ALL)
    USING (trader_id)
LEFT JOIN (SELECT trader_id, count(*) AS entries FROM breach_log GROUP BY ALL) USING (trader_id)
GROUP BY head
"""


def mark_to_market_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily PnL with open positions marked to the closing price."""
    return valuation.mark_to_market(read_trades(spark, data_dir))


MARK_TO_MARKET_SQL = f"""
SELECT *, (net_pnl + net_position::DECIMAL(24) * close_price)::DECIMAL(38,2) AS marked_pnl
FROM (
    SELECT trade_date, trader_id, symbol, sum(cash)::DECIMAL(16,2) AS net_pnl,
           sum(signed_quantity)::BIGINT AS net_position
    FROM {DATED_TRADES_SQL} GROUP BY ALL)
LEFT JOIN {_CLOSING_PRICES_SQL} USING (trade_date, symbol)
"""


def pnl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each trader's daily mark-to-market PnL into overnight carry and new trading."""
    return valuation.attribute_pnl(read_trades(spark, data_dir))


PNL_ATTRIBUTION_SQL = f"""
WITH marks AS (
    SELECT d.*, coalesce(close_price, 0) AS close_price
    FROM (SELECT DISTINCT trade_ts::DATE AS trade_date, symbol FROM trades) AS d
    ASOF LEFT JOIN {_CLOSING_PRICES_SQL} AS c ON c.symbol = d.symbol AND c.trade_date <= d.trade_date),
closes AS (
    SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS move
    FROM marks),
holdings AS (
    SELECT c.trade_date, trader_id, c.symbol, move,
           sum(signed_quantity) FILTER (t.trade_date < c.trade_date) AS overnight,
           sum(signed_quantity * (close_price - price)) FILTER (t.trade_date = c.trade_date) AS gain
    FROM closes AS c
    JOIN {DATED_TRADES_SQL} AS t ON t.symbol = c.symbol AND t.trade_date <= c.trade_date
    GROUP BY ALL HAVING overnight <> 0 OR gain IS NOT NULL)
SELECT trade_date, trader_id, coalesce(sum(overnight::BIGINT * move), 0) AS carry_pnl,
       coalesce(sum(gain), 0) AS trading_pnl, carry_pnl + trading_pnl AS total_pnl
FROM holdings GROUP BY trade_date, trader_id
"""


def fifo_realised_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised PnL per day, trader and symbol using FIFO lot matching."""
    return valuation.compute_fifo_realised_pnl(read_trades(spark, data_dir))


FIFO_REALISED_SQL = """
WITH lots AS (
    SELECT *, sum(quantity) OVER (
        PARTITION BY trader_id, symbol, trade_type ORDER BY trade_ts, trade_id) AS upto
    FROM trades WHERE quantity > 0),
overlapping AS (
    SELECT greatest(b.trade_ts, s.trade_ts)::DATE AS trade_date, trader_id, symbol,
           (least(b.upto, s.upto) - greatest(b.upto - b.quantity, s.upto - s.quantity))::BIGINT
               AS units,
           s.price - b.price AS gain
    FROM lots AS b JOIN lots AS s USING (trader_id, symbol)
    WHERE b.trade_type = 'BUY' AND s.trade_type = 'SELL')
SELECT trade_date, trader_id, symbol, sum(units)::BIGINT AS matched_quantity,
       sum(units * gain) AS realised_pnl
FROM overlapping WHERE units > 0 GROUP BY ALL
"""


def average_cost_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised PnL and the open position's cost basis using moving average cost."""
    return valuation.compute_average_cost(read_trades(spark, data_dir))


def vwap_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trader's average execution price with the symbol's daily VWAP."""
    return valuation.vwap_slippage(read_trades(spark, data_dir))


VWAP_SLIPPAGE_SQL = """
SELECT trade_date, trader_id, symbol, trade_type, units::BIGINT AS total_quantity,
       notional / units AS average_price,
       sum(notional) OVER market / sum(units) OVER market AS market_vwap,
       average_price / market_vwap AS price_ratio
FROM (
    SELECT trade_ts::DATE AS trade_date, trader_id, symbol, trade_type, sum(quantity) AS units,
           sum(price::DOUBLE * quantity) AS notional
    FROM trades WHERE price > 0 AND quantity > 0 GROUP BY ALL)
WINDOW market AS (PARTITION BY trade_date, symbol)
"""


def historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value at risk of each trader's final holdings from all historical daily returns."""
    return valuation.compute_historical_var(read_trades(spark, data_dir))


HISTORICAL_VAR_SQL = f"""
WITH moves AS (
    SELECT trade_date, symbol,
           close_price::DOUBLE / lag(close_price::DOUBLE) OVER by_day - 1 AS change,
           arg_max(close_price::DOUBLE, trade_date) OVER (PARTITION BY symbol) AS final_close
    FROM {_CLOSING_PRICES_SQL} WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)),
scenarios AS (
    SELECT *, unnest((SELECT list(DISTINCT trade_ts::DATE) FROM trades)) AS trade_date
    FROM (SELECT trader_id, symbol, sum(signed_quantity) AS holding
          FROM {DATED_TRADES_SQL} GROUP BY ALL)),
losses AS (
    SELECT trader_id, trade_date, -sum(coalesce(holding * final_close * change, 0)) AS loss
    FROM scenarios LEFT JOIN moves USING (trade_date, symbol) GROUP BY ALL)
SELECT trader_id, sorted[(95 * len(sorted) + 99) // 100] AS var_95, sorted[-1] AS worst_loss
FROM (
    SELECT trader_id,
           list(loss ORDER BY loss) FILTER (trade_date > (SELECT min(trade_ts)::DATE FROM trades))
               AS sorted
    FROM losses GROUP BY trader_id)
"""
