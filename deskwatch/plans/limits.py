"""Risk limit queries: history, utilisation and what-if analysis."""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.limits import DEFAULT_LIMITS
from deskwatch.operators import limit_setting, positions
from deskwatch.plans.sql_parts import DATED_TRADES_SQL, measures_sql
from deskwatch.sources.inputs import read_table, read_trades

_DEFAULT_LIMITS_SQL = """(
    VALUES ('position_limit', 5000), ('exposure_cap', 5000000), ('trade_frequency', 10)
) AS defaults (breach_type, default_limit)"""


def limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each trader's limits (SCD Type 2)."""
    return limit_setting.build_limit_periods(read_table(spark, data_dir, "risk_limits"))


LIMIT_HISTORY_SQL = f"""
WITH daily AS (
    SELECT trader_id, breach_type, valid_from, coalesce(threshold, default_limit) AS threshold
    FROM risk_limits JOIN {_DEFAULT_LIMITS_SQL} USING (breach_type)
    QUALIFY limit_id = max(limit_id) OVER (PARTITION BY trader_id, breach_type, valid_from)),
starts AS (
    FROM daily
    QUALIFY threshold IS DISTINCT FROM
        lag(threshold) OVER (PARTITION BY trader_id, breach_type ORDER BY valid_from))
SELECT trader_id, breach_type, valid_from,
       lead(valid_from) OVER (PARTITION BY trader_id, breach_type ORDER BY valid_from) AS valid_to,
       threshold
FROM starts
"""


def limit_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breaches, traders and days that tighter or looser limits would have flagged."""
    return limit_setting.simulate_limit_scenarios(read_trades(spark, data_dir))


LIMIT_WHAT_IF_SQL = f"""
WITH scenarios AS (
    SELECT *, (default_limit * 0.01 * limit_percent)::DECIMAL(16,2) AS threshold
    FROM (SELECT *, unnest([50, 80, 100, 125, 200]) AS limit_percent FROM {_DEFAULT_LIMITS_SQL}))
SELECT s.breach_type, limit_percent, s.threshold, count(trade_id) AS breaches,
       count(DISTINCT trader_id) AS trader_count, count(DISTINCT trade_date) AS day_count
FROM scenarios AS s
LEFT JOIN {measures_sql()} AS m ON m.breach_type = s.breach_type AND breach_value > s.threshold
GROUP BY ALL
"""


def limit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trader's daily utilisation of each limit, as an early warning of breaches."""
    return limit_setting.compute_limit_utilisation(read_trades(spark, data_dir))


LIMIT_UTILISATION_SQL = f"""
SELECT trade_date, trader_id,
       max(used) FILTER (breach_type = 'position_limit') AS position_use,
       max(used) FILTER (breach_type = 'exposure_cap') AS exposure_use,
       max(used) FILTER (breach_type = 'trade_frequency') AS frequency_use,
       CASE WHEN bool_or(breach_value > threshold) THEN 'breach'
            WHEN bool_or(breach_value >= threshold * 0.8) THEN 'warning' ELSE 'ok' END AS status
FROM (SELECT *, breach_value::DOUBLE / threshold::DOUBLE AS used FROM {measures_sql()})
GROUP BY ALL
"""


def intraday_position_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday intervals when a position exceeded its limit, even if later unwound."""
    return positions.find_intraday_breach_episodes(read_trades(spark, data_dir))


POSITION_EPISODES_SQL = f"""
WITH running AS (
    SELECT *, abs(sum(signed_quantity) OVER in_time) AS size, lead(trade_ts) OVER in_time AS next_ts
    FROM {DATED_TRADES_SQL}
    WINDOW in_time AS (PARTITION BY trade_date, trader_id, symbol ORDER BY trade_ts, trade_id)),
runs AS (
    SELECT *, count(*) FILTER (size <= 5000) OVER (
        PARTITION BY trade_date, trader_id, symbol ORDER BY trade_ts, trade_id) AS run
    FROM running)
SELECT first(trade_id ORDER BY trade_ts, trade_id) AS start_trade_id, trade_date, trader_id, symbol,
       min(trade_ts) AS start_ts, if(count(next_ts) = count(*), max(next_ts), NULL) AS end_ts,
       count(*) AS trade_count, max(size)::BIGINT AS peak_position
FROM runs WHERE size > 5000 GROUP BY trade_date, trader_id, symbol, run
"""


def carried_position_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position limit breaches on cumulative positions carried across days."""
    return positions.compute_carried_positions(
        read_trades(spark, data_dir), above=DEFAULT_LIMITS.position
    )


CARRIED_BREACHES_SQL = f"""
SELECT day AS trade_date, trader_id, symbol, sum(signed_quantity)::BIGINT AS carried_position,
       sum(if(t.trade_date = day, signed_quantity, 0))::BIGINT AS day_change
FROM {DATED_TRADES_SQL} AS t
JOIN (SELECT DISTINCT trade_ts::DATE AS day FROM trades) ON t.trade_date <= day
GROUP BY day, trader_id, symbol HAVING abs(carried_position) > 5000
"""


def symbol_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute firm-wide daily long and short positions and trader concentration per symbol."""
    return positions.compute_concentration(read_trades(spark, data_dir))


SYMBOL_CONCENTRATION_SQL = f"""
WITH held AS (
    SELECT trade_date, symbol, trader_id, sum(signed_quantity) AS units
    FROM {DATED_TRADES_SQL} GROUP BY ALL HAVING units <> 0),
shares AS (
    SELECT *, abs(units) / sum(abs(units)) OVER (PARTITION BY trade_date, symbol) AS share
    FROM held)
SELECT trade_date, symbol, count(*) AS holders,
       sum(greatest(units, 0))::BIGINT AS long_quantity,
       sum(greatest(-units, 0))::BIGINT AS short_quantity,
       first(trader_id ORDER BY abs(units) DESC, trader_id) AS top_trader_id,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares GROUP BY ALL
"""
