"""Subqueries in DuckDB SQL, from which the statements beside the queries are put together."""

TRADE_FIELDS = (
    "trade_id, symbol, trader_id, trade_type, quantity, price, trade_value, trade_ts"
)


def dated_trades_sql(trades: str = "trades") -> str:
    """A subquery that adds the day, signed quantity and cash flow to a relation of trades."""
    return f"""(
    SELECT *, trade_ts::DATE AS trade_date,
           if(trade_type = 'BUY', 1, -1) * quantity::BIGINT AS signed_quantity,
           CASE trade_type WHEN 'SELL' THEN trade_value WHEN 'BUY' THEN -trade_value
                           ELSE 0 END AS cash
    FROM {trades})"""


def rolling_counts_sql(trades: str = "trades") -> str:
    return f"""(
    SELECT *, count(*) OVER (
        PARTITION BY trade_date, trader_id ORDER BY epoch_us(trade_ts)
        RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS rolling_count
    FROM {dated_trades_sql(trades)})"""


def peaks_sql(trades: str = "trades") -> str:
    return f"""(
    FROM {rolling_counts_sql(trades)}
    QUALIFY row_number() OVER (
        PARTITION BY trade_date, trader_id
        ORDER BY rolling_count DESC, trade_ts, trade_id DESC) = 1)"""


def measures_sql(trades: str = "trades") -> str:
    """A subquery with every measure of the three rules and its default threshold."""
    return f"""(
    SELECT trade_date, trade_id, symbol, trader_id, 'position_limit' AS breach_type,
           abs(sum(signed_quantity) OVER (PARTITION BY trade_date, trader_id, symbol))
               ::DECIMAL(16,2) AS breach_value,
           5000::DECIMAL(16,2) AS threshold
    FROM {dated_trades_sql(trades)}
    QUALIFY row_number() OVER (
        PARTITION BY trade_date, trader_id, symbol ORDER BY trade_ts DESC, trade_id DESC) = 1
    UNION ALL
    SELECT trade_ts::DATE, trade_id, symbol, trader_id, 'exposure_cap', trade_value, 5000000
    FROM {trades}
    UNION ALL
    SELECT trade_date, trade_id, symbol, trader_id, 'trade_frequency',
           rolling_count::DECIMAL(16,2), 10
    FROM {peaks_sql(trades)})"""


def breaches_sql(trades: str = "trades") -> str:
    return f"(FROM {measures_sql(trades)} WHERE breach_value > threshold)"


def pnl_sql(trades: str = "trades") -> str:
    return f"""(
    SELECT trade_date AS report_date, trader_id, symbol,
           sum(if(trade_type = 'BUY', trade_value, 0))::DECIMAL(16,2) AS total_bought,
           sum(if(trade_type = 'SELL', trade_value, 0))::DECIMAL(16,2) AS total_sold,
           sum(cash)::DECIMAL(16,2) AS net_pnl, count(*)::INT AS trade_count
    FROM {dated_trades_sql(trades)} GROUP BY ALL)"""


def report_sql(log: str = "breach_log") -> str:
    return f"""(
    SELECT pnl.*, coalesce(entries, 0)::INT AS breach_count
    FROM {pnl_sql()} AS pnl
    LEFT JOIN (
        SELECT t.trade_ts::DATE AS report_date, l.trader_id, l.symbol, count(*) AS entries
        FROM {log} AS l JOIN trades AS t USING (trade_id) GROUP BY ALL
    ) USING (report_date, trader_id, symbol))"""


DATED_TRADES_SQL = dated_trades_sql()

CORRECTED_TRADES_SQL = """(
    SELECT trade_id, symbol, trader_id, trade_type,
           coalesce(c.quantity, t.quantity) AS quantity, coalesce(c.price, t.price) AS price,
           coalesce(c.trade_value, t.trade_value) AS trade_value,
           coalesce(c.trade_ts, t.trade_ts) AS trade_ts, correction_id IS NOT NULL AS amended
    FROM trades AS t
    LEFT JOIN (
        FROM trade_corrections WHERE correction_type IN ('AMEND', 'CANCEL')
        QUALIFY row_number() OVER (
            PARTITION BY trade_id ORDER BY corrected_at DESC, correction_id DESC) = 1
    ) AS c USING (trade_id)
    WHERE correction_type IS DISTINCT FROM 'CANCEL')"""
