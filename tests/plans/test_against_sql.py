"""Compare each built-in query that has a SQL equivalent against DuckDB."""

import pytest

from deskwatch.plans import (
    breach_log,
    limits,
    performance,
    quality,
    streams,
    surveillance,
)
from tests.support.compare import assert_matches_sql, run_sql

SQL_BY_QUERY = {
    limits.limit_history: limits.LIMIT_HISTORY_SQL,
    limits.limit_what_if: limits.LIMIT_WHAT_IF_SQL,
    limits.limit_utilisation: limits.LIMIT_UTILISATION_SQL,
    limits.intraday_position_episodes: limits.POSITION_EPISODES_SQL,
    limits.carried_position_breaches: limits.CARRIED_BREACHES_SQL,
    limits.symbol_concentration: limits.SYMBOL_CONCENTRATION_SQL,
    breach_log.breach_log_dedup: breach_log.CLEAN_LOG_SQL,
    breach_log.breach_log_integrity: breach_log.LOG_INTEGRITY_SQL,
    breach_log.breach_log_reconciliation: breach_log.LOG_RECONCILIATION_SQL,
    breach_log.breach_evidence: breach_log.BREACH_EVIDENCE_SQL,
    breach_log.repeat_offender_streaks: breach_log.OFFENDER_STREAKS_SQL,
    breach_log.review_backlog: breach_log.REVIEW_BACKLOG_SQL,
    quality.valuation_mismatches: quality.VALUATION_MISMATCHES_SQL,
    quality.price_band_outliers: quality.PRICE_BAND_OUTLIERS_SQL,
    quality.double_booked_trades: quality.DOUBLE_BOOKINGS_SQL,
    quality.booking_delay_profile: quality.BOOKING_DELAYS_SQL,
    surveillance.split_order_alerts: surveillance.SPLIT_ORDERS_SQL,
    surveillance.trading_bursts: surveillance.TRADING_BURSTS_SQL,
    surveillance.wash_trade_alerts: surveillance.WASH_TRADES_SQL,
    surveillance.closing_price_alerts: surveillance.MARKED_CLOSES_SQL,
    surveillance.off_hours_activity: surveillance.OFF_HOURS_ACTIVITY_SQL,
    surveillance.crossing_rings: surveillance.CROSSING_RINGS_SQL,
    performance.trader_scorecard: performance.TRADER_SCORECARD_SQL,
    performance.pnl_rollup: performance.PNL_ROLLUP_SQL,
    performance.pnl_drawdown: performance.PNL_DRAWDOWN_SQL,
    performance.supervisor_rollup: performance.SUPERVISOR_ROLLUP_SQL,
    performance.mark_to_market_pnl: performance.MARK_TO_MARKET_SQL,
    performance.pnl_attribution: performance.PNL_ATTRIBUTION_SQL,
    performance.fifo_realised_pnl: performance.FIFO_REALISED_SQL,
    performance.vwap_slippage: performance.VWAP_SLIPPAGE_SQL,
    performance.historical_var: performance.HISTORICAL_VAR_SQL,
    streams.stream_trade_ingest: streams.INGESTED_TRADES_SQL,
    streams.stream_exposure_alerts: streams.EXPOSURE_ALERTS_SQL,
    streams.stream_corrected_pnl: streams.CORRECTED_PNL_SQL,
    streams.stream_breach_enrichment: streams.ENRICHED_BREACHES_SQL,
    streams.stream_symbol_bars: streams.SYMBOL_BARS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.mark.sweep
@parametrize_queries
def test_matches_sql_on_sample_tables(spark, given_tables, query):
    data_dir = given_tables / "sf0.001"
    assert_matches_sql(query(spark, str(data_dir)), SQL_BY_QUERY[query], data_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_hot_keys_split(
    spark, awkward_tables, sliced, query
):
    sql = SQL_BY_QUERY[query]
    assert run_sql(
        sql, awkward_tables
    ).num_rows, "the tables give this query nothing to find"
    assert_matches_sql(query(spark, str(awkward_tables)), sql, awkward_tables)
