"""Queries that replay historical data through the streaming jobs in arrival order.

Each query stops and restarts its job between batches, and returns the job's final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.functions.clock import arrival_time
from deskwatch.limits import POSITION_LIMIT, TRADE_FREQUENCY
from deskwatch.plans.loading import TYPED_FIELDS, violations_sql
from deskwatch.plans.sql_parts import CORRECTED_TRADES_SQL, breaches_sql, pnl_sql
from deskwatch.schemas import TRADE_SCHEMA
from deskwatch.sources.inputs import read_table, read_trades
from deskwatch.sources.scratch import create_scratch_folder
from deskwatch.streaming.bars import SymbolBars
from deskwatch.streaming.enrichment import BreachEnrichment
from deskwatch.streaming.gate import PreTradeDecisions
from deskwatch.streaming.ingest import TradeIngest
from deskwatch.streaming.pnl import CorrectedPnl, LivePnl
from deskwatch.streaming.replay import ReplaySource, replay
from deskwatch.streaming.risk import ExposureAlerts, LiveBreachLog


def _build_trade_replay_source(
    spark: SparkSession, data_dir: str, in_order: bool = False
) -> ReplaySource:
    return ReplaySource(
        read_table(spark, data_dir, "trades"), arrival_time(), in_order=in_order
    )


def stream_trade_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trades from JSON messages that may be malformed, duplicated or out of order."""
    message_source = ReplaySource(
        read_table(spark, data_dir, "trade_messages"), "received_at"
    )
    return replay(TradeIngest(create_scratch_folder(spark, "ingest")), message_source)


_JSON_FIELDS = ", ".join(
    f"document ->> '{name}' AS {name}" for name in TRADE_SCHEMA.names
)

INGESTED_TRADES_SQL = f"""
WITH parsed AS (
    SELECT message_id, {_JSON_FIELDS}
    FROM (SELECT DISTINCT message_id, try_cast(payload AS JSON) AS document FROM trade_messages)),
firsts AS MATERIALIZED (
    FROM parsed ANTI JOIN {violations_sql("parsed", "message_id")} USING (message_id)
    QUALIFY message_id = min(message_id) OVER (PARTITION BY trade_id))
SELECT {TYPED_FIELDS}, message_id FROM firsts
"""


def stream_risk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a single breach log for all three risk rules as trades arrive."""
    return replay(
        LiveBreachLog(create_scratch_folder(spark, "risk")),
        _build_trade_replay_source(spark, data_dir),
    )


def stream_exposure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for the trader's desk for each incoming trade above the exposure cap."""
    job = ExposureAlerts(
        create_scratch_folder(spark, "exposure"), read_table(spark, data_dir, "traders")
    )
    return replay(job, _build_trade_replay_source(spark, data_dir))


EXPOSURE_ALERTS_SQL = f"""
SELECT breaches.*, desk FROM {breaches_sql()} AS breaches LEFT JOIN traders USING (trader_id)
WHERE breach_type = 'exposure_cap'
"""


def stream_position_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track active position limit breaches, raising and retracting them as trades arrive."""
    job = LiveBreachLog(
        create_scratch_folder(spark, "positions"), watched=[POSITION_LIMIT]
    )
    return replay(job, _build_trade_replay_source(spark, data_dir))


def stream_frequency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one frequency alert per trader and day, updated to the peak rolling trade count."""
    job = LiveBreachLog(
        create_scratch_folder(spark, "frequency"), watched=[TRADE_FREQUENCY]
    )
    return replay(job, _build_trade_replay_source(spark, data_dir))


def stream_live_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily PnL table as trades arrive."""
    return replay(
        LivePnl(create_scratch_folder(spark, "pnl")),
        _build_trade_replay_source(spark, data_dir),
    )


def stream_corrected_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily PnL table as amendments and cancellations arrive."""
    job = CorrectedPnl(
        create_scratch_folder(spark, "corrections"), read_trades(spark, data_dir)
    )
    return replay(
        job,
        ReplaySource(read_table(spark, data_dir, "trade_corrections"), "corrected_at"),
    )


CORRECTED_PNL_SQL = f"SELECT * FROM {pnl_sql(CORRECTED_TRADES_SQL)}"


def stream_breach_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming breach log entry to its trade, regardless of which arrives first."""
    breach_source = ReplaySource(
        read_table(spark, data_dir, "breach_log"), "flagged_at"
    )
    job = BreachEnrichment(create_scratch_folder(spark, "enrichment"))
    return replay(job, breach_source, _build_trade_replay_source(spark, data_dir))


ENRICHED_BREACHES_SQL = """
SELECT breach_id, breach_type, flagged_at, trade_id, t.trader_id, t.symbol, trade_value, trade_ts
FROM breach_log JOIN trades AS t USING (trade_id)
WHERE flagged_at BETWEEN trade_ts AND trade_ts + INTERVAL 168 HOUR
"""


def stream_symbol_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute OHLCV bars per symbol, dropping trades booked over an hour late."""
    return replay(
        SymbolBars(create_scratch_folder(spark, "bars")),
        _build_trade_replay_source(spark, data_dir),
    )


SYMBOL_BARS_SQL = """
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, trade_ts) AS bar_start,
       first(price ORDER BY trade_ts, trade_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY trade_ts, trade_id) AS close_price,
       sum(quantity)::BIGINT AS volume, count(*) AS trade_count
FROM trades
WHERE price > 0 AND quantity > 0 AND coalesce(created_at <= trade_ts + INTERVAL 1 HOUR, true)
GROUP BY ALL
"""


def stream_pre_trade_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each trade on arrival, based on previously accepted trades."""
    job = PreTradeDecisions(create_scratch_folder(spark, "decisions"))
    return replay(job, _build_trade_replay_source(spark, data_dir, in_order=True))
