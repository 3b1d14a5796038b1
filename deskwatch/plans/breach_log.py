"""Queries over the stored breach log."""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.jobs.risk import write_clean_log
from deskwatch.operators import breach_log, reviews
from deskwatch.operators.rules import find_breaches
from deskwatch.plans.sql_parts import DATED_TRADES_SQL, breaches_sql
from deskwatch.sources.inputs import read_table, read_trades
from deskwatch.sources.scratch import create_scratch_folder


def _read_log_and_trades(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "breach_log"), read_trades(spark, data_dir)


def breach_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates appended by repeated risk runs, then write and return the clean log."""
    log = read_table(spark, data_dir, "breach_log")
    return write_clean_log(log, create_scratch_folder(spark, "log") / "clean")


CLEAN_LOG_SQL = """
SELECT *, count(*) OVER (PARTITION BY trade_id, breach_type) AS copies
FROM breach_log WHERE trade_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trade_id, breach_type ORDER BY flagged_at DESC NULLS LAST, breach_id DESC) = 1
UNION ALL
SELECT *, 1 FROM breach_log WHERE trade_id IS NULL
"""


def breach_log_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log entries that are orphaned or inconsistent with their trade or threshold."""
    return breach_log.find_integrity_violations(*_read_log_and_trades(spark, data_dir))


LOG_INTEGRITY_SQL = """
SELECT * FROM (
    SELECT breach_id, unnest([
        if(l.trade_id IS NOT NULL AND t.trade_id IS NULL, 'orphan', NULL),
        if(l.trader_id <> t.trader_id, 'trader_mismatch', NULL),
        if(l.symbol <> t.symbol, 'symbol_mismatch', NULL),
        if(flagged_at < trade_ts, 'flagged_before_trade', NULL),
        if(breach_type IN ('position_limit', 'exposure_cap', 'trade_frequency'),
           NULL, 'unknown_type'),
        if(breach_value <= threshold, 'not_above_threshold', NULL)]) AS problem, l.trade_id
    FROM breach_log AS l LEFT JOIN trades AS t ON t.trade_id = l.trade_id)
WHERE problem IS NOT NULL
"""


def breach_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with recomputed breaches to find unlogged and unfounded entries."""
    log, trades = _read_log_and_trades(spark, data_dir)
    return breach_log.reconcile_breach_log(log, find_breaches(trades))


LOG_RECONCILIATION_SQL = f"""
SELECT trade_id, breach_type, count(breach_id) AS log_rows, max(b.breach_value) AS actual_value,
       CASE WHEN log_rows = 0 THEN 'unlogged' WHEN actual_value IS NULL THEN 'unfounded'
            WHEN bool_or(l.breach_value = b.breach_value) THEN 'agrees' ELSE 'differs' END AS status
FROM breach_log AS l FULL JOIN {breaches_sql()} AS b USING (trade_id, breach_type)
WHERE trade_id IS NOT NULL GROUP BY 1, 2
"""


def breach_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trader's position and trailing-hour activity as of each logged breach's trade."""
    return breach_log.build_breach_evidence(*_read_log_and_trades(spark, data_dir))


BREACH_EVIDENCE_SQL = f"""
SELECT breach_id, t.trade_id, t.trader_id, t.symbol, t.trade_ts,
       count(*) FILTER (o.trade_ts > t.trade_ts - INTERVAL 1 HOUR) AS hour_trades,
       sum(abs(o.trade_value)) FILTER (o.trade_ts > t.trade_ts - INTERVAL 1 HOUR) AS hour_turnover,
       (sum(signed_quantity) FILTER (o.symbol = t.symbol))::BIGINT AS net_position
FROM breach_log JOIN trades AS t USING (trade_id)
JOIN {DATED_TRADES_SQL} AS o
  ON o.trader_id = t.trader_id AND o.trade_date = t.trade_ts::DATE AND o.trade_ts <= t.trade_ts
GROUP BY ALL
"""


def repeat_offender_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traders with logged breaches on three or more consecutive trading days."""
    return breach_log.find_offender_streaks(*_read_log_and_trades(spark, data_dir))


OFFENDER_STREAKS_SQL = f"""
SELECT trader_id, min(trade_date) AS first_day, max(trade_date) AS last_day,
       count(DISTINCT trade_date) AS streak_days,
       count(DISTINCT [trade_id, breach_type]) AS breaches
FROM (
    SELECT l.trader_id, trade_date, trade_id, breach_type,
           day_number - dense_rank() OVER (PARTITION BY l.trader_id ORDER BY trade_date) AS streak
    FROM breach_log AS l
    JOIN (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day_number FROM {DATED_TRADES_SQL})
        USING (trade_id))
GROUP BY trader_id, streak HAVING streak_days >= 3
"""


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upheld, dismissed and open log entries per desk and breach type."""
    tables = ("breach_log", "breach_reviews", "traders")
    return reviews.summarize_review_backlog(
        *(read_table(spark, data_dir, name) for name in tables)
    )


REVIEW_BACKLOG_SQL = """
SELECT coalesce(desk, 'unknown') AS desk, breach_type, count(*) FILTER (upheld) AS upheld_entries,
       count(*) FILTER (NOT upheld) AS dismissed_entries,
       count(*) FILTER (upheld IS NULL) AS open_entries,
       min(flagged_at) FILTER (upheld IS NULL) AS open_since,
       avg(epoch_us(decided_at) - epoch_us(flagged_at)) / 3.6e9 AS mean_hours_to_verdict
FROM breach_log LEFT JOIN traders USING (trader_id)
LEFT JOIN (
    SELECT breach_id, last(upheld ORDER BY reviewed_at, review_id) AS upheld,
           min(reviewed_at) AS decided_at
    FROM breach_reviews WHERE upheld IS NOT NULL GROUP BY ALL) USING (breach_id)
GROUP BY ALL
"""
