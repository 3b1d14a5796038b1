"""Audit, deduplicate and query the stored breach log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import signed_quantity
from deskwatch.functions.clock import DAY
from deskwatch.limits import RULES
from deskwatch.operators.calendar import collect_distinct_dates, with_day_number
from deskwatch.operators.joins import repartition_for_skew_join, semi_join_on_keys
from deskwatch.operators.rules import FREQUENCY_WINDOW, is_breach
from deskwatch.operators.trailing import with_trailing_sums
from deskwatch.schemas import (
    HOLDING_KEY,
    POSITION_KEY,
    TIME_ORDER,
    TRADER_DAY_KEY,
    WIDE_MONEY,
)
from deskwatch.sources.scratch import materialize

MIN_STREAK_DAYS = 3

_DEDUP_KEY = ["trade_id", "breach_type"]


def deduplicate_breach_log(breach_log: DataFrame) -> DataFrame:
    """Return the latest entry per trade and breach type, with the original row count as ``copies``.

    Entries with a null ``trade_id`` are never treated as duplicates.
    """
    null_trade_key = F.when(F.col("trade_id").isNull(), F.col("breach_id")).alias(
        "alone"
    )
    order_cols = ["flagged_at", "breach_id"]
    value_cols = [
        name for name in breach_log.columns if name not in _DEDUP_KEY + order_cols
    ]
    latest_df = breach_log.groupBy(*_DEDUP_KEY, null_trade_key).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("kept"),
        F.count("*").alias("copies"),
    )
    return latest_df.select(*_DEDUP_KEY, "kept.*", "copies").select(
        *breach_log.columns, "copies"
    )


def find_integrity_violations(breach_log: DataFrame, trades: DataFrame) -> DataFrame:
    """Return one row per log entry and failed check, against the trades or within the entry."""
    trade_details = trades.select(
        "trade_id", F.struct("trader_id", "symbol", "trade_ts").alias("trade")
    )
    joined_df = breach_log.dropna(subset="trade_id").join(
        trade_details, "trade_id", "left"
    )
    referential_checks = {
        "orphan": F.col("trade").isNull(),
        "trader_mismatch": F.col("trader_id") != F.col("trade.trader_id"),
        "symbol_mismatch": F.col("symbol") != F.col("trade.symbol"),
        "flagged_before_trade": F.col("flagged_at") < F.col("trade.trade_ts"),
    }
    row_checks = {
        "unknown_type": ~F.col("breach_type").isin(*RULES),
        "not_above_threshold": ~is_breach(),
    }

    def run_checks(entries: DataFrame, checks: dict) -> DataFrame:
        problem = F.explode(
            F.array(*(F.when(failed, name) for name, failed in checks.items()))
        )
        results_df = entries.select("breach_id", problem.alias("problem"), "trade_id")
        return results_df.dropna(subset="problem")

    return run_checks(joined_df, referential_checks).unionByName(
        run_checks(breach_log, row_checks)
    )


def reconcile_breach_log(breach_log: DataFrame, breaches: DataFrame) -> DataFrame:
    """Reconcile the log with actual breaches as 'unlogged', 'unfounded', 'agrees' or 'differs'."""
    match_cols = [*_DEDUP_KEY, "breach_value"]
    logged_df = breach_log.dropna(subset="trade_id").select(
        *match_cols, F.lit(False).alias("actual")
    )
    value_counts = (
        logged_df.unionByName(breaches.select(*match_cols, F.lit(True).alias("actual")))
        .groupBy(*match_cols)
        .agg(
            F.count_if(~F.col("actual")).alias("entries"),
            F.bool_or("actual").alias("actual"),
        )
    )
    status = (
        F.when(F.sum("entries") == 0, "unlogged")
        .when(~F.bool_or("actual"), "unfounded")
        .when(F.bool_or(F.col("actual") & (F.col("entries") > 0)), "agrees")
        .otherwise("differs")
    )
    return value_counts.groupBy(*_DEDUP_KEY).agg(
        F.sum("entries").alias("log_rows"),
        F.max(F.when(F.col("actual"), F.col("breach_value"))).alias("actual_value"),
        status.alias("status"),
    )


def build_breach_evidence(breach_log: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the trader's trailing-hour activity and net position as of each entry's trade.

    Entries without a matching trade are dropped. Referenced trades are added to the window input a
    second time as probe rows with null amounts, and only the probe rows are joined to the log.
    """
    probe_cols = [*POSITION_KEY, *TIME_ORDER]
    probes = materialize(
        semi_join_on_keys(trades.select(*probe_cols), breach_log, ["trade_id"])
    )
    activity = trades.select(
        *probe_cols, "trade_value", signed_quantity().alias("change")
    )
    combined_df = activity.unionByName(probes, allowMissingColumns=True)
    is_probe = F.col("change").isNull()

    hour_metrics = {
        "hour_trades": F.when(~is_probe, 1),
        "hour_turnover": F.abs("trade_value"),
    }
    hour_sums = with_trailing_sums(
        combined_df, TRADER_DAY_KEY, FREQUENCY_WINDOW, hour_metrics
    ).filter(is_probe)
    positions = with_trailing_sums(
        combined_df, POSITION_KEY, DAY, {"net_position": F.col("change")}
    )
    evidence_df = hour_sums.join(
        positions.filter(is_probe).select("trade_id", "net_position"), "trade_id"
    )
    return (
        breach_log.select("breach_id", "trade_id")
        .join(repartition_for_skew_join(evidence_df), "trade_id")
        .select(
            "breach_id",
            "trade_id",
            *HOLDING_KEY,
            "trade_ts",
            *hour_metrics,
            "net_position"
        )
        .withColumn("hour_turnover", F.col("hour_turnover").cast(WIDE_MONEY))
    )


def count_daily_logged_breaches(breach_log: DataFrame, trades: DataFrame) -> DataFrame:
    """Count distinct logged ``breaches`` by the log entry's ``trader_id`` and the trade's date."""
    return (
        breach_log.select("trader_id", *_DEDUP_KEY)
        .distinct()
        .join(trades.select("trade_id", "trade_date"), "trade_id")
        .groupBy(*TRADER_DAY_KEY)
        .agg(F.count("*").alias("breaches"))
    )


def find_offender_streaks(
    breach_log: DataFrame, trades: DataFrame, min_days: int = MIN_STREAK_DAYS
) -> DataFrame:
    """Find each trader's runs of at least ``min_days`` consecutive trading days with a log entry."""
    breach_days = with_day_number(
        count_daily_logged_breaches(breach_log, trades), collect_distinct_dates(trades)
    )
    row_number = F.row_number().over(
        Window.partitionBy("trader_id").orderBy("day_number")
    )
    return (
        breach_days.withColumn("streak", F.col("day_number") - row_number)
        .groupBy("trader_id", "streak")
        .agg(
            F.min("trade_date").alias("first_day"),
            F.max("trade_date").alias("last_day"),
            F.count("*").alias("streak_days"),
            F.sum("breaches").alias("breaches"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("streak")
    )
