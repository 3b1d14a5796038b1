"""Intraday, multi-day and cross-trader position analysis not covered by the end-of-day rule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import signed_quantity
from deskwatch.limits import DEFAULT_LIMITS, Limits
from deskwatch.operators.calendar import (
    date_array_literal,
    collect_distinct_dates,
    with_day_number,
)
from deskwatch.operators.ordered import Scan, scan_groups
from deskwatch.operators.rules import compute_net_positions
from deskwatch.schemas import HOLDING_KEY, POSITION_KEY, TIME_ORDER


def find_intraday_breach_episodes(
    trades: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find runs of consecutive trades that each left the intraday position over the limit.

    ``end_ts`` is the time of the trade that brought the position back within the limit, or null if
    it was still in breach at the end of the day.
    """
    is_over_limit = F.abs("position") > limits.position
    was_over_limit = F.abs(F.col("position") - F.col("change")) > limits.position

    def aggregate_episodes(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan.sums(df, {"position": F.col("change")}).filter(
            is_over_limit | was_over_limit
        )
        df = scan.sums(df, {"episode": (~was_over_limit).cast("int")})
        first_trade = F.min(F.struct(*TIME_ORDER))
        return df.groupBy(*POSITION_KEY, "episode").agg(
            first_trade["trade_id"].alias("start_trade_id"),
            first_trade["trade_ts"].alias("start_ts"),
            F.max(F.when(~is_over_limit, F.col("trade_ts"))).alias("end_ts"),
            F.count_if(is_over_limit).alias("trade_count"),
            F.max(F.abs("position")).alias("peak_position"),
        )

    position_changes = trades.select(
        *POSITION_KEY, *TIME_ORDER, signed_quantity().alias("change")
    )
    return scan_groups(
        position_changes, POSITION_KEY, TIME_ORDER, aggregate_episodes
    ).select(
        "start_trade_id",
        *POSITION_KEY,
        "start_ts",
        "end_ts",
        "trade_count",
        "peak_position"
    )


def compute_carried_positions(trades: DataFrame, above: int = 0) -> DataFrame:
    """Return cumulative end-of-day positions per trading day whose absolute size exceeds ``above``.

    The size filter is applied first, so only those positions are forward-filled over the days on
    which they were not traded.
    """
    trading_days = collect_distinct_dates(trades)
    day_window = Window.partitionBy(*HOLDING_KEY).orderBy("day_number")
    next_change_day = F.lead("day_number", default=len(trading_days)).over(day_window)
    daily_changes = trades.groupBy(*POSITION_KEY).agg(
        F.sum(signed_quantity()).alias("change")
    )
    holding_periods = (
        with_day_number(daily_changes, trading_days)
        .withColumn("carried_position", F.sum("change").over(day_window))
        .withColumn("days_held", next_change_day - F.col("day_number"))
        .filter(F.abs("carried_position") > above)
    )
    held_dates = F.slice(
        date_array_literal(trading_days), F.col("day_number") + 1, F.col("days_held")
    )
    daily_df = holding_periods.drop("trade_date").select(
        "*", F.posexplode(held_dates).alias("age", "trade_date")
    )
    day_change = F.when(F.col("age") == 0, F.col("change")).otherwise(0)
    return daily_df.select(
        *POSITION_KEY, "carried_position", day_change.alias("day_change")
    )


def compute_concentration(trades: DataFrame) -> DataFrame:
    """Compute firm-wide long and short quantity and trader concentration (HHI) per day and symbol."""
    position = F.col("net_position")
    abs_position = F.abs(position)
    gross_position = F.sum(abs_position).cast("double")
    top_holder = F.min(F.struct(-abs_position, "trader_id"))
    return (
        compute_net_positions(trades)
        .filter(position != 0)
        .groupBy("trade_date", "symbol")
        .agg(
            F.count("*").alias("holders"),
            F.sum(F.greatest(position, F.lit(0))).alias("long_quantity"),
            F.sum(F.greatest(-position, F.lit(0))).alias("short_quantity"),
            top_holder["trader_id"].alias("top_trader_id"),
            (F.max(abs_position) / gross_position).alias("top_share"),
            (F.sum(F.pow(abs_position, 2)) / F.pow(gross_position, 2)).alias(
                "concentration"
            ),
        )
    )
