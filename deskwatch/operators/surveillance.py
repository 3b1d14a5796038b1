"""Detection of suspicious trading patterns that the three risk limits do not catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import (
    is_buy,
    affects_position,
    signed_quantity,
    turnover,
)
from deskwatch.functions.clock import (
    MINUTE,
    SESSION_CLOSE,
    SESSION_OPEN,
    micros_between,
    time_of_day,
)
from deskwatch.limits import DEFAULT_LIMITS, Limits
from deskwatch.operators.ordered import Scan, scan_groups
from deskwatch.operators.trailing import with_trailing_sums
from deskwatch.schemas import (
    HOLDING_KEY,
    MONEY,
    POSITION_KEY,
    TIME_ORDER,
    TRADER_DAY_KEY,
    WIDE_MONEY,
)

CLOSE_GAP_PERCENT = 2
TURNOVER_SPIKE_FACTOR = 3
BASELINE_SMOOTHING_DAYS = 10


def find_split_orders(
    trades: DataFrame, limits: Limits = DEFAULT_LIMITS, window_micros: int = 10 * MINUTE
) -> DataFrame:
    """Find same-side trades that are each within the exposure cap but exceed it in total.

    Returns the trailing window with the highest total per day, trader, symbol and side.
    """
    group_keys = [*POSITION_KEY, "trade_type"]
    value = F.col("trade_value")
    within_cap = trades.filter((value > 0) & (value <= limits.exposure))
    totals = with_trailing_sums(
        within_cap, group_keys, window_micros, {"total": value, "pieces": F.lit(1)}
    )
    peak = F.min(F.struct(-F.col("total"), "trade_ts", "pieces"))
    return (
        totals.filter(F.col("total") > limits.exposure)
        .groupBy(*group_keys)
        .agg(
            peak["trade_ts"].alias("peak_ts"),
            F.max("total").cast(WIDE_MONEY).alias("peak_value"),
            peak["pieces"].alias("pieces"),
        )
    )


def trading_bursts(trades: DataFrame, max_gap: int = 5 * MINUTE) -> DataFrame:
    """Sessionize each trader's trades into bursts, split at gaps over ``max_gap`` microseconds."""
    trade_ts = F.col("trade_ts")
    is_burst_start = F.col("previous").isNull() | (
        micros_between("previous", trade_ts) > max_gap
    )

    def aggregate_bursts(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan.maxima(df, {"previous": trade_ts}, inclusive=False)
        df = scan.maxima(df, {"start_ts": F.when(is_burst_start, trade_ts)})
        per_symbol = df.groupBy("trader_id", "start_ts", "symbol").agg(
            F.max(trade_ts).alias("end_ts"),
            F.count("*").alias("trades"),
            turnover().alias("turnover"),
        )
        return per_symbol.groupBy("trader_id", "start_ts").agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("trades").alias("trade_count"),
            F.count("*").alias("symbols"),
            F.sum("turnover").alias("turnover"),
        )

    df = trades.select(*HOLDING_KEY, *TIME_ORDER, "trade_value")
    return scan_groups(df, ["trader_id"], TIME_ORDER, aggregate_bursts)


def find_wash_trades(trades: DataFrame, max_gap: int = MINUTE) -> DataFrame:
    """Find trades that reverse an earlier trade within ``max_gap`` microseconds.

    The counterpart is the latest opposite-side trade with the same trader, symbol and quantity.
    """
    match_keys = [*HOLDING_KEY, "quantity"]
    is_buy_side = F.col("buys")

    def with_counterpart(df: DataFrame, scan: Scan) -> DataFrame:
        trade = F.struct(*TIME_ORDER, "price")
        df = scan.maxima(
            df, {"buy": F.when(is_buy_side, trade), "sell": F.when(~is_buy_side, trade)}
        )
        return df.withColumn(
            "other", F.when(is_buy_side, F.col("sell")).otherwise(F.col("buy"))
        )

    df = trades.filter(affects_position()).select(
        *match_keys, *TIME_ORDER, "price", is_buy().alias("buys")
    )
    pairs = scan_groups(df, match_keys, TIME_ORDER, with_counterpart).select(
        "trade_id",
        F.col("other.trade_id").alias("counterpart_id"),
        *match_keys,
        micros_between("other.trade_ts", "trade_ts").alias("gap_us"),
        (F.col("sell.price") - F.col("buy.price")).cast(MONEY).alias("price_gain"),
    )
    return pairs.filter(F.col("gap_us") <= max_gap)


def find_marked_closes(
    trades: DataFrame, min_percent: int = CLOSE_GAP_PERCENT
) -> DataFrame:
    """Find closing prices set by a trader whose own position benefits (marking the close).

    The day's last trade in a symbol must deviate by at least ``min_percent`` from all other
    traders' VWAP for that day: above it if the trader is long, below it if they are short.
    """
    symbol_day_key = ["trade_date", "symbol"]
    positions = (
        trades.filter(affects_position() & (F.col("price") > 0))
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum(signed_quantity()).alias("net_position"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("price") * F.col("quantity")).alias("value"),
            F.max(F.struct(*TIME_ORDER, "price")).alias("last"),
        )
    )
    closing_trader = F.max(
        F.struct("last", "trader_id", "net_position", "units", "value")
    )
    closes = positions.groupBy(*symbol_day_key).agg(
        closing_trader["trader_id"].alias("trader_id"),
        closing_trader["last"]["trade_id"].alias("trade_id"),
        closing_trader["net_position"].alias("net_position"),
        closing_trader["last"]["price"].alias("close_price"),
        (F.sum("units") - closing_trader["units"]).alias("other_units"),
        (F.sum("value") - closing_trader["value"]).alias("other_value"),
    )
    other_units = F.col("other_units")
    other_value = F.col("other_value")
    favourable_gap = (F.col("close_price") * other_units - other_value) * F.sign(
        "net_position"
    ).cast("int")
    flagged = closes.filter(
        (other_units > 0) & (favourable_gap * 100 >= other_value * min_percent)
    )
    others_vwap = other_value.cast("double") / other_units
    return flagged.withColumn("others_price", others_vwap).drop(
        "other_units", "other_value"
    )


def off_hours_activity(trades: DataFrame) -> DataFrame:
    """Summarize trading before the open and after the close, for each trader and day with any."""
    is_before_open = F.col("time_of_day") < SESSION_OPEN
    is_after_close = F.col("time_of_day") > SESSION_CLOSE
    off_hours_value = F.sum(
        F.when(is_before_open | is_after_close, F.abs("trade_value"))
    ).cast(WIDE_MONEY)
    return (
        trades.withColumn("time_of_day", time_of_day("trade_ts"))
        .groupBy(*TRADER_DAY_KEY)
        .agg(
            F.count_if(is_before_open).alias("before_open"),
            F.count_if(is_after_close).alias("after_close"),
            off_hours_value.alias("off_hours_value"),
            F.count("*").alias("trade_count"),
        )
        .filter(F.col("before_open") + F.col("after_close") > 0)
    )


def compute_turnover_alerts(trades: DataFrame) -> DataFrame:
    """Compare each trader's daily turnover with a moving baseline and flag spikes.

    The baseline is an exponential moving average with a smoothing factor of 0.1. Each day's input
    is capped at the alert threshold, so one spike cannot mask the next. The recurrence is folded
    over an array per trader, which has at most one element per calendar day. Turnover is converted
    to cents, which doubles represent exactly.
    """

    def append_baseline(baselines: Column, day: Column) -> Column:
        baseline = F.element_at(baselines, -1)
        capped_cents = F.least(day["cents"], TURNOVER_SPIKE_FACTOR * baseline)
        next_baseline = (
            (BASELINE_SMOOTHING_DAYS - 1) * baseline + capped_cents
        ) / BASELINE_SMOOTHING_DAYS
        return F.array_append(baselines, F.coalesce(next_baseline, day["cents"]))

    cents = (F.col("turnover") * 100).cast("double").alias("cents")
    day = F.struct("trade_date", "turnover", cents)
    initial_baselines = F.array(F.lit(None).cast("double"))
    histories = (
        trades.groupBy(*TRADER_DAY_KEY)
        .agg(turnover().alias("turnover"))
        .filter(F.col("turnover") > 0)
        .groupBy("trader_id")
        .agg(F.sort_array(F.collect_list(day)).alias("days"))
        .withColumn(
            "baselines", F.aggregate("days", initial_baselines, append_baseline)
        )
    )
    trader_days = histories.select(
        "trader_id", F.inline(F.arrays_zip("days", "baselines"))
    )
    is_spike = F.col("days.cents") > TURNOVER_SPIKE_FACTOR * F.col("baselines")
    return trader_days.filter(F.col("days").isNotNull()).select(
        "trader_id",
        "days.trade_date",
        "days.turnover",
        (F.col("baselines") / 100).alias("baseline"),
        F.coalesce(is_spike, F.lit(False)).alias("alert"),
    )
