"""Price-based PnL and risk: mark-to-market, FIFO matching, average cost, slippage, value at risk.

Daily prices per symbol are materialized before they are joined to positions. Spark then knows their
size and can broadcast them when they are small, instead of shuffling the positions by symbol.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import (
    is_buy,
    affects_position,
    net_cash_flow,
    coalesce_zero,
    signed_quantity,
    cast_to_money,
)
from deskwatch.operators.calendar import collect_distinct_dates
from deskwatch.operators.ordered import Scan, scan_groups
from deskwatch.schemas import HOLDING_KEY, POSITION_KEY, TIME_ORDER, WIDE_MONEY
from deskwatch.sources.scratch import materialize

VAR_PERCENT = 95

_SYMBOL_DAY_KEY = ["trade_date", "symbol"]
_NEGLIGIBLE_PNL = 0.001
_UNITS_TYPE = "decimal(22,12)"


def get_closing_prices(trades: DataFrame) -> DataFrame:
    """Return the last positive price per day and symbol."""
    close_price = F.max(F.struct(*TIME_ORDER, "price"))["price"].alias("close_price")
    return trades.filter(F.col("price") > 0).groupBy(*_SYMBOL_DAY_KEY).agg(close_price)


def mark_to_market(trades: DataFrame) -> DataFrame:
    """Compute each day's net cash flow plus the closing value of the position opened that day."""
    positions = trades.groupBy(*POSITION_KEY).agg(
        cast_to_money(net_cash_flow()).alias("net_pnl"),
        F.sum(signed_quantity()).alias("net_position"),
    )
    marked_pnl = (F.col("net_pnl") + F.col("net_position") * F.col("close_price")).cast(
        WIDE_MONEY
    )
    return positions.join(
        materialize(get_closing_prices(trades)), _SYMBOL_DAY_KEY, "left"
    ).select(
        *POSITION_KEY,
        "net_pnl",
        "net_position",
        "close_price",
        marked_pnl.alias("marked_pnl")
    )


def attribute_pnl(trades: DataFrame) -> DataFrame:
    """Split each trader's daily mark-to-market PnL into carry and trading components.

    ``carry_pnl`` is the close-to-close gain on overnight holdings, and ``trading_pnl`` is the gain
    on the day's trades from execution price to close. Over all days they sum to the value of the
    final holdings less their cost. All trades are included, but only a positive price sets a close.
    Missing closes are forward-filled, defaulting to 0 before the first one.
    """
    close = F.col("close")
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    last_price = F.max(F.when(F.col("price") > 0, F.struct(*TIME_ORDER, "price")))[
        "price"
    ]
    closes = materialize(
        trades.groupBy(*_SYMBOL_DAY_KEY)
        .agg(last_price.alias("close"))
        .withColumn(
            "close", coalesce_zero(F.last(close, ignorenulls=True).over(symbol_window))
        )
        .withColumn("move", close - coalesce_zero(F.lag(close).over(symbol_window)))
        .withColumn("number", F.row_number().over(symbol_window))
    )
    price_moves = F.sort_array(F.collect_list(F.struct("trade_date", "move"))).alias(
        "moves"
    )
    price_moves = materialize(closes.groupBy("symbol").agg(price_moves))

    # One row per holding period. All of a trader's periods are in one partition, so the exploded
    # daily rows are aggregated locally and never shuffled.
    position_change = F.sum(signed_quantity())
    cost = F.sum(signed_quantity() * F.col("price"))
    holding_window = Window.partitionBy(*HOLDING_KEY).orderBy("number")
    periods = (
        trades.groupBy(*POSITION_KEY)
        .agg(position_change.alias("change"), cost.cast("decimal(34,2)").alias("cost"))
        .join(closes, _SYMBOL_DAY_KEY)
        .repartition("trader_id")
        .withColumn("held", F.sum("change").over(holding_window))
        .withColumn("until", F.lead("number").over(holding_window))
        .join(price_moves, "symbol")
    )
    carry_days = F.coalesce("until", F.size("moves")) - F.col("number")
    period_length = 1 + F.when(F.col("held") != 0, carry_days).otherwise(0)
    period_days = F.posexplode(F.slice("moves", F.col("number"), period_length)).alias(
        "age", "day"
    )
    gain = (F.col("change") * close - F.col("cost")).alias("gain")
    by_trader_day = periods.select("trader_id", "held", gain, period_days).groupBy(
        "day.trade_date", "trader_id"
    )
    carry_pnl = coalesce_zero(
        F.sum(F.when(F.col("age") > 0, F.col("held") * F.col("day.move")))
    )
    trading_pnl = coalesce_zero(F.sum(F.when(F.col("age") == 0, F.col("gain"))))
    return by_trader_day.agg(
        carry_pnl.cast(WIDE_MONEY).alias("carry_pnl"),
        trading_pnl.cast(WIDE_MONEY).alias("trading_pnl"),
        (carry_pnl + trading_pnl).cast(WIDE_MONEY).alias("total_pnl"),
    )


def compute_fifo_realised_pnl(trades: DataFrame) -> DataFrame:
    """Compute realised PnL per day, trader and symbol using FIFO lot matching.

    The n-th unit sold is matched to the n-th unit bought, so each trade is a lot covering a range
    of cumulative quantity on its side. Scanning both sides in order of range start visits each
    buy/sell overlap exactly once, at the lot that starts later, which avoids a self-join.
    """
    is_buy_side = F.col("buys")
    quantity = F.col("quantity")

    def assign_ranges_and_match(lots: DataFrame, scan: Scan) -> DataFrame:
        lots = scan.sums(
            lots,
            {
                "bought": F.when(is_buy_side, quantity),
                "sold": F.when(~is_buy_side, quantity),
            },
        )
        lots = lots.withColumn(
            "end", F.when(is_buy_side, F.col("bought")).otherwise(F.col("sold"))
        )
        lots = lots.withColumn("start", F.col("end") - quantity)
        return scan.reorder(
            lots.drop("bought", "sold", *TIME_ORDER), ["start", "buys"], match_lots
        )

    def match_lots(lots: DataFrame, scan: Scan) -> DataFrame:
        lot = F.struct("end", "price", "trade_date")
        lots = scan.maxima(
            lots, {"buy": F.when(is_buy_side, lot), "sell": F.when(~is_buy_side, lot)}
        )
        matched_units = F.least("buy.end", "sell.end") - F.col("start")
        pnl = matched_units * (F.col("sell.price") - F.col("buy.price"))
        realised_date = F.greatest("buy.trade_date", "sell.trade_date").alias(
            "trade_date"
        )
        return (
            lots.filter(
                F.col("buy").isNotNull()
                & F.col("sell").isNotNull()
                & (matched_units > 0)
            )
            .groupBy(realised_date, *HOLDING_KEY)
            .agg(
                F.sum(matched_units).alias("matched_quantity"),
                F.sum(pnl).cast(WIDE_MONEY).alias("realised_pnl"),
            )
        )

    lots = trades.filter(affects_position()).select(
        *POSITION_KEY, *TIME_ORDER, "quantity", "price", is_buy().alias("buys")
    )
    return scan_groups(lots, HOLDING_KEY, TIME_ORDER, assign_ranges_and_match)


def compute_average_cost(trades: DataFrame) -> DataFrame:
    """Compute the final position, moving average cost and realised PnL per trader and symbol.

    Under average cost, a reduction removes the same fraction from every open lot. The fraction of
    a lot that remains is therefore the product of the fractions retained by later trades. In log
    space that product is a cumulative sum, so trades need not be processed sequentially.
    """
    change = F.col("change")
    position = F.col("position")
    price = F.col("price")
    prev_position = position - change
    is_reduction = (prev_position != 0) & ((prev_position > 0) != (change > 0))
    is_full_close = is_reduction & (F.abs(change) >= F.abs(prev_position))
    opened_units = (
        F.when(is_full_close, position).when(is_reduction, 0).otherwise(change)
    )
    log_retained = F.when(is_full_close, float("-inf")).when(
        is_reduction, _log_ratio(position, prev_position)
    )

    def aggregate_cost_and_pnl(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan.sums(df, {"position": change})
        df = scan.backwards().sums(df, {"log_left": log_retained}, inclusive=False)
        log_remaining = coalesce_zero("log_left")
        open_lot_units = F.when(log_remaining > float("-inf"), opened_units).otherwise(
            0
        )
        held_units = open_lot_units * F.exp(log_remaining)
        released_units = open_lot_units * -F.expm1(log_remaining)
        # Units each trade closes, or that are later closed out of its lot. They sum to zero apart
        # from rounding error, and that residual is removed at the average cost of released units.
        closed_units = (open_lot_units - change).cast(
            _UNITS_TYPE
        ) - released_units.cast(_UNITS_TYPE)
        residual = F.sum(closed_units) * coalesce_zero(
            F.try_divide(F.sum(released_units * price), F.sum(released_units))
        )
        return df.groupBy(*HOLDING_KEY).agg(
            F.sum(change).alias("final_position"),
            F.try_divide(F.sum(held_units * price), F.sum(held_units)).alias(
                "average_cost"
            ),
            (F.sum(closed_units * price) - residual).alias("realised_pnl"),
        )

    position_changes = trades.filter(affects_position()).select(
        *HOLDING_KEY, *TIME_ORDER, "price", signed_quantity().alias("change")
    )
    realised_pnl = F.col("realised_pnl")
    return scan_groups(
        position_changes, HOLDING_KEY, TIME_ORDER, aggregate_cost_and_pnl
    ).withColumn(
        "realised_pnl",
        F.when(F.abs(realised_pnl) <= _NEGLIGIBLE_PNL, 0.0).otherwise(realised_pnl),
    )


def _log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ln(numerator / denominator) for integers, accurate for ratios near either 0 or 1."""
    ratio = numerator / denominator
    return F.when(ratio < 0.5, F.log(ratio)).otherwise(
        F.log1p((numerator - denominator) / denominator)
    )


def vwap_slippage(trades: DataFrame) -> DataFrame:
    """Compare each trader's VWAP per day, symbol and side with the firm-wide VWAP."""
    fills = trades.filter((F.col("price") > 0) & (F.col("quantity") > 0))
    vwap = F.sum(F.col("price") * F.col("quantity")).cast("double") / F.sum("quantity")
    trader_vwaps = fills.groupBy(*POSITION_KEY, "trade_type").agg(
        F.sum("quantity").alias("total_quantity"), vwap.alias("average_price")
    )
    market_vwaps = materialize(
        fills.groupBy(*_SYMBOL_DAY_KEY).agg(vwap.alias("market_vwap"))
    )
    ratio = (F.col("average_price") / F.col("market_vwap")).alias("price_ratio")
    return trader_vwaps.join(market_vwaps, _SYMBOL_DAY_KEY).select(
        *trader_vwaps.columns, "market_vwap", ratio
    )


def compute_historical_var(trades: DataFrame) -> DataFrame:
    """Compute the 95% historical VaR and worst one-day loss for each trader's final holdings.

    Every trading day except the first is a scenario. Each trader therefore has at most one loss per
    calendar day, which bounds the size of the sorted arrays.
    """
    num_scenarios = max(len(collect_distinct_dates(trades)) - 1, 0)
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    unbounded_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    close = F.col("close_price").cast("double")
    unit_loss = F.last(close).over(unbounded_window) * (
        1 - close / F.lag(close).over(symbol_window)
    )
    unit_losses = (
        get_closing_prices(trades)
        .select(*_SYMBOL_DAY_KEY, unit_loss.alias("unit_loss"))
        .dropna()
    )

    holdings = trades.groupBy(*HOLDING_KEY).agg(
        F.sum(signed_quantity()).alias("holding")
    )
    losses = (
        # Partition by trader so that scenario losses are aggregated without another shuffle.
        holdings.repartition("trader_id")
        .join(materialize(unit_losses), "symbol", "left")
        .groupBy("trader_id", "trade_date")
        .agg(F.sum(F.col("holding") * F.col("unit_loss")).alias("loss"))
        .groupBy("trader_id")
        .agg(F.collect_list("loss").alias("losses"))
    )
    zero_padding = F.array_repeat(F.lit(0.0), num_scenarios - F.size("losses"))
    sorted_losses = losses.select(
        "trader_id", F.sort_array(F.concat("losses", zero_padding)).alias("all")
    )
    return sorted_losses.select(
        "trader_id",
        F.get("all", (VAR_PERCENT * num_scenarios + 99) // 100 - 1).alias("var_95"),
        F.get("all", num_scenarios - 1).alias("worst_loss"),
    )
