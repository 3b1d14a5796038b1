"""Generate sample trades from any table of user events to seed a new warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import cast_to_money
from deskwatch.functions.clock import (
    DAY,
    SECOND,
    SESSION_CLOSE,
    SESSION_OPEN,
    add_micros,
    floor_time,
    time_of_day,
)
from deskwatch.functions.text import align_right
from deskwatch.operators.ordered import with_row_number
from deskwatch.schemas import PRICE, SIDES, TRADE_SCHEMA

# The lot sizes of sample trades.
LOT_SIZES = (50, 100, 200, 500, 1000, 2000)


def _hash_bucket(salt: str, num_buckets: Column | int) -> Column:
    """Hash the event and ``salt`` to a deterministic bucket in ``[0, num_buckets)``."""
    return F.pmod(
        F.xxhash64(F.lit(salt), "event_id", "user_id", "ts"), F.lit(num_buckets)
    )


def _choose_by_hash(salt: str, values: tuple) -> Column:
    return F.get(F.lit(list(values)), _hash_bucket(salt, len(values)).cast("int"))


def trades_from_events(events: DataFrame, instruments: DataFrame) -> DataFrame:
    """Generate one valid, deterministic trade per event with a timestamp and non-negative ids.

    The user maps to the trader, and the event's time of day is rescaled to the trading session.
    Symbol, side, lot size and a price within the symbol's band are chosen by hashing the event.
    """
    low = F.col("price_low")
    high = F.col("price_high")
    valid_instruments = instruments.filter(low <= high).select(
        "symbol", low, high, F.lit(0).alias("listing")
    )
    symbol_count = valid_instruments.count()
    if not symbol_count:
        raise ValueError("no instrument has a usable price band")
    symbols = with_row_number(
        valid_instruments, ["listing"], ["symbol"], "symbol_number"
    )

    valid_events = events.filter(
        (F.col("event_id") >= 0) & (F.col("user_id") >= 0)
    ).dropna(subset="ts")
    bucketed_events = valid_events.withColumn(
        "symbol_number", _hash_bucket("symbol", symbol_count) + 1
    )
    offset_cents = _hash_bucket("price", ((high - low) * 100).cast("bigint") + 1).cast(
        "decimal(14)"
    )
    session_seconds = F.floor(
        time_of_day("ts") / DAY * (SESSION_CLOSE - SESSION_OPEN) / SECOND
    )
    trades = bucketed_events.join(symbols, "symbol_number").withColumns(
        {
            "trade_id": F.concat(
                F.lit("TRD-"), align_right(F.col("event_id"), 10, "0")
            ),
            "trader_id": F.concat(F.lit("TR"), align_right(F.col("user_id"), 6, "0")),
            "trade_type": _choose_by_hash("side", SIDES),
            "quantity": _choose_by_hash("lot", LOT_SIZES),
            "price": (low + offset_cents / 100).cast(PRICE),
            "trade_ts": add_micros(
                floor_time("ts", DAY), SESSION_OPEN + session_seconds * SECOND
            ),
        }
    )
    trade_value = cast_to_money(F.col("price") * F.col("quantity"))
    return trades.withColumn("trade_value", trade_value).select(TRADE_SCHEMA.names)
