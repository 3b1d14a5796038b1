"""The three risk rules: position limit, exposure cap and trade frequency.

Each rule produces *measures*: one row per evaluated position, trade or peak, with the trade to
report if it exceeds the limit. A *breach* is a measure strictly above its limit. Every key includes
the trade date, so a multi-day run equals one run per day: no window or aggregate spans midnight.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_buy, signed_quantity, cast_to_money
from deskwatch.functions.clock import HOUR
from deskwatch.limits import (
    DEFAULT_LIMITS,
    EXPOSURE_CAP,
    POSITION_LIMIT,
    RULES,
    TRADE_FREQUENCY,
    Limits,
)
from deskwatch.operators.trailing import CLOCK_COLUMN, with_trailing_sums
from deskwatch.schemas import (
    DATED_BREACH_SCHEMA,
    MONEY,
    POSITION_KEY,
    TIME_ORDER,
    TRADER_DAY_KEY,
)

FREQUENCY_WINDOW = HOUR


def to_position_deltas(trades: DataFrame) -> DataFrame:
    """Convert each trade to a position delta by adding ``net_position`` and ``last_trade``."""
    delta_columns = {
        "net_position": signed_quantity(),
        "last_trade": F.struct(*TIME_ORDER),
    }
    return trades.withColumns(delta_columns)


def aggregate_positions(deltas: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate deltas or partial aggregates into one position per day, trader and symbol."""
    return deltas.groupBy(*POSITION_KEY).agg(
        *extra_aggregates,
        F.sum("net_position").alias("net_position"),
        F.max("last_trade").alias("last_trade"),
    )


def compute_net_positions(trades: DataFrame) -> DataFrame:
    """Compute units bought and sold, net position and last trade per day, trader and symbol."""
    quantity = F.col("quantity")
    bought = F.sum(F.when(is_buy(), quantity).otherwise(0)).alias("bought_quantity")
    sold = F.sum(F.when(is_buy(), 0).otherwise(quantity)).alias("sold_quantity")
    positions = aggregate_positions(to_position_deltas(trades), bought, sold)
    return positions.withColumn("last_trade_id", F.col("last_trade.trade_id")).drop(
        "last_trade"
    )


def with_rolling_counts(trades: DataFrame) -> DataFrame:
    """Add to each trade the count of its trader's same-day trades in the trailing 60 minutes."""
    df = trades.select(*POSITION_KEY, *TIME_ORDER)
    return with_trailing_sums(
        df, TRADER_DAY_KEY, FREQUENCY_WINDOW, {"rolling_count": F.lit(1)}
    )


def select_peak_counts(rolling_counts: DataFrame, above: int = 0) -> DataFrame:
    """Select the peak rolling count per trader and day, if it is greater than ``above``.

    Expects the schema returned by ``with_rolling_counts``. Ties are broken by earliest timestamp,
    then by highest trade id.
    """
    candidate = F.struct(
        F.col("rolling_count").alias("peak_count"),
        (-F.col(CLOCK_COLUMN)).alias("earliness"),
        F.col("trade_ts").alias("peak_ts"),
        "trade_id",
        "symbol",
    )
    above_threshold = rolling_counts.filter(F.col("rolling_count") > above)
    peaks = above_threshold.groupBy(*TRADER_DAY_KEY).agg(F.max(candidate).alias("peak"))
    return peaks.select(*TRADER_DAY_KEY, "peak.*").drop("earliness")


def find_peak_windows(trades: DataFrame, above: int = 0) -> DataFrame:
    """Find the peak rolling count per trader and day, and the trade that first reached it."""
    return select_peak_counts(with_rolling_counts(trades), above)


def _to_measures(df: DataFrame, rule: str, value: Column) -> DataFrame:
    id_columns = [*POSITION_KEY, *TIME_ORDER]
    return df.select(
        *id_columns, F.lit(rule).alias("breach_type"), value.alias("breach_value")
    )


def position_measures(positions: DataFrame) -> DataFrame:
    """Return the absolute size of each aggregated position, attributed to its last trade."""
    flattened = positions.select("*", "last_trade.*")
    return _to_measures(flattened, POSITION_LIMIT, cast_to_money(F.abs("net_position")))


def exposure_measures(trades: DataFrame) -> DataFrame:
    """Return each trade's booked value, without recomputing it or taking its absolute value."""
    return _to_measures(trades, EXPOSURE_CAP, F.col("trade_value"))


def frequency_measures(peaks: DataFrame) -> DataFrame:
    """Return each peak's trade count, attributed to the trade that reached it."""
    renamed = peaks.withColumnRenamed("peak_ts", "trade_ts")
    return _to_measures(renamed, TRADE_FREQUENCY, F.col("peak_count").cast(MONEY))


def compute_measures(
    trades: DataFrame, rules: Sequence[str] = RULES, peaks_above: int = 0
) -> DataFrame:
    """Compute the measures for the given rules. Units differ, so never sum values across rules.

    Set ``peaks_above`` to avoid the cost of aggregating frequency peaks at or below that count.
    """
    builders = {
        POSITION_LIMIT: lambda: position_measures(
            aggregate_positions(to_position_deltas(trades))
        ),
        EXPOSURE_CAP: lambda: exposure_measures(trades),
        TRADE_FREQUENCY: lambda: frequency_measures(
            find_peak_windows(trades, peaks_above)
        ),
    }
    return reduce(DataFrame.unionByName, (builders[rule]() for rule in rules))


def is_rule(rule: str) -> Column:
    return F.col("breach_type") == rule


def threshold_for_rule(limits: Limits) -> Column:
    """Return the limit for each row's ``breach_type``."""
    cases = (F.when(is_rule(rule), limit) for rule, limit in limits.by_rule().items())
    return F.coalesce(*cases).cast(MONEY)


def is_breach() -> Column:
    return F.col("breach_value") > F.col("threshold")


def breach_subject() -> Column:
    """Return the key that identifies a breach within a trader, rule and day.

    The key stays the same if the breach is later attributed to a different trade.
    """
    return (
        F.when(is_rule(POSITION_LIMIT), F.col("symbol"))
        .when(is_rule(EXPOSURE_CAP), F.col("trade_id"))
        .otherwise("")
    )


def filter_breaches(measures: DataFrame, limits: Limits) -> DataFrame:
    """Keep the measures that exceed their limit, adding that limit as ``threshold``."""
    return measures.withColumn("threshold", threshold_for_rule(limits)).filter(
        is_breach()
    )


def find_breaches(
    trades: DataFrame, limits: Limits = DEFAULT_LIMITS, rules: Sequence[str] = RULES
) -> DataFrame:
    """Find all breaches of the given rules. The same trade can be reported once per rule."""
    measures = compute_measures(trades, rules, peaks_above=limits.frequency)
    return filter_breaches(measures, limits).select(DATED_BREACH_SCHEMA.names)


def breach_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count breaches per rule and in total, including zeros."""
    return [
        F.count_if(is_breach() & is_rule(POSITION_LIMIT)).alias("position_breaches"),
        F.count_if(is_breach() & is_rule(EXPOSURE_CAP)).alias("exposure_breaches"),
        F.count_if(is_breach() & is_rule(TRADE_FREQUENCY)).alias("frequency_breaches"),
        F.count_if(is_breach()).alias("total_breaches"),
    ]


def build_daily_summary(
    trades: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count trades and breaches for each day that has trades."""
    measures = compute_measures(trades).withColumn(
        "threshold", threshold_for_rule(limits)
    )
    # There is exactly one exposure measure per trade.
    trade_count = F.count_if(is_rule(EXPOSURE_CAP)).alias("trade_count")
    return measures.groupBy("trade_date").agg(trade_count, *breach_count_aggregates())
