"""Data quality checks on stored trades for issues that the table constraints do not catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.clock import is_booked_late, micros_between
from deskwatch.limits import DEFAULT_LIMITS, Limits
from deskwatch.operators.joins import with_group_aggregates
from deskwatch.operators.quantiles import compute_exact_percentiles
from deskwatch.schemas import TRADE_SCHEMA, WIDE_MONEY
from deskwatch.sources.scratch import materialize

_TRADE_TERM_COLUMNS = [name for name in TRADE_SCHEMA.names if name != "trade_id"]


def valuation_mismatches(
    trades: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find trades not booked at price times quantity, and flag if that changes the exposure check."""
    booked_value = F.col("trade_value")
    expected_value = F.col("price") * F.col("quantity")
    return trades.filter(booked_value != expected_value).select(
        "trade_id",
        "trader_id",
        "symbol",
        booked_value,
        expected_value.cast(WIDE_MONEY).alias("expected_value"),
        (booked_value - expected_value).cast(WIDE_MONEY).alias("difference"),
        ((booked_value > limits.exposure) != (expected_value > limits.exposure)).alias(
            "verdict_changes"
        ),
    )


def price_band_outliers(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Find trades in unlisted symbols or outside their symbol's price band. Null bounds are ignored."""
    price_bands = instruments.select(
        "symbol", "price_low", "price_high", F.lit(True).alias("listed")
    )
    finding = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("price") < F.col("price_low"), "below")
        .when(F.col("price") > F.col("price_high"), "above")
    )
    output_cols = [
        "trade_id",
        "trader_id",
        "symbol",
        "price",
        "price_low",
        "price_high",
    ]
    findings = trades.join(price_bands, "symbol", "left").select(
        *output_cols, finding.alias("finding")
    )
    return findings.dropna(subset="finding")


def find_double_bookings(trades: DataFrame) -> DataFrame:
    """Find trades that duplicate all terms of an earlier stored trade, with the original's ID."""
    candidates = _filter_duplicated_values(
        trades.select(*TRADE_SCHEMA.names, "created_at"),
        F.xxhash64(*_TRADE_TERM_COLUMNS),
    )
    insertion_order = F.struct(F.col("created_at").isNull(), "created_at", "trade_id")
    original_id = F.min(insertion_order)["trade_id"].alias("original_trade_id")
    return (
        with_group_aggregates(
            candidates,
            _TRADE_TERM_COLUMNS,
            original_id,
            F.count("*").alias("group_size"),
        )
        .filter(F.col("trade_id") != F.col("original_trade_id"))
        .select(
            "trade_id",
            "original_trade_id",
            "trader_id",
            "symbol",
            "trade_value",
            "group_size",
        )
    )


def _filter_duplicated_values(df: DataFrame, key_expr: Column) -> DataFrame:
    """Return the rows whose ``key_expr`` value occurs more than once, aggregating only that value."""
    duplicate_keys = (
        df.groupBy(key_expr.alias("shared"))
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    return materialize(
        df.join(materialize(duplicate_keys), key_expr == F.col("shared"), "left_semi")
    )


def compute_booking_delays(trades: DataFrame) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum trade-to-storage latency per day."""
    delays = trades.withColumn("delay", micros_between("trade_ts", "created_at"))
    daily_stats = delays.groupBy("trade_date").agg(
        F.count("*").alias("trade_count"),
        F.count_if(F.col("created_at").isNull()).alias("undated_trades"),
        F.count_if(is_booked_late()).alias("late_trades"),
        F.max("delay").alias("max_delay_us"),
    )
    percentiles = {"median_delay_us": 50, "p99_delay_us": 99}
    percentiles_df = compute_exact_percentiles(
        delays, ["trade_date"], "delay", percentiles
    )
    return daily_stats.join(percentiles_df, "trade_date", "left").select(
        "trade_date",
        "trade_count",
        "undated_trades",
        "late_trades",
        *percentiles,
        "max_delay_us"
    )
