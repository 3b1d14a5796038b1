"""Trading day helpers. The number of distinct dates stays small regardless of trade volume."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_distinct_dates(df: DataFrame, column: str = "trade_date") -> list[date]:
    """Collect the distinct non-null dates in a column, in ascending order."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def filter_by_date_range(
    trades: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter trades to an inclusive date range. A bound of None leaves that end open."""
    if start_date:
        trades = trades.filter(F.col("trade_date") >= start_date)
    if end_date:
        trades = trades.filter(F.col("trade_date") <= end_date)
    return trades


def filter_by_dates(trades: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter trades to the given dates.

    A range filter is also applied, because only range predicates push down to a timestamp column.
    """
    in_range_df = filter_by_date_range(
        trades, min(dates, default=None), max(dates, default=None)
    )
    return in_range_df.filter(F.col("trade_date").isin(list(dates)))


def date_array_literal(dates: Sequence[date]) -> Column:
    return F.lit([day.isoformat() for day in dates]).cast("array<date>")


def with_day_number(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add ``day_number``, the zero-based index of ``trade_date`` in ``dates``."""
    indexed_dates = F.posexplode(date_array_literal(dates)).alias(
        "day_number", "trade_date"
    )
    calendar_df = df.sparkSession.range(0, 1, numPartitions=1).select(indexed_dates)
    return df.join(F.broadcast(calendar_df), "trade_date")
