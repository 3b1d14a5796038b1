"""Trader-to-desk lookups."""

from pyspark.sql import DataFrame

from deskwatch.functions.text import coalesce_unknown


def with_desk(df: DataFrame, traders: DataFrame) -> DataFrame:
    """Add the ``desk`` of each row's trader, or null if unknown. Supports streaming DataFrames."""
    desks = traders.select("trader_id", "desk")
    return df.join(desks, "trader_id", "left").select(*df.columns, "desk")


def with_desk_or_unknown(df: DataFrame, traders: DataFrame) -> DataFrame:
    """Add the ``desk`` of each row's trader, defaulting to 'unknown'."""
    return with_desk(df, traders).withColumn("desk", coalesce_unknown("desk"))
