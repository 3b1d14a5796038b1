"""Readers for input tables, each a ``<name>.parquet`` file or folder with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.functions.clock import day_of
from deskwatch.schemas import INPUT_SCHEMAS


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the input schema of ``table``."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{table}.parquet", table)


def with_trade_date(trades: DataFrame) -> DataFrame:
    """Add ``trade_date``, the execution date, which the operators expect on trades."""
    return trades.withColumn("trade_date", day_of("trade_ts"))


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trades. Filters on ``trade_date`` are pushed down as timestamp ranges."""
    return with_trade_date(read_table(spark, data_dir, "trades"))
