"""Trade extracts for downstream consumers: the audit blotter and trader summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from deskwatch.operators.ordered import with_row_number
from deskwatch.operators.sketches import build_daily_trader_sketches
from deskwatch.schemas import DATE, LONG, TEXT, TIME_ORDER, TRADE_SCHEMA, build_schema
from deskwatch.sources.day_table import DatePartitionedTable
from deskwatch.sources.files import Location

BLOTTER_SCHEMA = build_schema(build_schema(trade_date=DATE, line_no=LONG), TRADE_SCHEMA)
TRADER_SUMMARY_SCHEMA = build_schema(
    trade_date=DATE, symbol=TEXT, trade_count=LONG, traders=BinaryType()
)


def write_blotter(trades: DataFrame, folder: Location) -> DatePartitionedTable:
    """Write trades partitioned by date, in time order and with consecutive line numbers per day.

    A large partition spans several files. Reading them in file name order preserves the row order.
    """
    blotter = DatePartitionedTable(
        folder, BLOTTER_SCHEMA, "trade_date", sort_by=["line_no"]
    )
    blotter_rows = trades.select("trade_date", *TRADE_SCHEMA.names)
    blotter.replace_days(
        with_row_number(blotter_rows, ["trade_date"], TIME_ORDER, "line_no")
    )
    return blotter


def write_trader_summaries(trades: DataFrame, folder: Location) -> DatePartitionedTable:
    """Write a compact trader sketch per day and symbol, for use by ``estimate_active_traders``."""
    summaries = DatePartitionedTable(folder, TRADER_SUMMARY_SCHEMA, "trade_date")
    summaries.replace_days(build_daily_trader_sketches(trades))
    return summaries
