"""OHLCV bars per symbol, used as intraday marks for positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.clock import HOUR, MINUTE, floor_time, micros_between
from deskwatch.schemas import (
    DATE,
    INPUT_SCHEMAS,
    LONG,
    PRICE,
    TEXT,
    TIMESTAMP,
    TIME_ORDER,
    build_schema,
)
from deskwatch.sources.files import Location
from deskwatch.sources.inputs import with_trade_date
from deskwatch.streaming.job import StreamJob
from deskwatch.streaming.tables import AppendTable, UpsertTable

_BAR_KEY = ["trade_date", "symbol", "bar_start"]
_TICK_SCHEMA = build_schema(trade_ts=TIMESTAMP, trade_id=TEXT, price=PRICE)
_BAR_SCHEMA = build_schema(
    trade_date=DATE,
    symbol=TEXT,
    bar_start=TIMESTAMP,
    open=_TICK_SCHEMA,
    high_price=PRICE,
    low_price=PRICE,
    close=_TICK_SCHEMA,
    volume=LONG,
    trade_count=LONG,
)


class SymbolBars(StreamJob):
    """Maintains bars of ``width`` microseconds and routes late trades to a separate table.

    A trade is late if it was stored more than ``max_delay`` after its execution. Unlike a
    watermark, this check is independent of arrival order, so the bars are deterministic.
    """

    def __init__(
        self, folder: Location, width: int = 5 * MINUTE, max_delay: int = HOUR
    ):
        super().__init__(folder)
        self.width = width
        self.max_delay = max_delay
        self.bars = UpsertTable(folder / "bars", _BAR_SCHEMA, "trade_date", _BAR_KEY)
        late_trade_schema = build_schema(INPUT_SCHEMAS["trades"], trade_date=DATE)
        self.too_late = AppendTable(
            folder / "too_late", late_trade_schema, "trade_date"
        )

    def transform(self, trades: DataFrame) -> DataFrame:
        return with_trade_date(trades)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        delay = micros_between("trade_ts", "created_at")
        is_on_time = delay.isNull() | (delay <= self.max_delay)
        self.too_late.append(batch.filter(~is_on_time), batch_id)

        is_valid = (F.col("price") > 0) & (F.col("quantity") > 0)
        new_bars = self._single_trade_bars(batch.filter(is_on_time & is_valid))
        self.bars.upsert(self.bars.added_up(new_bars, batch_id, _merge_bars), batch_id)

    def _single_trade_bars(self, trades: DataFrame) -> DataFrame:
        tick = F.struct(*TIME_ORDER, "price")
        return trades.select(
            "trade_date",
            "symbol",
            floor_time("trade_ts", self.width).alias("bar_start"),
            tick.alias("open"),
            F.col("price").alias("high_price"),
            F.col("price").alias("low_price"),
            tick.alias("close"),
            F.col("quantity").alias("volume"),
            F.lit(1).alias("trade_count"),
        )

    def result(self) -> DataFrame:
        return self.bars.rows().select(
            "symbol",
            "bar_start",
            F.col("open.price").alias("open_price"),
            "high_price",
            "low_price",
            F.col("close.price").alias("close_price"),
            "volume",
            "trade_count",
        )


def _merge_bars(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_BAR_KEY).agg(
        F.min("open").alias("open"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max("close").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
    )
