"""Ingest trades from a stream of JSON messages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.clock import day_of
from deskwatch.operators.feed import judge_messages, typed_trades
from deskwatch.schemas import (
    DATE,
    INPUT_SCHEMAS,
    LONG,
    TEXT,
    TRADE_SCHEMA,
    build_schema,
)
from deskwatch.sources.files import Location
from deskwatch.sources.scratch import cached
from deskwatch.streaming.job import StreamJob
from deskwatch.streaming.tables import UpsertTable

_MAX_BATCH_ID = 2**63 - 1


class TradeIngest(StreamJob):
    """Parses and validates messages, storing valid ones as trades and quarantining the rest.

    Valid messages are deduplicated by trade, keeping the lowest message ID regardless of arrival
    order. The table's precedence enforces this, so the job needs no state or lookups.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.trades = UpsertTable(
            folder / "trades",
            build_schema(TRADE_SCHEMA, message_id=LONG, trade_date=DATE),
            "trade_date",
            key=["trade_id"],
            precedence=F.bitwise_not("message_id"),
        )
        self.quarantine = UpsertTable(
            folder / "quarantine",
            build_schema(
                INPUT_SCHEMAS["trade_messages"], reasons=TEXT, received_date=DATE
            ),
            "received_date",
            key=["message_id"],
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return judge_messages(messages).withColumn(
            "received_date", day_of("received_at")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("reasons") == ""
        with cached(batch_df):
            self.trades.upsert(
                typed_trades(batch_df.filter(is_valid), keep=["message_id"]), batch_id
            )
            self.quarantine.upsert(batch_df.filter(~is_valid), batch_id)

    def result(self) -> DataFrame:
        return self.trades.rows().drop("trade_date")

    def trades_on(self, trade_date: date) -> DataFrame:
        """Return the result for one date, merging only the versions of that date's trade IDs."""
        stored_table = self.trades.stored
        trades = self.trades.lookup(
            stored_table.read([trade_date]), _MAX_BATCH_ID, stored_table.days()
        )
        return trades.filter(F.col("trade_date") == trade_date).drop("trade_date")
