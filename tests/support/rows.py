"""Factories for test rows and DataFrames. All traders, symbols and trades are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskwatch.schemas import BUY, INPUT_SCHEMAS, TRADE_SCHEMA
from deskwatch.sources.inputs import with_trade_date

DAY = date(2024, 6, 14)
NEXT_DAY = date(2024, 6, 15)


def make_timestamp(time_of_day: str, day: date = DAY) -> datetime:
    return datetime.fromisoformat(f"{day} {time_of_day}")


def make_trade(
    number: int, side: str = BUY, quantity: int = 1, price: str = "100", **overrides
) -> dict:
    """Build a trade. By default, trade 1 is at 10:00 and each later ``number`` adds one minute."""
    return {
        "trade_id": f"#{number:03}",
        "symbol": "ACME",
        "trader_id": "T1",
        "trade_type": side,
        "quantity": quantity,
        "price": Decimal(price),
        "trade_value": Decimal(price) * quantity,
        "trade_ts": make_timestamp("10:00") + timedelta(minutes=number - 1),
        "created_at": None,
        **overrides,
    }


def shift_to_next_day(row: dict) -> dict:
    return {**row, "trade_ts": row["trade_ts"] + timedelta(days=1)}


def make_triple_breach_trades() -> list[dict]:
    """Build eleven trades, the last of which breaches all three rules."""
    return [
        *(make_trade(number, BUY, 500) for number in range(1, 11)),
        make_trade(11, BUY, 2000, "3000"),
    ]


def make_raw_trade(number: int, **overrides) -> dict:
    """Build a raw feed record with the eight trade fields as strings."""
    return {
        **{name: str(make_trade(number)[name]) for name in TRADE_SCHEMA.names},
        **overrides,
    }


def make_breach_log_entry(breach_id: int, trade_id: str | None, **overrides) -> dict:
    defaults = {"symbol": "ACME", "trader_id": "T1", "breach_type": "position_limit"}
    return {"breach_id": breach_id, "trade_id": trade_id, **defaults, **overrides}


def make_correction(
    number: int, trade_id: str | None, kind: str | None, **overrides
) -> dict:
    """Build a correction. By default, ``corrected_at`` increases with ``number``."""
    defaults = {
        "correction_id": number,
        "corrected_at": make_timestamp("18:00") + timedelta(minutes=number),
    }
    return {**defaults, "trade_id": trade_id, "correction_type": kind, **overrides}


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(rows: Iterable[dict], schema: StructType) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def table(name: str, rows: Iterable[dict] = ()) -> DataFrame:
    return make_df(rows, INPUT_SCHEMAS[name])


def make_trades_df(rows: Iterable[dict]) -> DataFrame:
    return with_trade_date(table("trades", rows))


def make_feed_rows(*batches: Iterable[dict]) -> list[dict]:
    """Flatten batches into feed rows. Both ids start at 1; ``feed_id`` is unique across batches."""
    rows = [
        {**row, "batch_id": n} for n, batch in enumerate(batches, 1) for row in batch
    ]
    return [
        {**row, "feed_id": n, "received_at": make_timestamp("17:00")}
        for n, row in enumerate(rows, 1)
    ]


def make_feed_df(*batches: Iterable[dict]) -> DataFrame:
    return table("trade_feed", make_feed_rows(*batches))
