"""Input table schemas and shared grouping keys.

Timestamps are in exchange local time, without a time zone. All monetary values are decimals.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 2)
MONEY = DecimalType(16, 2)
WIDE_MONEY = DecimalType(38, 2)

BUY = "BUY"
SELL = "SELL"
SIDES = (BUY, SELL)
MAX_NAME_LENGTH = 20
MAX_BREACH_TYPE_LENGTH = 30

TRADER_DAY_KEY = ["trade_date", "trader_id"]
POSITION_KEY = ["trade_date", "trader_id", "symbol"]
HOLDING_KEY = ["trader_id", "symbol"]
REPORT_KEY = ["report_date", "trader_id", "symbol"]
TIME_ORDER = ["trade_ts", "trade_id"]


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRADE_SCHEMA = build_schema(
    trade_id=TEXT,
    symbol=TEXT,
    trader_id=TEXT,
    trade_type=TEXT,
    quantity=INT,
    price=PRICE,
    trade_value=MONEY,
    trade_ts=TIMESTAMP,
)
RAW_TRADE_SCHEMA = build_schema(**dict.fromkeys(TRADE_SCHEMA.names, TEXT))

BREACH_SCHEMA = build_schema(
    trade_id=TEXT,
    symbol=TEXT,
    trader_id=TEXT,
    breach_type=TEXT,
    breach_value=MONEY,
    threshold=MONEY,
)
DATED_BREACH_SCHEMA = build_schema(build_schema(trade_date=DATE), BREACH_SCHEMA)

PNL_SCHEMA = build_schema(
    report_date=DATE,
    trader_id=TEXT,
    symbol=TEXT,
    total_bought=MONEY,
    total_sold=MONEY,
    net_pnl=MONEY,
    trade_count=INT,
)
REPORT_SCHEMA = build_schema(PNL_SCHEMA, breach_count=INT)

INPUT_SCHEMAS = {
    "trades": build_schema(TRADE_SCHEMA, created_at=TIMESTAMP),
    "breach_log": build_schema(
        build_schema(breach_id=LONG), BREACH_SCHEMA, flagged_at=TIMESTAMP
    ),
    "stored_reports": build_schema(
        build_schema(report_id=LONG), REPORT_SCHEMA, generated_at=TIMESTAMP
    ),
    "trade_feed": build_schema(
        build_schema(feed_id=LONG, batch_id=LONG),
        RAW_TRADE_SCHEMA,
        received_at=TIMESTAMP,
    ),
    "trade_messages": build_schema(
        message_id=LONG, received_at=TIMESTAMP, payload=TEXT
    ),
    "trade_corrections": build_schema(
        correction_id=LONG,
        trade_id=TEXT,
        correction_type=TEXT,
        quantity=INT,
        price=PRICE,
        trade_value=MONEY,
        trade_ts=TIMESTAMP,
        corrected_at=TIMESTAMP,
    ),
    "breach_reviews": build_schema(
        review_id=LONG, breach_id=LONG, reviewed_at=TIMESTAMP, upheld=BOOLEAN
    ),
    "risk_limits": build_schema(
        limit_id=LONG,
        trader_id=TEXT,
        breach_type=TEXT,
        threshold=MONEY,
        valid_from=DATE,
    ),
    "traders": build_schema(trader_id=TEXT, desk=TEXT, supervisor_id=TEXT),
    "instruments": build_schema(
        symbol=TEXT, sector=TEXT, price_low=PRICE, price_high=PRICE
    ),
    "events": build_schema(event_id=LONG, ts=TIMESTAMP, user_id=LONG),
}
