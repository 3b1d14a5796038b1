"""Tests for the database jobs, run against an embedded database."""

from collections.abc import Iterator

import pytest
from py4j.protocol import Py4JJavaError
from deskwatch.schemas import TRADE_SCHEMA
from deskwatch.sources.database import (
    TIME_COLUMN_SETTING,
    URL_SETTING,
    Database,
    embedded_database,
)
from tests.support.compare import values
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    make_timestamp,
    make_breach_log_entry,
    table,
    make_trade,
    make_trades_df,
)


@pytest.fixture
def database(spark, configure) -> Iterator[Database]:
    with embedded_database(spark) as embedded_db:
        configure(URL_SETTING, embedded_db.url)
        configure(TIME_COLUMN_SETTING, "timestamp")
        db = Database.configured(spark)
        db.create_tables()
        yield db


def test_read_trades_filters_by_date_with_microsecond_precision(database):
    same_day_trades = [
        make_trade(1, price="0.01", symbol="é ", trade_ts=make_timestamp("00:00")),
        make_trade(2, symbol="", trade_ts=make_timestamp("23:59:59.999999")),
    ]
    database.append_trades(
        make_trades_df(
            [
                *same_day_trades,
                make_trade(3, trade_ts=make_timestamp("00:00", NEXT_DAY)),
            ]
        )
    )
    actual = database.read_trades(DAY)
    assert values(actual, *TRADE_SCHEMA.names) == values(
        make_trades_df(same_day_trades), *TRADE_SCHEMA.names
    )


def test_database_rejects_constraint_violations(database):
    database.append_trades(make_trades_df([make_trade(1)]))
    for invalid_trade in (make_trade(1), make_trade(2, "BUY ")):
        with pytest.raises(Py4JJavaError, match="constraint"):
            database.append_trades(make_trades_df([invalid_trade]))
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.append_breaches(
            table("breach_log", [make_breach_log_entry(1, "#001 ")])
        )
    report_key = {"report_date": DAY, "trader_id": "T1", "symbol": "ACME"}
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.append_report(
            table("stored_reports", [report_key, {**report_key, "net_pnl": 1}]), DAY
        )
