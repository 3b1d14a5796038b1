"""Test built-in queries on small boundary-case inputs against hand-computed results."""

from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal

import pytest

from deskwatch.limits import POSITION_LIMIT
from deskwatch.plans.catalog import discover_queries
from deskwatch.schemas import BUY, SELL
from tests.support.awkward import write_tables
from tests.support.compare import assert_rows_close, values
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    make_timestamp,
    make_breach_log_entry,
    shift_to_next_day,
    make_trade,
)

CAP = 5_000_000
CENT = Decimal("0.01")
JUNE = date(2024, 6, 1)
DESKS = [{"trader_id": trader_id, "desk": "Cash"} for trader_id in ("T1", "T2", "T3")]


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    def run_query(query_name: str, **tables: list[dict]) -> list[tuple]:
        write_tables(tmp_path, tables)
        return values(discover_queries()[query_name](spark, str(tmp_path)))

    return run_query


def june_date(day: int) -> date:
    return date(2024, 6, day)


def on(day: int, row: dict) -> dict:
    return {**row, "trade_ts": row["trade_ts"].replace(day=day)}


def test_limit_history(run):
    limit_key = {"trader_id": "T1", "breach_type": POSITION_LIMIT}
    limit_changes = [
        {**limit_key, "limit_id": n, "valid_from": june_date(day), "threshold": limit}
        for n, (day, limit) in enumerate([(1, 1), (1, 7), (2, 7), (3, None), (4, 5000)])
    ]
    assert [row[2:] for row in run("limit_history", risk_limits=limit_changes)] == [
        (june_date(1), june_date(3), 7),
        (june_date(3), None, 5000),
    ]


def test_carried_position_breaches(run):
    trades = [
        make_trade(1, BUY, 5000),
        make_trade(2),
        make_trade(3, symbol="OTHER"),
        make_trade(4, SELL),
    ]
    assert run(
        "carried_position_breaches", trades=list(map(on, [3, 4, 7, 8], trades))
    ) == [
        (june_date(4), "T1", "ACME", 5001, 1),
        (june_date(7), "T1", "ACME", 5001, 0),
    ]


def test_symbol_concentration(run):
    trade_specs = [
        ("T1", BUY, 2),
        ("T3", BUY, 4),
        ("T2", SELL, 4),
        ("T4", BUY, 9),
        ("T4", SELL, 9),
    ]
    trades = [
        make_trade(n, side, qty, trader_id=trader_id)
        for n, (trader_id, side, qty) in enumerate(trade_specs)
    ]
    expected = [(DAY, "ACME", 3, 6, 4, "T2", 0.4, 0.36)]
    assert_rows_close(run("symbol_concentration", trades=trades), expected)


def test_breach_log_integrity(run):
    breach_log = [
        make_breach_log_entry(
            1, "#001", flagged_at=make_timestamp("10:00"), breach_value=6, threshold=5
        ),
        make_breach_log_entry(2, None, breach_type="manual"),
        make_breach_log_entry(3, "#999", breach_value=5, threshold=5),
        make_breach_log_entry(
            4,
            "#001",
            symbol="acme",
            trader_id="T1 ",
            flagged_at=make_timestamp("09:59:59.999999"),
        ),
    ]
    assert [
        row[:2]
        for row in run(
            "breach_log_integrity", trades=[make_trade(1)], breach_log=breach_log
        )
    ] == [
        (2, "unknown_type"),
        (3, "not_above_threshold"),
        (3, "orphan"),
        (4, "flagged_before_trade"),
        (4, "symbol_mismatch"),
        (4, "trader_mismatch"),
    ]


def test_breach_log_reconciliation(run):
    trades = [make_trade(n, BUY, 5000 + (n < 4), symbol=str(n)) for n in range(1, 5)]
    breach_specs = [("#001", 5001), ("#001", 9), ("#002", 9), ("#004", 5000), (None, 9)]
    breach_log = [
        make_breach_log_entry(n, trade_id, breach_value=value)
        for n, (trade_id, value) in enumerate(breach_specs)
    ]
    assert run("breach_log_reconciliation", trades=trades, breach_log=breach_log) == [
        ("#001", POSITION_LIMIT, 2, 5001, "agrees"),
        ("#002", POSITION_LIMIT, 1, 5001, "differs"),
        ("#003", POSITION_LIMIT, 0, 5001, "unlogged"),
        ("#004", POSITION_LIMIT, 1, None, "unfounded"),
    ]


def test_breach_evidence(run):
    same_ts_trade = make_trade(70, SELL, 2, "-100", trade_ts=make_timestamp("11:00"))
    trades = [
        make_trade(1, BUY, 50),
        make_trade(2, symbol="OTHER"),
        make_trade(61, BUY, 7),
        same_ts_trade,
        make_trade(62),
    ]
    breach_log = [
        make_breach_log_entry(1, "#061", trader_id="wrong"),
        make_breach_log_entry(2, "#999"),
    ]
    assert run("breach_evidence", trades=trades, breach_log=breach_log) == [
        (1, "#061", "T1", "ACME", make_timestamp("11:00"), 3, 1000, 55)
    ]


def test_repeat_offender_streaks(run):
    trades = [on(day, make_trade(day)) for day in (3, 4, 10, 11, 12, 13)]
    breach_log = [
        make_breach_log_entry(n, f"#{day:03}")
        for n, day in enumerate([3, 3, 4, 10, 12, 13])
    ]
    assert run("repeat_offender_streaks", trades=trades, breach_log=breach_log) == [
        ("T1", june_date(3), june_date(10), 3, 3)
    ]


def test_review_backlog(run):
    breach_specs = [("T1", "10:00"), ("T2", "10:00"), ("T2", "09:00"), ("T2", "08:00")]
    breach_log = [
        make_breach_log_entry(
            n, None, trader_id=trader_id, flagged_at=make_timestamp(time)
        )
        for n, (trader_id, time) in enumerate(breach_specs)
    ]
    review_specs = [
        (0, "11:00", False),
        (0, "15:00", True),
        (1, "14:00", False),
        (2, "12:00", None),
    ]
    reviews = [
        {
            "review_id": n,
            "breach_id": breach_id,
            "reviewed_at": make_timestamp(time),
            "upheld": upheld,
        }
        for n, (breach_id, time, upheld) in enumerate(review_specs)
    ]
    assert run(
        "review_backlog", breach_log=breach_log, breach_reviews=reviews, traders=DESKS
    ) == [("Cash", POSITION_LIMIT, 1, 1, 2, make_timestamp("08:00"), 2.5)]


def test_valuation_mismatches(run):
    booked_values = [CAP, CAP + CENT, CAP - CENT]
    trades = [
        make_trade(n, BUY, 50_000, trade_value=value)
        for n, value in enumerate(booked_values)
    ]
    assert run("valuation_mismatches", trades=trades) == [
        ("#001", "T1", "ACME", CAP + CENT, CAP, CENT, True),
        ("#002", "T1", "ACME", CAP - CENT, CAP, -CENT, False),
    ]


def test_price_band_outliers(run):
    trades = [
        make_trade(n, price=price)
        for n, price in enumerate(["9.99", "10", "20", "20.01"])
    ]
    trades += [make_trade(4, symbol="OPEN"), make_trade(5, symbol="acme")]
    instruments = [
        {"symbol": "ACME", "price_low": 10, "price_high": 20},
        {"symbol": "OPEN"},
    ]
    outliers = run("price_band_outliers", trades=trades, instruments=instruments)
    findings = {trade_id: finding for trade_id, *_, finding in outliers}
    assert findings == {"#000": "below", "#003": "above", "#005": "unlisted"}


def test_double_booked_trades(run):
    booking_times = [
        None,
        make_timestamp("12:00"),
        make_timestamp("11:00"),
        make_timestamp("11:00"),
    ]
    trades = [
        make_trade(n, trade_ts=make_timestamp("10:00"), created_at=ts)
        for n, ts in enumerate(booking_times)
    ]
    trades.append(make_trade(4, trade_ts=make_timestamp("10:00:00.000001")))
    assert run("double_booked_trades", trades=trades) == [
        (trade_id, "#002", "T1", "ACME", 100, 4)
        for trade_id in ("#000", "#001", "#003")
    ]


def test_booking_delay_profile(run):
    micros_to_midnight = 14 * 3600 * 10**6
    trades = [
        make_trade(
            n,
            trade_ts=make_timestamp("10:00"),
            created_at=make_timestamp("10:00") + timedelta(microseconds=delay),
        )
        for n, delay in enumerate([-5, 3, micros_to_midnight - 1, micros_to_midnight])
    ]
    assert run(
        "booking_delay_profile",
        trades=[*trades, make_trade(8), shift_to_next_day(make_trade(9))],
    ) == [
        (DAY, 5, 1, 1, 3, micros_to_midnight, micros_to_midnight),
        (NEXT_DAY, 1, 1, 0, None, None, None),
    ]


def test_split_order_alerts(run):
    trade_specs = [
        (1, "A", CAP),
        (10, "A", CENT),
        (21, "B", CAP),
        (31, "B", 1),
        (41, "C", CAP - 1),
    ]
    trade_specs += [(42, "C", 1), (43, "C", CAP + 1)]
    trades = [
        make_trade(n, symbol=symbol, trade_value=value)
        for n, symbol, value in trade_specs
    ]
    assert run("split_order_alerts", trades=trades) == [
        (DAY, "T1", "A", BUY, make_timestamp("10:09"), CAP + CENT, 2)
    ]


def test_closing_price_alerts(run):
    closing_trades = {
        "A": (BUY, "102"),
        "B": (BUY, "101.99"),
        "C": (SELL, "102"),
        "D": (SELL, "98"),
    }
    trades = [
        make_trade(n, symbol=symbol, trader_id="T2")
        for n, symbol in enumerate(closing_trades)
    ]
    for n, (symbol, (side, price)) in enumerate(closing_trades.items(), 10):
        trades.append(make_trade(n, side, 5, price, symbol=symbol))
    assert run("closing_price_alerts", trades=trades) == [
        (DAY, "A", "T1", "#010", 5, 102, 100),
        (DAY, "D", "T1", "#013", -5, 98, 100),
    ]


def test_off_hours_activity(run):
    trade_times = ["09:14:59.999999", "09:15", "15:30", "15:30:00.000001"]
    trades = [
        make_trade(n, price="-7", trade_ts=make_timestamp(time))
        for n, time in enumerate(trade_times)
    ]
    trades.append(make_trade(9, trader_id="T2"))
    assert run("off_hours_activity", trades=trades) == [(DAY, "T1", 1, 1, 14, 4)]


def test_trader_scorecard(run):
    trades = [
        make_trade(1, SELL, 3),
        shift_to_next_day(make_trade(2, BUY, 2)),
        make_trade(3, SELL, trader_id="T2"),
    ]
    trades += [make_trade(4, trader_id="T3"), make_trade(5, SELL, trader_id="T3")]
    breach_log = [
        make_breach_log_entry(1, "#003"),
        make_breach_log_entry(2, "#003"),
        make_breach_log_entry(3, None),
    ]
    assert run(
        "trader_scorecard", trades=trades, breach_log=breach_log, traders=DESKS
    ) == [
        (JUNE, "T1", "Cash", 2, 2, 500, 100, 1, 1, 1),
        (JUNE, "T2", "Cash", 1, 1, 100, 100, 1, 0, 1),
        (JUNE, "T3", "Cash", 1, 2, 200, 0, 0, 0, 3),
    ]


def test_pnl_rollup(run):
    trades = [
        make_trade(1),
        make_trade(2, SELL, 3, symbol="NEW"),
        make_trade(3, trader_id="gone"),
    ]
    instruments = [{"symbol": "ACME", "sector": "Tools"}]
    assert run("pnl_rollup", trades=trades, traders=DESKS, instruments=instruments) == [
        ("desk", JUNE, "Cash", None, 100, 300, 200, 2, 1),
        ("desk", JUNE, "unknown", None, 100, 0, -100, 1, 1),
        ("month", JUNE, None, None, 200, 300, 100, 3, 2),
        ("sector", JUNE, "Cash", "Tools", 100, 0, -100, 1, 1),
        ("sector", JUNE, "Cash", "unknown", 0, 300, 300, 1, 1),
        ("sector", JUNE, "unknown", "Tools", 100, 0, -100, 1, 1),
        ("total", None, None, None, 200, 300, 100, 3, 2),
    ]


def test_pnl_drawdown(run):
    trades = [
        on(3, make_trade(1)),
        on(4, make_trade(2, SELL, 4)),
        on(7, make_trade(3, BUY, 2)),
    ]
    assert run("pnl_drawdown", trades=trades) == [
        ("T1", june_date(3), -100, -100, 0, 100),
        ("T1", june_date(4), 400, 300, 300, 0),
        ("T1", june_date(7), -200, 100, 300, 200),
    ]


def test_pnl_attribution_includes_trades_at_zero_and_negative_prices(run):
    trades = [
        on(2, make_trade(1, BUY, 3, "-1", trader_id="T2")),
        on(3, make_trade(2, BUY, 100, "0")),
        on(3, make_trade(3, SELL, 100, "10")),
        on(4, make_trade(4, BUY, 1, "12", trader_id="T2")),
        on(5, make_trade(5, SELL, 2, "0", trader_id="T2")),
    ]
    result = run("pnl_attribution", trades=trades)
    assert result == [
        (june_date(2), "T2", 0, 3, 3),
        (june_date(3), "T1", 0, 1000, 1000),
        (june_date(3), "T2", 30, 0, 30),
        (june_date(4), "T2", 6, 0, 6),
        (june_date(5), "T2", 0, -24, -24),
    ]
    final_value, cost = 2 * 12, -3 + 12
    assert sum(row[4] for row in result if row[1] == "T2") == final_value - cost


def test_vwap_slippage(run):
    trades = [
        make_trade(1, BUY, 1, "10"),
        make_trade(2, BUY, 3, "30"),
        make_trade(3, SELL, 4, "15"),
    ]
    assert run(
        "vwap_slippage",
        trades=[*trades, make_trade(4, BUY, 9, "0"), make_trade(5, BUY, -1)],
    ) == [
        (DAY, "T1", "ACME", BUY, 4, 25, 20, 1.25),
        (DAY, "T1", "ACME", SELL, 4, 15, 20, 0.75),
    ]


def test_supervisor_rollup(run):
    supervisors = {"T1": "T2", "T2": "T3", "T3": "T2", "T4": "gone"}
    traders = [
        {"trader_id": trader_id, "supervisor_id": supervisor_id}
        for trader_id, supervisor_id in supervisors.items()
    ]
    trades = [
        make_trade(1),
        make_trade(2, SELL, 3, trader_id="T3"),
        make_trade(3, trader_id="gone"),
    ]
    breach_log = [make_breach_log_entry(1, None)]
    assert run(
        "supervisor_rollup", traders=traders, trades=trades, breach_log=breach_log
    ) == [
        ("T1", 1, 1, -100, 1),
        ("T2", 3, 2, 200, 1),
        ("T3", 3, 2, 200, 1),
        ("T4", 1, 0, 0, 0),
    ]
