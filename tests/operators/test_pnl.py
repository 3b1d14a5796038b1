from decimal import Decimal

import pytest

from deskwatch.operators import pnl
from deskwatch.schemas import BUY, SELL
from tests.support.compare import collect_column, values
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    make_timestamp,
    make_breach_log_entry,
    shift_to_next_day,
    table,
    make_trade,
    make_trades_df,
)

EMPTY_BREACH_LOG = ()


def report(trades, breach_log=EMPTY_BREACH_LOG):
    return pnl.build_daily_report(
        make_trades_df(trades), table("breach_log", breach_log)
    )


def test_pnl_is_net_cash_flow_and_missing_side_defaults_to_zero():
    trades = [
        make_trade(1, BUY, 3, "0.10"),
        make_trade(2, SELL, 1, "0.70"),
        shift_to_next_day(make_trade(3, BUY, 2)),
    ]
    assert values(report(trades)) == [
        (DAY, "T1", "ACME", Decimal("0.30"), Decimal("0.70"), Decimal("0.40"), 2, 0),
        (NEXT_DAY, "T1", "ACME", 200, 0, -200, 1, 0),
    ]


def test_breaches_are_counted_by_trade_date_and_logged_trader_and_symbol():
    trades = [
        make_trade(1),
        make_trade(2, symbol="OTHER"),
        shift_to_next_day(make_trade(3)),
    ]
    breach_log = [
        make_breach_log_entry(1, "#001", flagged_at=make_timestamp("09:00", NEXT_DAY)),
        make_breach_log_entry(2, "#001"),
        make_breach_log_entry(3, "#001", symbol="OTHER", breach_type="manual"),
        make_breach_log_entry(4, "#001", trader_id="never traded"),
        make_breach_log_entry(5, None),
        make_breach_log_entry(6, "unknown"),
    ]
    assert values(
        report(trades, breach_log), "report_date", "symbol", "breach_count"
    ) == [
        (DAY, "ACME", 2),
        (DAY, "OTHER", 1),
        (NEXT_DAY, "ACME", 0),
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_decimal_overflow_in_total_raises(configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    trades = [make_trade(n, trade_value=Decimal("99999999999999.99")) for n in (1, 2)]
    with pytest.raises(Exception, match="does not fit"):
        report(trades).collect()


def test_leaderboard_keeps_top_15_and_breaks_ties_by_trader_id():
    trades = [
        make_trade(n, SELL, max(20 - n, 6), trader_id=f"T{n:02}")
        for n in range(20, 0, -1)
    ]
    top_pnl_df = pnl.get_top_pnl_rows(report(trades))
    assert values(top_pnl_df, "place", "trader_id") == [
        (n, f"T{n:02}") for n in range(1, 16)
    ]


def test_format_leaderboard_pads_by_code_points_without_truncating():
    trades = [
        make_trade(1, BUY, 1, "1234567.80", symbol="\U0001d538Ü"),
        make_trade(2, SELL, 1000, "9999999999.99", trader_id="a long trader name"),
    ]
    leaderboard = pnl.build_leaderboard(pnl.get_top_pnl_rows(report(trades)))
    assert pnl.format_leaderboard(leaderboard).splitlines() == [
        "  trader     symbol               net PnL   trades   breaches",
        "  a long trader name ACME         9,999,999,999,990.00        1          0",
        "  T1         \U0001d538Ü             -1,234,567.80        1          0",
    ]


def test_reconciliation_distinguishes_all_four_statuses():
    trades = [
        make_trade(n, SELL, symbol=symbol)
        for n, symbol in enumerate(["same", "null", "new"])
    ]
    stored_pnl_by_symbol = {"same": 100, "null": None, "gone": 5}
    stored_reports = [
        {
            "report_date": DAY,
            "trader_id": "T1",
            "symbol": symbol,
            "net_pnl": net_pnl,
            "trade_count": 1,
        }
        for symbol, net_pnl in stored_pnl_by_symbol.items()
    ]
    trades.append(shift_to_next_day(make_trade(9)))
    result_df = pnl.reconcile_reports(
        table("stored_reports", stored_reports), make_trades_df(trades)
    )
    assert set(collect_column(result_df, "report_date")) == {DAY}
    assert dict(values(result_df, "symbol", "status")) == {
        "same": "agrees",
        "null": "differs",
        "new": "missing",
        "gone": "unfounded",
    }
