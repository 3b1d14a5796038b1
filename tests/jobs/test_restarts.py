"""Test that restarting an interrupted job with changed input produces the same tables as a fresh run."""

from datetime import date

import pytest

from deskwatch.jobs.close import close_corrections, close_days
from deskwatch.jobs.report import backfill_reports
from deskwatch.schemas import BUY
from deskwatch.sources.constraints import ConstraintViolation
from tests.support.compare import collect_column, values
from tests.support.rows import (
    make_timestamp,
    make_correction,
    table,
    make_trade,
    make_trades_df,
)
from tests.support.stops import stopped_at_move


def june(day: int) -> date:
    return date(2024, 6, day)


def large_trade(trade_number: int, day: int, quantity: int = 6000) -> dict:
    return make_trade(
        trade_number, BUY, quantity, trade_ts=make_timestamp("10:00", june(day))
    )


INITIAL_TRADES = [
    large_trade(1, 11),
    large_trade(2, 12),
    large_trade(3, 13),
    large_trade(4, 14),
]
# Changes to already processed days: an insert on June 11, an update on June 12 and a delete on June 13.
LATE_TRADES = [
    large_trade(5, 10),
    large_trade(1, 11),
    large_trade(6, 11),
    large_trade(2, 12, 7000),
    large_trade(4, 14),
]
EXPECTED_BREACHES = [
    (june(10), 6000),
    (june(11), 12_000),
    (june(12), 7000),
    (june(14), 6000),
]


def test_restarted_backfill_reflects_changed_input(warehouse):
    with stopped_at_move("/pnl_report/_pending", after=1):
        backfill_reports(
            warehouse,
            make_trades_df(INITIAL_TRADES),
            table("breach_log"),
            days_per_step=3,
        )
    backfill_reports(warehouse, make_trades_df(LATE_TRADES), table("breach_log"))
    expected = [(day, 100 * quantity) for day, quantity in EXPECTED_BREACHES]
    assert values(warehouse.reports.read(), "report_date", "total_bought") == expected
    assert warehouse.exports.names() == [f"pnl_{day}" for day, _ in EXPECTED_BREACHES]


def test_restarted_close_loads_new_trades_and_rejects_modified_trades(warehouse):
    with stopped_at_move("/pnl_report/_pending"):
        close_days(warehouse, make_trades_df([large_trade(1, 11)]), "friday")
    with pytest.raises(ConstraintViolation, match="stored already"):
        close_days(warehouse, make_trades_df([large_trade(1, 11, 7)]), "friday")
    close_days(warehouse, make_trades_df(LATE_TRADES), "friday")
    assert (
        values(warehouse.breach_log.read(), "trade_date", "breach_value")
        == EXPECTED_BREACHES
    )
    expected = [(day, 100 * quantity, 1) for day, quantity in EXPECTED_BREACHES]
    reports_df = warehouse.reports.read()
    assert values(reports_df, "report_date", "total_bought", "breach_count") == expected


def test_corrections_reprocess_only_affected_days(warehouse):
    close_days(warehouse, make_trades_df(INITIAL_TRADES), "week")
    unaffected_files = warehouse.reports.read([june(14)]).inputFiles()
    date_amendment = make_correction(
        1, "#001", "AMEND", trade_ts=make_timestamp("09:00", june(12))
    )
    corrections_df = table(
        "trade_corrections", [date_amendment, make_correction(2, "#003", "CANCEL")]
    )
    with stopped_at_move("/pnl_report/_pending"):
        close_corrections(warehouse, corrections_df)
    close_corrections(warehouse, corrections_df)
    assert collect_column(warehouse.breach_log.read(), "trade_id") == ["#002", "#004"]
    report_rows = values(
        warehouse.reports.read(), "report_date", "trade_count", "breach_count"
    )
    assert report_rows == [(june(12), 2, 1), (june(14), 1, 1)]
    assert warehouse.exports.names() == [f"pnl_{june(12)}", f"pnl_{june(14)}"]
    assert warehouse.reports.read([june(14)]).inputFiles() == unaffected_files
