from datetime import timedelta

from deskwatch.jobs.archive import Archive, archive_history, archive_totals
from deskwatch.jobs.load import load_trades
from deskwatch.schemas import BUY, SELL
from tests.support.compare import values
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    make_breach_log_entry,
    shift_to_next_day,
    table,
    make_trade,
    make_trades_df,
)
from tests.support.stops import stopped_at_move


def test_no_lost_or_duplicate_rows_after_crash_late_trade_and_later_cutoff(
    warehouse, folder
):
    trades = make_trades_df(
        [make_trade(1, BUY, 5), shift_to_next_day(make_trade(2, SELL, 2))]
    )
    warehouse.import_trades(trades)
    log_entries = [
        make_breach_log_entry(1, "#001"),
        make_breach_log_entry(2, "#002"),
        make_breach_log_entry(3, None),
    ]
    warehouse.import_breach_log(table("breach_log", log_entries), trades)
    report = {"report_id": 1, "report_date": DAY, "trader_id": "T1", "symbol": "ACME"}
    warehouse.import_reports(table("stored_reports", [report]))

    archive = Archive(folder / "archive")
    with stopped_at_move("/warehouse/pnl_report/_pending"):
        archive_history(warehouse, archive, NEXT_DAY)
    load_trades(warehouse, make_trades_df([make_trade(3)]), "late")
    archive_history(warehouse, archive, NEXT_DAY)
    assert values(archive_totals(warehouse, archive)) == [
        ("T1", "ACME", 2, 1, 1, 2, 1, 0, 6, -600)
    ]

    archive_history(warehouse, archive, NEXT_DAY + timedelta(days=1))
    assert values(archive_totals(warehouse, archive)) == [
        ("T1", "ACME", 3, 0, 2, 1, 1, 0, 4, -400)
    ]
