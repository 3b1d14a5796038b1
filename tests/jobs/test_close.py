from unittest.mock import patch

from deskwatch.jobs.close import close_corrections, close_days
from deskwatch.operators import pnl
from deskwatch.sources.warehouse import Warehouse
from tests.support.compare import values
from tests.support.joins import sizes_joined_on
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    make_correction,
    make_breach_log_entry,
    shift_to_next_day,
    table,
    make_trade,
    make_trades_df,
    make_triple_breach_trades,
)
from tests.support.stops import stopped_at_move


def test_close_resumes_without_duplicates_after_crash_in_each_stage(warehouse):
    trades = make_trades_df(make_triple_breach_trades())
    for crash_path in (
        "/trades/trade_date=",
        "/breach_log/_pending",
        "/pnl_report/report_date=",
    ):
        with stopped_at_move(crash_path):
            close_days(warehouse, trades, "friday")
    log_before = values(warehouse.breach_log.read())

    close_days(warehouse, trades, "friday")
    metric_columns = [
        "total_bought",
        "total_sold",
        "net_pnl",
        "trade_count",
        "breach_count",
    ]
    assert values(warehouse.reports.read(), *metric_columns) == [
        (6_500_000, 0, -6_500_000, 11, 3)
    ]
    assert values(warehouse.breach_log.read()) == log_before
    assert warehouse.exports.names() == [f"pnl_{DAY}"]


def test_late_trade_recomputes_only_its_own_date(warehouse):
    *on_time_trades, late_trade = make_triple_breach_trades()
    close_days(
        warehouse,
        make_trades_df([*on_time_trades, shift_to_next_day(make_trade(20))]),
        "first",
    )
    next_day_report = values(warehouse.reports.read([NEXT_DAY]))

    close_days(warehouse, make_trades_df([late_trade]), "second")
    assert values(warehouse.reports.read([DAY]), "trade_count", "breach_count") == [
        (11, 3)
    ]
    assert values(warehouse.reports.read([NEXT_DAY])) == next_day_report


def test_close_corrections_keeps_trade_id_joins_small(warehouse):
    close_days(
        warehouse,
        make_trades_df(make_trade(n, trader_id=f"T{n}") for n in range(1, 601)),
        "friday",
    )
    corrections = [
        make_correction(1, "#001", "AMEND", quantity=6000),
        make_correction(2, "#002", "CANCEL"),
    ]
    with sizes_joined_on("trade_id") as join_sizes:
        close_corrections(warehouse, table("trade_corrections", corrections))
    assert max(join_sizes) < 30
    expected = [("T1", 1), *((f"T{n}", 0) for n in range(3, 601))]
    assert values(warehouse.reports.read(), "trader_id", "breach_count") == sorted(
        expected
    )


def test_close_counts_its_own_breaches_without_scanning_trades(warehouse):
    with patch.object(
        pnl, "breach_counts", wraps=pnl.breach_counts
    ) as breach_counts_spy:
        close_days(warehouse, make_trades_df(make_triple_breach_trades()), "friday")
    _, referenced_trades = breach_counts_spy.call_args.args
    assert set(referenced_trades.inputFiles()).isdisjoint(
        warehouse.trades.read().inputFiles()
    )
    assert values(warehouse.reports.read(), "breach_count") == [(3,)]


def test_close_counts_external_breaches_only_if_their_trade_exists(warehouse):
    log_entries = [
        make_breach_log_entry(n, f"#00{n}", breach_type="manual") for n in (1, 2)
    ]
    warehouse.import_breach_log(
        table("breach_log", log_entries), make_trades_df([make_trade(1), make_trade(2)])
    )
    close_days(warehouse, make_trades_df([make_trade(1, quantity=6000)]), "friday")
    assert warehouse.breach_log.read().count() == 3
    assert values(warehouse.reports.read(), "breach_count") == [(2,)]


def test_breach_is_counted_for_each_imported_trade_with_duplicate_id(folder):
    warehouse = Warehouse(folder, strict=False)
    warehouse.import_trades(make_trades_df([make_trade(2, quantity=3000)] * 2))
    close_days(warehouse, make_trades_df([make_trade(1)]), "friday")
    assert values(warehouse.reports.read(), "trade_count", "breach_count") == [(3, 2)]
