from deskwatch.jobs.corrections import merge_corrections
from deskwatch.operators.corrections import AMEND, CANCEL
from deskwatch.sources.warehouse import Warehouse
from tests.support.compare import values
from tests.support.reads import rows_read_from
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    make_timestamp,
    make_correction,
    make_breach_log_entry,
    shift_to_next_day,
    table,
    make_trade,
    make_trades_df,
)
from tests.support.stops import stopped_at_move


def merge_and_read_trades(warehouse: Warehouse, *corrections: dict) -> list[tuple]:
    merge_corrections(warehouse, table("trade_corrections", corrections))
    return values(
        warehouse.trades.read(),
        "trade_id",
        "trade_date",
        "quantity",
        "price",
        "amended",
    )


def test_only_latest_correction_applies_across_merges(warehouse):
    warehouse.import_trades(make_trades_df([make_trade(1)]))
    date_amendment = make_correction(
        1, "#001", AMEND, quantity=7, trade_ts=make_timestamp("09:00", NEXT_DAY)
    )
    assert merge_and_read_trades(warehouse, date_amendment) == [
        ("#001", NEXT_DAY, 7, 100, True)
    ]
    assert warehouse.trades.days() == [NEXT_DAY]
    assert merge_and_read_trades(warehouse, make_correction(2, "#001", CANCEL)) == []

    price_amendment = make_correction(3, "#001", AMEND, price=5)
    assert merge_and_read_trades(warehouse, price_amendment) == [
        ("#001", DAY, 1, 5, True)
    ]
    files_before = warehouse.trades.read().inputFiles()
    assert merge_and_read_trades(warehouse, date_amendment, price_amendment) == [
        ("#001", DAY, 1, 5, True)
    ]
    assert warehouse.trades.read().inputFiles() == files_before


def test_interrupted_merge_is_completed_before_applying_new_corrections(warehouse):
    warehouse.import_trades(
        make_trades_df([make_trade(1), make_trade(2), make_trade(3)])
    )
    with stopped_at_move("/corrections/_pending"):
        merge_and_read_trades(
            warehouse,
            make_correction(1, "#001", AMEND, quantity=7),
            make_correction(2, "#002", CANCEL),
        )
    assert merge_and_read_trades(
        warehouse, make_correction(3, "#001", AMEND, price=5)
    ) == [
        ("#001", DAY, 1, 5, True),
        ("#003", DAY, 1, 100, False),
    ]


def test_corrections_cascade_to_breach_log(warehouse):
    trades = make_trades_df([make_trade(1), make_trade(2), make_trade(3)])
    warehouse.import_trades(trades)
    log_entries = [make_breach_log_entry(n, f"#00{n}") for n in (1, 2, 3)]
    warehouse.import_breach_log(table("breach_log", log_entries), trades)
    date_amendment = make_correction(
        1, "#001", AMEND, trade_ts=make_timestamp("09:00", NEXT_DAY)
    )
    merge_and_read_trades(warehouse, date_amendment, make_correction(2, "#002", CANCEL))
    actual = values(warehouse.breach_log.read(), "trade_id", "trade_date")
    assert actual == [("#001", NEXT_DAY), ("#003", DAY)]


def test_merge_scans_trades_once_for_lookup_and_once_for_rewrite(warehouse):
    warehouse.import_trades(make_trades_df(make_trade(n) for n in range(1, 51)))
    corrections = [
        make_correction(1, "#001", AMEND, quantity=7),
        make_correction(2, "#002", CANCEL),
    ]
    with rows_read_from(warehouse.trades) as rows_read:
        merge_corrections(warehouse, table("trade_corrections", corrections))
    assert rows_read.value == 2 * 50
    assert warehouse.trades.read().count() == 49


def test_merge_keeps_imported_trades_with_null_or_duplicate_id(folder):
    warehouse = Warehouse(folder, strict=False)
    trades = [
        make_trade(1),
        shift_to_next_day(make_trade(1)),
        make_trade(2),
        make_trade(2),
        make_trade(3, trade_id=None),
    ]
    warehouse.import_trades(make_trades_df(trades))
    assert len(merge_and_read_trades(warehouse)) == 5
    corrections = [
        make_correction(1, "#001", AMEND, quantity=7),
        make_correction(2, None, CANCEL),
    ]
    assert merge_and_read_trades(warehouse, *corrections, *corrections) == [
        (None, DAY, 1, 100, False),
        ("#001", DAY, 7, 100, True),
        ("#001", NEXT_DAY, 7, 100, True),
        ("#002", DAY, 1, 100, False),
        ("#002", DAY, 1, 100, False),
    ]
