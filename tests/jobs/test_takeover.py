from pathlib import Path

import pytest

from deskwatch.jobs.takeover import import_tables, import_totals
from deskwatch.schemas import TRADE_SCHEMA
from deskwatch.sources.constraints import ConstraintViolation
from deskwatch.sources.exports import read_export
from tests.support.compare import collect_column, values
from tests.support.rows import (
    DAY,
    make_raw_trade,
    make_timestamp,
    make_breach_log_entry,
    table,
    make_trade,
)
from tests.support.stops import stopped_at_move


def test_import_quarantines_invalid_rows_once_and_preserves_ids(warehouse):
    report_key = {"report_date": DAY, "trader_id": "T1", "symbol": "ACME"}
    rows_by_table = {
        "trades": [
            make_trade(1),
            make_trade(2, "HOLD"),
            make_trade(3, "HOLD", symbol="A" * 21),
        ],
        "breach_log": [
            make_breach_log_entry(7, "#001", breach_value=3),
            make_breach_log_entry(8, "#002"),
        ],
        "stored_reports": [
            {**report_key, "report_id": n, "net_pnl": n} for n in (5, 4)
        ],
    }
    export_dfs = {name: table(name, rows) for name, rows in rows_by_table.items()}
    with stopped_at_move("/breach_log/_pending"):
        import_tables(warehouse, **export_dfs)
    import_tables(warehouse, **export_dfs)
    assert values(import_totals(warehouse)) == [
        ("breach_log", None, "orphan", 1, None, None),
        ("breach_log", DAY, "imported", 1, 3, None),
        ("stored_reports", DAY, "imported", 1, 4, None),
        ("stored_reports", DAY, "repeated_key", 1, 5, None),
        ("trades", DAY, "bad_side", 1, 100, make_timestamp("10:01")),
        ("trades", DAY, "imported", 1, 100, make_timestamp("10:00")),
        ("trades", DAY, "too_long", 1, 100, make_timestamp("10:02")),
    ]
    assert collect_column(warehouse.breach_log.read(), "breach_id") == ["7"]
    assert collect_column(warehouse.reports.read(), "report_id") == ["4"]


@pytest.mark.parametrize("bad", [make_trade(1), make_trade(2, trade_ts=None)])
def test_import_fails_on_duplicate_ids_or_missing_fields(warehouse, bad):
    with pytest.raises(ConstraintViolation):
        import_tables(warehouse, trades=table("trades", [make_trade(1), bad]))
    assert warehouse.trades.days() == []


def test_read_export_requires_trade_ts_or_timestamp_alias(folder):
    trades_df = table("trades", [make_trade(1)])
    trades_df.withColumnRenamed("trade_ts", "timestamp").write.parquet(
        (folder / "parquet").path
    )
    header = [*TRADE_SCHEMA.names[:-1], "timestamp"]
    lines = (",".join(reversed(line)) for line in (header, make_raw_trade(1).values()))
    Path(folder.path, "export.CSV").write_text("\n".join(lines))
    for name in ("parquet", "export.CSV"):
        assert values(read_export(folder / name, "trades")) == values(trades_df)

    trades_df.drop("trade_ts").write.parquet((folder / "timeless").path)
    with pytest.raises(ConstraintViolation, match="trade_ts"):
        read_export(folder / "timeless", "trades")
