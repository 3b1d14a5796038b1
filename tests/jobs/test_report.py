from datetime import date
from pathlib import Path

from deskwatch.jobs import report
from deskwatch.operators.pnl import compute_daily_pnl
from deskwatch.schemas import REPORT_SCHEMA, SELL
from deskwatch.sources.warehouse import Warehouse
from tests.support.compare import collect_column, values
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

MARCH = date(2024, 3, 1)


def read_exported_lines(warehouse: Warehouse, day: date) -> list[str]:
    (csv_path,) = Path(warehouse.exports.path, f"pnl_{day}").glob("*.csv")
    return csv_path.read_text().splitlines()


def store_reports(warehouse: Warehouse, *keys: tuple[date, str]) -> None:
    rows = [
        {"report_date": day, "trader_id": "T1", "symbol": symbol}
        for day, symbol in keys
    ]
    warehouse.import_reports(table("stored_reports", rows))


def test_rerun_overwrites_report_partition_and_export(warehouse):
    breach_log_df = table("breach_log", [make_breach_log_entry(1, "#001")])
    report.run_report(
        warehouse,
        make_trades_df([make_trade(1), make_trade(2, symbol="GONE")]),
        breach_log_df,
        DAY,
    )
    leaderboard_df = report.run_report(
        warehouse,
        make_trades_df([make_trade(1), make_trade(3, SELL, 5)]),
        breach_log_df,
        DAY,
    )

    assert values(leaderboard_df, "place", "symbol", "net_pnl") == [(1, "ACME", 400)]
    assert (
        warehouse.reports.read().dropna().count()
        == warehouse.reports.read().count()
        == 1
    )
    assert read_exported_lines(warehouse, DAY) == [
        "trader_id,symbol,total_bought,total_sold,trade_count,net_pnl,breach_count,report_date",
        "T1,ACME,100.00,500.00,2,400.00,1,2024-06-14",
    ]


def test_daily_report_prunes_other_breach_log_partitions(warehouse):
    trades_df = make_trades_df([make_trade(1), shift_to_next_day(make_trade(2))])
    breach_log_df = table(
        "breach_log",
        [make_breach_log_entry(1, "#001"), make_breach_log_entry(2, "#002")],
    )
    warehouse.import_breach_log(breach_log_df, trades_df)
    for parquet_path in Path(warehouse.breach_log.folder.path).glob(
        f"trade_date={NEXT_DAY}/*.parquet"
    ):
        parquet_path.write_text("spoilt by the test, so that reading it fails")
    leaderboard_df = report.run_report(
        warehouse, trades_df, warehouse.breach_log.read(), DAY
    )
    assert collect_column(leaderboard_df, "breach_count") == [1]


def test_day_without_trades_writes_nothing(warehouse, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    leaderboard_df = report.run_report(
        warehouse, make_trades_df([make_trade(1)]), table("breach_log"), NEXT_DAY
    )
    assert leaderboard_df.isEmpty()
    assert set(tmp_path.rglob("*")) == paths_before


def test_backfill_retry_completes_interrupted_export(warehouse):
    trades_df = make_trades_df([make_trade(1), shift_to_next_day(make_trade(2))])
    breach_log_df = table("breach_log")
    with stopped_at_move(f"pnl_{NEXT_DAY}"):
        report.backfill_reports(warehouse, trades_df, breach_log_df, days_per_step=1)
    first_step_rows = values(warehouse.reports.read([DAY]))

    report.backfill_reports(warehouse, trades_df, breach_log_df, days_per_step=1)
    assert collect_column(warehouse.reports.read(), "report_date") == [DAY, NEXT_DAY]
    assert warehouse.exports.names() == [f"pnl_{DAY}", f"pnl_{NEXT_DAY}"]
    assert values(warehouse.reports.read([DAY])) == first_step_rows


def test_merge_overwrites_days_with_trades_and_timestamps_only_upserted_rows(warehouse):
    store_reports(warehouse, (MARCH, "ACME"), (DAY, "ACME"), (DAY, "GONE"))
    trades_df = make_trades_df([make_trade(1), make_trade(2, symbol="NEW")])
    breach_log_df = table("breach_log")
    with stopped_at_move("/pnl_report/_applied"):
        report.merge_reports(warehouse, trades_df, breach_log_df)
    merged_df = report.merge_reports(warehouse, trades_df, breach_log_df)
    assert values(merged_df, "report_date", "symbol", "net_pnl", "outcome") == [
        (MARCH, "ACME", None, "kept"),
        (DAY, "ACME", -100, "updated"),
        (DAY, "NEW", -100, "inserted"),
    ]
    merged_rows = values(merged_df, *REPORT_SCHEMA.names)
    assert (
        values(
            report.merge_reports(warehouse, trades_df, breach_log_df),
            *REPORT_SCHEMA.names,
        )
        == merged_rows
    )
    assert collect_column(
        warehouse.reports.read().filter("generated_at IS NULL"), "report_date"
    ) == [MARCH]


def test_append_rejects_entire_day_on_duplicate_key(warehouse):
    store_reports(warehouse, (DAY, "ACME"), (NEXT_DAY, "OTHER"))
    trades_df = make_trades_df(
        [make_trade(1), make_trade(2, symbol="NEW"), shift_to_next_day(make_trade(3))]
    )
    with stopped_at_move("/reports/pnl_"):
        report.append_reports(warehouse, trades_df, table("breach_log"))
    append_results_df = report.append_reports(warehouse, trades_df, table("breach_log"))
    assert values(append_results_df) == [
        (DAY, 2, 1, False, 1),
        (NEXT_DAY, 1, 0, True, 2),
    ]
    assert warehouse.exports.names() == [f"pnl_{NEXT_DAY}"]
    assert collect_column(warehouse.reports.read([DAY]), "net_pnl") == [None]


def test_restatement_rewrites_only_partitions_with_late_trades(folder):
    on_time_trades = [make_trade(1), shift_to_next_day(make_trade(2))]
    late_trades = [make_trade(3, SELL), make_trade(4, symbol="NEW")]
    pnl_table = report.pnl_table(folder / "pnl")
    pnl_table.append(compute_daily_pnl(make_trades_df(on_time_trades)))
    unaffected_files = pnl_table.read([NEXT_DAY]).inputFiles()

    changes_df = report.restate_pnl(
        pnl_table, make_trades_df(on_time_trades + late_trades), [DAY]
    )
    assert values(changes_df) == [
        (DAY, "T1", "ACME", 1, 2, -100, 0),
        (DAY, "T1", "NEW", 1, 1, None, -100),
    ]
    assert values(pnl_table.read()) == values(
        compute_daily_pnl(make_trades_df(on_time_trades + late_trades))
    )
    assert pnl_table.read([NEXT_DAY]).inputFiles() == unaffected_files
