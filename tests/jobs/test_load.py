from pathlib import Path

import pytest

from deskwatch.jobs import load
from deskwatch.jobs.corrections import merge_corrections
from deskwatch.schemas import TRADE_SCHEMA
from deskwatch.sources.constraints import ConstraintViolation
from deskwatch.sources.files import Location
from deskwatch.sources.warehouse import Warehouse
from tests.support.compare import collect_column, values
from tests.support.rows import (
    NEXT_DAY,
    make_raw_trade,
    make_correction,
    make_feed_df,
    table,
    make_trade,
    make_trades_df,
)
from tests.support.stops import stopped_at_move


def read_stored_ids(warehouse: Warehouse) -> list[str]:
    return collect_column(warehouse.trades.read(), "trade_id")


def write_csv_file(folder: Location, name: str, *rows: dict) -> None:
    lines = [TRADE_SCHEMA.names, *(row.values() for row in rows)]
    Path(folder.create().path, name).write_text(
        "".join(",".join(line) + "\n" for line in lines)
    )


@pytest.mark.parametrize(
    "bad",
    [
        make_trade(1),
        make_trade(2),
        make_trade(3, "HOLD"),
        make_trade(3, symbol="A" * 21),
    ],
)
def test_load_trades_is_atomic_on_constraint_violation(warehouse, bad):
    warehouse.import_trades(make_trades_df([make_trade(1)]))
    with pytest.raises(ConstraintViolation):
        load.load_trades(warehouse, make_trades_df([make_trade(2), bad]), "desk")
    assert read_stored_ids(warehouse) == ["#001"]


def test_batch_load_interrupted_between_partitions_resumes_with_original_results(
    warehouse,
):
    next_day_trade = make_raw_trade(2, trade_ts=f"{NEXT_DAY} 10:00:00")
    feed_df = make_feed_df(
        [make_raw_trade(1), next_day_trade],
        [make_raw_trade(3), make_raw_trade(4, price="")],
    )
    with stopped_at_move("/trades/trade_date=", after=1):
        load.load_batches(warehouse, feed_df, "monday")
    batch_results_df = load.load_batches(warehouse, feed_df, "monday")
    assert values(batch_results_df) == [(1, 2, 0, True), (2, 2, 1, False)]
    assert read_stored_ids(warehouse) == ["#001", "#002"]
    assert None not in collect_column(warehouse.trades.read(), "created_at")

    assert collect_column(
        load.load_batches(warehouse, feed_df, "monday"), "loaded"
    ) == [False, False]
    assert read_stored_ids(warehouse) == ["#001", "#002"]


def test_feed_rows_are_loaded_or_quarantined_exactly_once_after_interruption(warehouse):
    feed_df = make_feed_df(
        [make_raw_trade(1), make_raw_trade(1), make_raw_trade(2, quantity=" 5")]
    )
    with stopped_at_move("/quarantine/_pending"):
        load.load_with_quarantine(warehouse, feed_df, "monday")
    load.load_with_quarantine(warehouse, feed_df, "monday")
    assert values(warehouse.quarantine.read(), "feed_id", "quantity", "reasons") == [
        (2, "1", "trade_id:repeated"),
        (3, " 5", "quantity:malformed"),
    ]
    load.load_with_quarantine(warehouse, feed_df, "monday")
    assert read_stored_ids(warehouse) == ["#001"]
    assert collect_column(warehouse.quarantine.read(), "feed_id") == [2, 3]


@pytest.mark.parametrize("load_feed", [load.load_batches, load.load_with_quarantine])
def test_retry_loads_rows_added_to_feed_after_interruption(warehouse, load_feed):
    with stopped_at_move("/trades/_applied"):
        load_feed(warehouse, make_feed_df([make_raw_trade(1)]), "monday")
    load_feed(
        warehouse, make_feed_df([make_raw_trade(1)], [make_raw_trade(2)]), "monday"
    )
    assert read_stored_ids(warehouse) == ["#001", "#002"]
    assert warehouse.quarantine.days() == []


def test_retry_of_uncommitted_load_deduplicates_against_intervening_load(warehouse):
    feed_df = make_feed_df([make_raw_trade(1), make_raw_trade(2)])
    with stopped_at_move("/trades/_pending"):
        load.load_with_quarantine(warehouse, feed_df, "monday")
    load.load_trades(warehouse, make_trades_df([make_trade(1)]), "by hand")
    load.load_with_quarantine(warehouse, feed_df, "monday")
    assert read_stored_ids(warehouse) == ["#001", "#002"]


def test_each_input_file_is_loaded_exactly_once(warehouse, folder):
    file_names = ["a+b 1%.csv", "b[2].csv", "c.csv"]
    for trade_number, file_name in enumerate(file_names, 1):
        write_csv_file(folder / "drop", file_name, make_raw_trade(trade_number))
    assert load.load_files(warehouse, folder / "drop", max_files=1) == file_names[:1]
    with stopped_at_move("/trades/trade_date="):
        load.load_files(warehouse, folder / "drop", max_files=1)
    assert load.load_files(warehouse, folder / "drop") == ["c.csv"]
    assert load.load_files(warehouse, folder / "drop") == []
    assert read_stored_ids(warehouse) == ["#001", "#002", "#003"]


def test_file_with_missing_field_is_rejected_until_fixed(warehouse, folder):
    write_csv_file(
        folder / "drop", "a.csv", make_raw_trade(1), make_raw_trade(2, price="")
    )
    with pytest.raises(ConstraintViolation, match="price:missing"):
        load.load_files(warehouse, folder / "drop")
    write_csv_file(folder / "drop", "a.csv", make_raw_trade(1), make_raw_trade(2))
    load.load_files(warehouse, folder / "drop")
    assert read_stored_ids(warehouse) == ["#001", "#002"]


def test_files_are_identified_by_full_path_and_content(warehouse, folder, caplog):
    monday_dir = folder / "mon" / "drop"
    tuesday_dir = folder / "tue" / "drop"
    write_csv_file(monday_dir, "TRADES.CSV", make_raw_trade(1))
    write_csv_file(tuesday_dir, "TRADES.CSV", make_raw_trade(2))
    write_csv_file(tuesday_dir, "notes.txt")
    for input_dir in (monday_dir, tuesday_dir):
        assert load.load_files(warehouse, input_dir) == ["TRADES.CSV"]
    assert "notes.txt" in caplog.text

    write_csv_file(monday_dir, "TRADES.CSV", make_raw_trade(1), make_raw_trade(3))
    with pytest.raises(ConstraintViolation, match="changed"):
        load.load_files(warehouse, monday_dir)
    assert read_stored_ids(warehouse) == ["#001", "#002"]


def test_load_files_accepts_timestamp_as_alias_for_trade_ts(warehouse, folder):
    write_csv_file(folder / "drop", "a.csv", make_raw_trade(1))
    csv_path = Path(folder.path, "drop", "a.csv")
    csv_path.write_text(csv_path.read_text().replace("trade_ts", "timestamp"))
    load.load_files(warehouse, folder / "drop")
    assert collect_column(warehouse.trades.read(), "trade_ts") == [
        make_trade(1)["trade_ts"]
    ]


def test_cancelled_trade_is_not_reloaded(warehouse, folder):
    write_csv_file(folder / "drop", "a.csv", make_raw_trade(1))
    load.load_files(warehouse, folder / "drop")
    merge_corrections(
        warehouse, table("trade_corrections", [make_correction(1, "#001", "CANCEL")])
    )
    assert load.load_files(warehouse, folder / "drop") == []
    write_csv_file(folder / "drop", "again.csv", make_raw_trade(1))
    with pytest.raises(ConstraintViolation, match="stored already"):
        load.load_files(warehouse, folder / "drop")
    assert read_stored_ids(warehouse) == []
