"""Check that streaming jobs match batch results for any arrival pattern and recover on restart."""

from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from deskwatch.limits import POSITION_LIMIT, TRADE_FREQUENCY
from deskwatch.operators.rules import find_breaches
from deskwatch.schemas import BUY, INPUT_SCHEMAS, SELL
from deskwatch.sources.files import Location
from deskwatch.sources.inputs import read_table, read_trades
from deskwatch.streaming.bars import SymbolBars
from deskwatch.streaming.gate import PreTradeDecisions
from deskwatch.streaming.ingest import TradeIngest
from deskwatch.streaming.pnl import CorrectedPnl, LivePnl
from deskwatch.streaming.replay import read_inbox_stream
from deskwatch.streaming.risk import LiveBreachLog
from tests.support import brute_force
from tests.support.awkward import generate_edge_case_trades
from tests.support.compare import collect_column, sort_rows, values
from tests.support.rows import (
    make_arrow_table,
    make_timestamp,
    make_correction,
    make_trade,
    make_trades_df,
)
from tests.support.stops import stopped_at_move


class InputDirectory:
    """Streaming source directory where tests write Parquet files for one input table."""

    def __init__(self, folder: Location, table_name: str):
        self.folder = (folder / f"incoming {table_name}").create()
        self.schema = INPUT_SCHEMAS[table_name]

    def receive(self, rows: list[dict]) -> DataFrame:
        file_path = Path(self.folder.path, f"{len(self.folder.names())}.parquet")
        pq.write_table(make_arrow_table(rows, self.schema), file_path)
        return read_inbox_stream(self.folder, self.schema)


def test_decisions_are_independent_of_batch_boundaries(folder, whole_or_sliced):
    trades = sorted(
        generate_edge_case_trades(seed=6, count=450), key=brute_force.by_arrival
    )
    job = PreTradeDecisions(folder / "job")
    source = InputDirectory(folder, "trades")
    with stopped_at_move("/decisions/trade_date=", after=1):
        job.catch_up(source.receive(trades[:320]))
    job.catch_up(source.receive(trades[320:]))
    expected = brute_force.compute_gate_decisions(trades, brute_force.by_arrival)
    assert values(job.result()) == sort_rows(expected)


def test_breach_log_matches_batch_result_after_each_micro_batch(folder):
    trades = sorted(generate_edge_case_trades(seed=8), key=brute_force.by_arrival)
    job = LiveBreachLog(folder / "job")
    source = InputDirectory(folder, "trades")
    for start, end in pairwise([0, 560, 700, 900]):
        job.catch_up(source.receive(trades[start:end]))
        assert values(job.result()) == values(
            find_breaches(make_trades_df(trades[:end]))
        )


def test_position_breach_is_emitted_then_retracted(folder):
    job = LiveBreachLog(folder / "job", watched=[POSITION_LIMIT])
    source = InputDirectory(folder, "trades")
    job.catch_up(
        source.receive(
            [make_trade(2, BUY, 6000), make_trade(3, SELL, 7000, symbol="OTHER")]
        )
    )
    assert values(job.result(), "trade_id", "breach_value") == [
        ("#002", 6000),
        ("#003", 7000),
    ]
    job.catch_up(source.receive([make_trade(1, SELL, 1000)]))
    assert values(job.result(), "trade_id", "breach_value") == [("#003", 7000)]


def test_late_trade_updates_frequency_breach_only_if_it_creates_new_peak(folder):
    job = LiveBreachLog(folder / "job", watched=[TRADE_FREQUENCY])
    source = InputDirectory(folder, "trades")
    morning = range(20, 30)
    afternoon = range(300, 312)
    batches = [([*morning, *afternoon], "#311"), ([1], "#311"), ([2], "#029")]
    for trade_numbers, expected_trade_id in batches:
        job.catch_up(source.receive([make_trade(number) for number in trade_numbers]))
        assert values(job.result(), "trade_id", "breach_value") == [
            (expected_trade_id, 12)
        ]


def test_stale_correction_does_not_overwrite_newer_one(folder):
    job = CorrectedPnl(
        folder / "job", make_trades_df([make_trade(1), make_trade(2, symbol="OTHER")])
    )
    source = InputDirectory(folder, "trade_corrections")
    job.catch_up(
        source.receive(
            [make_correction(5, "#001", "CANCEL"), make_correction(2, "#002", "CANCEL")]
        )
    )
    amendments = [
        make_correction(3, "#001", "AMEND"),
        make_correction(4, "#002", "AMEND", trade_value=7),
    ]
    job.catch_up(source.receive(amendments))
    assert values(job.trades(), "trade_id", "trade_value") == [("#002", 7)]
    assert values(job.result(), "symbol", "net_pnl") == [("OTHER", -7)]


def test_trades_beyond_allowed_lateness_are_routed_to_late_table(folder):
    booking_times = [None, make_timestamp("11:00"), make_timestamp("11:00:00.000001")]
    trades = [
        make_trade(n, trade_ts=make_timestamp("10:00"), created_at=ts)
        for n, ts in enumerate(booking_times)
    ]
    job = SymbolBars(folder / "job")
    job.catch_up(InputDirectory(folder, "trades").receive(trades))
    assert collect_column(job.result(), "trade_count") == [2]
    assert collect_column(job.too_late.rows(), "trade_id") == ["#002"]


def test_malformed_message_is_quarantined_once_with_payload(folder):
    # The truncated payload is synthetic test data.
    message = {
        "message_id": 1,
        "received_at": make_timestamp("10:00"),
        "payload": '{"trade_id": "#0',
    }
    job = TradeIngest(folder / "job")
    job.catch_up(InputDirectory(folder, "trade_messages").receive([message, message]))
    assert values(job.quarantine.rows(), "payload", "reasons") == [
        (message["payload"], "payload:malformed")
    ]


def test_backlog_is_processed_in_bounded_batches(folder):
    job = LivePnl(folder / "job")
    source = InputDirectory(folder, "trades")
    for number in range(2):
        source.receive([make_trade(number)])
    job.catch_up(read_inbox_stream(source.folder, source.schema, batch_bytes=1))
    assert values(job.pnl.stored.read(), "batch", "trade_count") == [(0, 1), (1, 2)]
