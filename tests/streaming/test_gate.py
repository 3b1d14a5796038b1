from deskwatch.limits import POSITION_LIMIT
from deskwatch.operators.gate import ACCEPTED
from deskwatch.streaming.gate import PreTradeDecisions
from tests.support.compare import values
from tests.support.reads import with_read_counter
from tests.support.rows import (
    make_timestamp,
    shift_to_next_day,
    make_trade,
    make_trades_df,
)


def test_batch_is_scanned_once_for_count_and_once_for_decisions(folder):
    job = PreTradeDecisions(folder)
    rows_read = folder.spark.sparkContext.accumulator(0)
    job.store(make_trades_df([make_trade(1)]), 0)
    job.store(
        with_read_counter(
            make_trades_df(make_trade(number) for number in range(2, 22)), rows_read
        ),
        1,
    )
    assert rows_read.value == 2 * 20
    assert job.result().filter(f"decision = '{ACCEPTED}'").count() == 10


def test_handles_empty_batches_null_keys_and_duplicate_ids(folder):
    first_batch = [
        make_trade(1, quantity=3000),
        make_trade(2, quantity=3000, trader_id=None),
    ]
    second_batch = [
        *[make_trade(3, quantity=3000)] * 2,
        make_trade(4, quantity=3000, trader_id=None),
        make_trade(5, quantity=3000, trade_ts=None, created_at=make_timestamp("11:00")),
        shift_to_next_day(make_trade(6, quantity=3000)),
    ]
    job = PreTradeDecisions(folder)
    for batch_id, batch in enumerate([[], first_batch, [], second_batch]):
        job.store(make_trades_df(batch), batch_id)
    assert values(job.result(), "trade_id", "decision", "position_after") == [
        ("#001", ACCEPTED, 3000),
        ("#002", ACCEPTED, 3000),
        ("#003", POSITION_LIMIT, 3000),
        ("#003", POSITION_LIMIT, 3000),
        ("#004", ACCEPTED, 3000),
        ("#005", ACCEPTED, 3000),
        ("#006", ACCEPTED, 3000),
    ]
