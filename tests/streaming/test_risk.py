from deskwatch.limits import POSITION_LIMIT, TRADE_FREQUENCY, Limits
from deskwatch.streaming.risk import LiveBreachLog
from tests.support.compare import values
from tests.support.reads import with_read_counter
from tests.support.rows import make_trade, make_trades_df


def test_batch_is_scanned_once_per_rule(folder):
    job = LiveBreachLog(folder)
    rows_read = folder.spark.sparkContext.accumulator(0)
    job.store(make_trades_df([make_trade(1, quantity=6000)]), 0)
    job.store(
        with_read_counter(
            make_trades_df(make_trade(number) for number in range(2, 22)), rows_read
        ),
        1,
    )
    assert rows_read.value == 3 * 20
    assert values(job.result(), "trade_id", "breach_type", "breach_value") == [
        ("#021", POSITION_LIMIT, 6020),
        ("#021", TRADE_FREQUENCY, 21),
    ]


def test_handles_empty_batches_null_keys_and_duplicate_ids(folder):
    first_batch = [
        make_trade(1, quantity=2000),
        make_trade(2, quantity=3000, symbol=None),
    ]
    second_batch = [
        *[make_trade(3, quantity=2000)] * 2,
        make_trade(4, quantity=3000, symbol=None),
        make_trade(5, quantity=7000, trader_id=None),
        make_trade(6, quantity=7000, trade_ts=None),
    ]
    job = LiveBreachLog(folder, Limits(frequency=4))
    for batch_id, batch in enumerate([first_batch, [], second_batch]):
        job.store(make_trades_df(batch), batch_id)
    assert values(job.result(), "trade_id", "breach_type", "breach_value") == [
        ("#003", POSITION_LIMIT, 6000),
        ("#004", TRADE_FREQUENCY, 5),
        ("#005", POSITION_LIMIT, 7000),
    ]
