from deskwatch.operators import surveillance
from deskwatch.operators.positions import find_intraday_breach_episodes
from deskwatch.plans.surveillance import adaptive_turnover_alerts
from deskwatch.schemas import BUY, SELL
from tests.support import brute_force
from tests.support.awkward import read_rows
from tests.support.compare import assert_rows_close, collect_column, values
from tests.support.rows import (
    NEXT_DAY,
    make_timestamp,
    shift_to_next_day,
    make_trade,
    make_trades_df,
)


def test_turnover_alerts_match_brute_force(spark, given_tables, awkward_tables):
    for data_dir in (given_tables / "sf0.01", awkward_tables):
        expected = brute_force.turnover_alerts(read_rows(data_dir, "trades"))
        assert_rows_close(
            adaptive_turnover_alerts(spark, str(data_dir)).collect(), expected
        )


def test_no_turnover_alert_at_exactly_three_times_baseline():
    trades = [
        make_trade(1, price="0.70"),
        shift_to_next_day(make_trade(2, price="2.10")),
    ]
    assert collect_column(
        surveillance.compute_turnover_alerts(make_trades_df(trades)), "alert"
    ) == [False, False]


def test_burst_spans_midnight_and_gap_of_exactly_five_minutes():
    timestamps = [
        make_timestamp("23:58"),
        make_timestamp("00:03", NEXT_DAY),
        make_timestamp("00:08:00.000001", NEXT_DAY),
    ]
    trades_df = make_trades_df(
        make_trade(number, trade_ts=ts) for number, ts in enumerate(timestamps)
    )
    bursts_df = surveillance.trading_bursts(trades_df)
    assert values(bursts_df, "start_ts", "trade_count") == [
        (timestamps[0], 2),
        (timestamps[2], 1),
    ]


def test_wash_trade_counterpart_matches_all_reversals_within_one_minute():
    trades = [
        make_trade(1, BUY, 5, "10"),
        make_trade(2, SELL, 5, "11", trade_ts=make_timestamp("10:00")),
        make_trade(3, SELL, 5, "9", trade_ts=make_timestamp("10:01")),
        make_trade(4, SELL, 5, trade_ts=make_timestamp("10:01:00.000001")),
        make_trade(5, SELL, 6, trade_ts=make_timestamp("10:00")),
    ]
    wash_trades_df = surveillance.find_wash_trades(make_trades_df(trades))
    assert values(wash_trades_df, "trade_id", "counterpart_id", "price_gain") == [
        ("#002", "#001", 1),
        ("#003", "#001", -1),
    ]


def test_long_to_short_flip_does_not_split_breach_episode():
    trades = [
        make_trade(1, BUY, 6000),
        make_trade(2, SELL, 13000),
        make_trade(3, BUY, 2000),
        make_trade(4, SELL, 1),
    ]
    episodes_df = find_intraday_breach_episodes(make_trades_df(trades))
    assert values(
        episodes_df, "start_trade_id", "end_ts", "trade_count", "peak_position"
    ) == [
        ("#001", make_timestamp("10:02"), 2, 7000),
        ("#004", None, 1, 5001),
    ]
