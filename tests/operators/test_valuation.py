import pytest

from deskwatch.operators import valuation
from deskwatch.plans.performance import average_cost_pnl
from deskwatch.schemas import BUY, SELL
from tests.support import brute_force
from tests.support.awkward import generate_edge_case_trades, read_rows
from tests.support.compare import assert_rows_close, values
from tests.support.rows import (
    DAY,
    NEXT_DAY,
    shift_to_next_day,
    make_trade,
    make_trades_df,
)


def test_fifo_matches_oldest_lots_and_covers_shorts():
    trades = [
        make_trade(1, BUY, 10, "1"),
        make_trade(2, BUY, 10, "2"),
        make_trade(3, SELL, 25, "4"),
        shift_to_next_day(make_trade(4, BUY, 50, "7")),
    ]
    assert values(valuation.compute_fifo_realised_pnl(make_trades_df(trades))) == [
        (DAY, "T1", "ACME", 20, 10 * 3 + 10 * 2),
        (NEXT_DAY, "T1", "ACME", 5, 5 * -3),
    ]


def test_position_flip_closes_existing_position_and_opens_remainder():
    trades = [
        make_trade(1, BUY, 10, "1"),
        make_trade(2, BUY, 30, "5"),
        make_trade(3, SELL, 50, "6"),
    ]
    assert values(valuation.compute_average_cost(make_trades_df(trades))) == [
        ("T1", "ACME", -10, 6.0, 80.0)
    ]


def test_average_cost_matches_brute_force(whole_or_sliced):
    trades = generate_edge_case_trades(seed=5)
    result_df = valuation.compute_average_cost(make_trades_df(trades))
    assert_rows_close(result_df.collect(), brute_force.compute_average_costs(trades))


def test_average_cost_preserves_precision_for_large_positions():
    trades = [
        make_trade(1, BUY, 2_000_000_000, "6543.21"),
        make_trade(2, SELL, 700_000_001, "6543.21"),
        make_trade(3, SELL, 7, "6543.22"),
    ]
    ((realised_pnl,),) = values(
        valuation.compute_average_cost(make_trades_df(trades)), "realised_pnl"
    )
    assert realised_pnl == pytest.approx(0.07, rel=1e-9)


def test_average_cost_matches_brute_force_on_sample_tables(spark, given_tables):
    data_dir = given_tables / "sf0.01"
    expected = brute_force.compute_average_costs(read_rows(data_dir, "trades"))
    assert_rows_close(average_cost_pnl(spark, str(data_dir)).collect(), expected)


def test_mark_to_market_uses_last_positive_price():
    trades = [
        make_trade(1, BUY, 10, "5"),
        make_trade(2, BUY, 0, "8", trader_id="T2"),
        make_trade(3, BUY, 0, "0", trader_id="T2"),
        make_trade(4, BUY, 10, "0", symbol="FREE"),
    ]
    marked_df = valuation.mark_to_market(make_trades_df(trades)).filter(
        "trader_id = 'T1'"
    )
    assert values(marked_df, "symbol", "marked_pnl") == [("ACME", 30), ("FREE", None)]


def test_historical_var_is_null_for_single_day():
    assert values(
        valuation.compute_historical_var(make_trades_df([make_trade(1)]))
    ) == [("T1", None, None)]
