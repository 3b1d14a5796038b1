from deskwatch.limits import EXPOSURE_CAP, POSITION_LIMIT, TRADE_FREQUENCY, Limits
from deskwatch.operators.gate import ACCEPTED, DECISION_SCHEMA, run_pre_trade_checks
from deskwatch.operators.rules import find_breaches
from deskwatch.schemas import BUY, SELL
from tests.support import brute_force
from tests.support.awkward import generate_edge_case_trades
from tests.support.compare import sort_rows, values
from tests.support.rows import make_trade, make_trades_df


def test_rejected_trades_affect_neither_position_nor_count():
    trades = [
        make_trade(1, BUY, 5000),
        make_trade(2, BUY, 1, "6000000"),
        make_trade(3, SELL, 1, "6000000"),
        make_trade(4, SELL, 10),
        make_trade(60, SELL, 10),
        make_trade(61, SELL, 10),
    ]
    decisions_df = run_pre_trade_checks(make_trades_df(trades), Limits(frequency=2))
    assert values(decisions_df, "trade_id", "decision", "position_after") == [
        ("#001", ACCEPTED, 5000),
        ("#002", POSITION_LIMIT, 5000),
        ("#003", EXPOSURE_CAP, 5000),
        ("#004", ACCEPTED, 4990),
        ("#060", TRADE_FREQUENCY, 4990),
        ("#061", ACCEPTED, 4980),
    ]


def test_decisions_match_brute_force(whole_or_sliced):
    trades = generate_edge_case_trades(seed=3)
    decisions = values(
        run_pre_trade_checks(make_trades_df(trades)), *DECISION_SCHEMA.names
    )
    assert decisions == sort_rows(brute_force.compute_gate_decisions(trades))


def test_multiple_hot_days_with_multiple_slices_per_pass(sliced, configure):
    configure("spark.sql.shuffle.partitions", 12)
    trades = [
        make_trade(n, (BUY, SELL)[n % 7 % 2], 900, trader_id=f"T{n % 2}")
        | {"trade_ts": make_trade(n // 8)["trade_ts"]}
        for n in range(900)
    ]
    decisions = values(
        run_pre_trade_checks(make_trades_df(trades)), *DECISION_SCHEMA.names
    )
    assert decisions == sort_rows(brute_force.compute_gate_decisions(trades))


def test_accepted_trades_produce_no_breaches():
    trades_df = make_trades_df(generate_edge_case_trades(seed=4))
    accepted_ids_df = (
        run_pre_trade_checks(trades_df)
        .filter(f"decision = '{ACCEPTED}'")
        .select("trade_id")
    )
    assert find_breaches(trades_df.join(accepted_ids_df, "trade_id")).isEmpty()
